"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join is exact and goes from cheap tests of all documents to full
comparisons of few:

1. Similar documents have at least three quarters of their shingles in common,
   so a document of whose shingles fewer occur in any other document is alone.
   Shingles are dealt out by hash in packed form to find those that recur.
2. Documents with equal sets are one from here on.
3. In any order of all shingles, two similar sets share one of their first
   shingles (a quarter of them and one more). Sets connected by such shingles
   form a block, and similar sets are always in one block. The order goes from
   rare to common shingles, all of them counted, so neither passages that many
   documents quote nor chance connect many sets, however many there are.
4. Each block is joined by a prefix tree. A block of any size is cut into tasks
   of bounded size: all its sets are compared with one of them, and only those
   not similar to it have to meet all the others.

Shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.set_trie import links
from ledgerflow.llm.storage import stored

WORDS = 5
SETS_PER_TASK = 3000
BROADCAST_IDS = 500_000
_CHARS_PER_PART = 20_000_000
# Rows of packed shingles stay under half a megabyte where they can: the JVM gives larger arrays whole regions of its heap.
_DOCS_PER_BATCH = 1000
_BYTES_PER_BATCH = 2_500_000
_SHINGLES_PER_PACK = 50_000


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    base = 0x9E3779B97F4A7C15
    up = np.full(length, base, np.uint64)
    down = np.full(length, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of five words, A-Z in lower case.

    A text of fewer words has one shingle, a text without words none.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    space = (raw == 32) | (raw - np.uint8(9) < 5)
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(raw) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = raw + np.where(raw - np.uint8(65) < 26, np.uint8(33), np.uint8(1)).astype(np.uint64)
    letters[space] = 0
    up, down = _powers(1 << max(12, len(raw).bit_length()))
    words = _mixed(np.add.reduceat(letters * up[: len(raw)], starts) * down[starts])
    n = min(WORDS, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mixed(total + words[i : len(words) - n + 1 + i])
    return np.unique(total)


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few documents at once, fewer if they are long; a very long one comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            most = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BYTES_PER_BATCH, "right")) - at
            size = min(max(most, 1), _DOCS_PER_BATCH)
            yield batch.slice(at, size)
            at += size


def _each(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, as a batch of packed rows is large and needn't be copied whole."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _rows(schema: pa.Schema, rows: list[dict[str, object]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(f.name) for row in rows], f.type) for f in schema], schema=schema)


def _packed_places(places: np.ndarray) -> bytes:
    """Places of a batch's documents, one for each shingle, in ascending order.

    The steps between them are small, so their upper bytes, kept together, take next to no room when compressed.
    """
    steps = np.diff(places, prepend=0).astype("<u2")
    return steps.view(np.uint8).reshape(-1, 2).T.tobytes()


def _unpacked_places(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(2, -1).T).view("<u2")
    return np.cumsum(steps.ravel(), dtype=np.int64)


def _edges(tokens: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range begins and ends in sorted shingles; the lower half of a hash tells those of a part apart."""
    return np.searchsorted(tokens >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 32) // parts + 1))


# ``counts`` says how many shingles each document has there, by repeating its place in the batch.
_PART_SCHEMA = pa.schema(
    [("part", pa.int32()), ("batch", pa.int64()), ("ids", pa.binary()), ("prints", pa.binary()), ("tokens", pa.binary()), ("counts", pa.binary())]
)
_PART_FIELDS = "part int, batch bigint, ids binary, prints binary, tokens binary, counts binary"


def _dealt(docs: DataFrame, parts: int) -> DataFrame:
    """The shingles of all documents, packed by batch and part of the hash range."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each part of the hash range the shingles of a batch, by document, and one part the batch itself."""
        for number, batch in enumerate(_batches(batches)):
            name = TaskContext.get().partitionId() << 32 | number
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            prints = b"".join(blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
            sizes, none = np.array([len(s) for s in sets], np.int64), len(sets)
            tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
            del sets  # a batch has millions of shingles, so copies are dropped as soon as possible
            order = np.argsort(tokens)
            tokens, of = tokens[order], np.repeat(np.arange(none, dtype=np.int32), sizes)[order]
            del order
            # Of a shingle that several documents of the batch have, two copies tell the others that it recurs.
            again = np.concatenate([[False], tokens[1:] == tokens[:-1]])[: len(tokens)]
            third = again & np.concatenate([[False], again[:-1]])[: len(tokens)]
            here = np.sort(of[again])
            of[again] = none
            tokens, of = tokens[~third], of[~third]
            edges = _edges(tokens, parts)
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            known = {"part": number % parts, "batch": name, "ids": ids.tobytes(), "prints": prints, "tokens": sizes.tobytes()}
            yield _rows(_PART_SCHEMA, [known | {"counts": _packed_places(here)}])
            rows = []
            for part in np.flatnonzero(np.diff(edges)).tolist():
                a, b = edges[part : part + 2]
                by_doc = np.argsort(of[a:b], kind="stable")
                packed = tokens[a:b][by_doc].astype(np.uint32).tobytes()
                rows.append({"part": part, "batch": name, "tokens": packed, "counts": _packed_places(of[a:b][by_doc])})
            yield _rows(_PART_SCHEMA, rows)

    return docs.mapInArrow(deal, _PART_FIELDS)


def mark_recurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of the hash range: the documents of its recurring shingles. Rows about a batch itself are passed on."""
    held: dict[int, list[tuple]] = {}
    for row in _each(batches):
        if row["ids"] is not None:
            yield _rows(_PART_SCHEMA, [row])
        else:
            held.setdefault(row["part"], []).append((row["batch"], np.frombuffer(row["tokens"], np.uint32), row["counts"]))
    for part, rows in held.items():
        tokens = np.concatenate([own for _, own, _ in rows])
        tokens.sort()
        recurring = np.unique(tokens[1:][tokens[1:] == tokens[:-1]])
        del tokens
        found = []
        for name, own, packed in rows if len(recurring) else []:
            shared = _unpacked_places(packed)[recurring.take(np.searchsorted(recurring, own), mode="clip") == own]
            if len(shared):
                found.append({"part": part, "batch": name, "counts": _packed_places(shared)})
        yield _rows(_PART_SCHEMA, found)


def _recurring(docs: DataFrame, parts: int) -> DataFrame:
    """``(doc_id, n_shingles, shared, print)``.

    ``shared`` is how many of a document's shingles occur in another one;
    documents with equal sets have the same ``print``.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place after a batch's last document is for shingles that several of its documents have.
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(_DOCS_PER_BATCH + 1, np.int64))
        known: dict[int, tuple[bytes, bytes, bytes]] = {}
        for row in _each(batches):
            sums[row["batch"]] += np.bincount(_unpacked_places(row["counts"]), minlength=_DOCS_PER_BATCH + 1)
            if row["ids"] is not None:
                known[row["batch"]] = row["ids"], row["tokens"], row["prints"]
        for name, (ids, sizes, prints) in known.items():
            columns = [np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64), sums[name][: len(ids) // 8]]
            each = pa.array([prints[i : i + 16] for i in range(0, len(prints), 16)], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), each], names=["doc_id", "n_shingles", "shared", "print"])

    counted = _dealt(docs, parts).repartitionById(parts, "part").mapInArrow(mark_recurring, _PART_FIELDS)
    return counted.repartition(parts, "batch").mapInArrow(add, "doc_id bigint, n_shingles bigint, shared bigint, print binary")


_PACK_FIELDS = "pack bigint, ids binary, sizes binary, tokens binary"


def _packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of ``doc_id`` and ``text``, many to a row."""
    number, ids, sets = TaskContext.get().partitionId() << 32, [], []

    def pack() -> pa.RecordBatch:
        values = [np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64), np.concatenate([np.zeros(0, np.uint64), *sets])]
        columns = [pa.array([number]), *[pa.array([v.tobytes()], pa.binary()) for v in values]]
        return pa.RecordBatch.from_arrays(columns, names=["pack", "ids", "sizes", "tokens"])

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids.append(doc_id.as_py())
            sets.append(shingle_set(text.as_py()))
            held += len(sets[-1])
            if held >= _SHINGLES_PER_PACK:
                yield pack()
                number, ids, sets, held = number + 1, [], [], 0
    if ids:
        yield pack()


def _unpacked(packs: DataFrame) -> DataFrame:
    """``(doc_id, tokens)``, a row for each set."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            ends = np.cumsum(np.frombuffer(row["sizes"], np.int64)) * 8
            own = [row["tokens"][a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["ids"], np.int64)), pa.array(own, pa.binary())], names=["doc_id", "tokens"])

    return packs.select("sizes", "tokens", "ids").mapInArrow(unpack, "doc_id bigint, tokens binary")


def _counted(packs: DataFrame, parts: int) -> DataFrame:
    """``(pack, part, totals)``: how many sets have each of a pack's distinct shingles, in order of the hashes."""
    schema = pa.schema([("part", pa.int32()), ("pack", pa.int64()), ("tokens", pa.binary()), ("totals", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            tokens, counts = np.unique(np.frombuffer(row["tokens"], np.uint64), return_counts=True)
            edges = _edges(tokens, parts).tolist()
            low, counts = tokens.astype(np.uint32), counts.astype(np.uint32)
            yield _rows(
                schema,
                [
                    {"part": part, "pack": row["pack"], "tokens": low[a:b].tobytes(), "totals": counts[a:b].tobytes()}
                    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                    if a < b
                ],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = defaultdict(list)
        for row in _each(batches):
            held[row["part"]].append(row)
        for rows in held.values():
            tokens, counts = (np.frombuffer(b"".join(r[c] for r in rows), np.uint32) for c in ("tokens", "totals"))
            _, codes = np.unique(tokens, return_inverse=True)
            totals = np.bincount(codes, counts)[codes].astype(np.uint32).tobytes()
            at = 0
            for row in rows:
                size = len(row["tokens"])
                yield _rows(schema, [{"part": row["part"], "pack": row["pack"], "totals": totals[at : at + size]}])
                at += size

    fields = "part int, pack bigint, tokens binary, totals binary"
    dealt = packs.select("pack", "tokens").mapInArrow(deal, fields).repartitionById(parts, "part")
    return dealt.mapInArrow(add, fields).select("pack", "part", "totals")


def _first_shingles(packs: DataFrame, parts: int) -> DataFrame:
    """``(part, tokens, ids)``: the rarest quarter of every set's shingles and one more, packed and dealt out by hash."""
    schema = pa.schema([("part", pa.int32()), ("tokens", pa.binary()), ("ids", pa.binary())])

    def choose(row: dict, totals: np.ndarray) -> pa.RecordBatch:
        ids, sizes, tokens = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("sizes", np.int64), ("tokens", np.uint64)))
        of = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((tokens, totals[np.unique(tokens, return_inverse=True)[1]], of))
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chosen = order[place < (sizes - -(-3 * sizes // 4) + 1)[of]]
        chosen = chosen[np.argsort(tokens[chosen])]
        tokens, ids = tokens[chosen], ids[of[chosen]]
        edges = _edges(tokens, parts).tolist()
        return _rows(
            schema,
            [
                {"part": part, "tokens": tokens[a:b].tobytes(), "ids": ids[a:b].tobytes()}
                for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                if a < b
            ],
        )

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each pack comes first and the totals of its shingles follow, part by part."""
        pack, totals = None, []
        for row in _each(batches):
            if row["ids"] is None:
                totals.append(row["totals"])
                continue
            if pack:
                yield choose(pack, np.frombuffer(b"".join(totals), np.uint32))
            pack, totals = row, []
        if pack:
            yield choose(pack, np.frombuffer(b"".join(totals), np.uint32))

    both = packs.withColumn("part", F.lit(-1)).unionByName(_counted(packs, parts), allowMissingColumns=True)
    ordered = both.repartition(parts, "pack").sortWithinPartitions("pack", "part")
    return ordered.mapInArrow(first, "part int, tokens binary, ids binary").repartitionById(parts, "part")


def _blocks(packs: DataFrame, parts: int) -> DataFrame:
    """``(id, component)``: sets that share one of their first shingles are in one component."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's id with the smallest id that has the same shingle."""
        rows = list(_each(batches))
        tokens, ids = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("tokens", np.uint64), ("ids", np.int64)))
        if len(tokens):
            order = np.lexsort((ids, tokens))
            tokens, ids = tokens[order], ids[order]
            first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
            least = np.repeat(ids[first], np.diff(np.append(first, len(tokens))))
            pairs = np.unique(np.stack([ids, least], axis=1)[ids != least], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return connected_components(_first_shingles(packs, parts).mapInArrow(connect, "a bigint, b bigint"))


def _block_links(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect the similar sets of each block."""
    sizes = blocks.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = stored(
        sets.join(blocks.join(sizes, "component"), F.col("doc_id") == F.col("id")).select("doc_id", "tokens", "component", "size"), "members"
    )

    @F.udf("boolean", useArrow=True)
    def similar(a: bytes, b: bytes) -> bool:
        both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
        return 100 * both >= 75 * ((len(a) + len(b)) // 8 - both)

    # In a large block, the set with the block's smallest id is compared with all others first.
    large = members.where(F.col("size") > SETS_PER_TASK)
    first = large.where("doc_id = component").select(F.col("component").alias("block"), F.col("tokens").alias("first"))
    near = stored(large.join(first, F.col("component") == F.col("block")).select("doc_id", "component", similar("tokens", "first").alias("near")), "near")
    # The others have to meet all sets of the block: a grid of tasks, rows by hash of any set, columns by hash of these.
    unlike = near.groupBy("component").agg(F.count_if(~F.col("near")).alias("unlike"))
    slices = members.join(near.select("doc_id", "near"), "doc_id", "left").join(unlike, "component", "left").withColumns(
        {
            "near": F.coalesce("near", F.lit(False)),
            "rows": F.expr(f"cast(ceil(size / {SETS_PER_TASK}) as int)"),
            "columns": F.expr(f"greatest(cast(ceil(coalesce(unlike, 0) / {SETS_PER_TASK}) as int), 1)"),
        }
    )
    row, column = F.pmod(F.xxhash64("doc_id"), F.col("rows")), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("columns"))
    cells = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(row.alias("r"), c.cast("long").alias("c")))
    more = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.cast("long").alias("r"), column.alias("c")))
    tasks = slices.withColumn("cell", F.explode(F.when(F.col("near"), cells).otherwise(F.array_union(cells, more))))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def pairs() -> pa.RecordBatch:
            found = links([np.frombuffer(t, np.uint64) for _, t, _ in held], [near for *_, near in held]) if len(held) > 1 else []
            ends = [[held[i][0] for i in side] for side in zip(*found, strict=True)] or [[], []]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    yield pairs()
                    key, held = row["key"], []
                held.append((row["doc_id"], row["tokens"], row["near"]))
        yield pairs()

    keyed = tasks.select(F.struct("component", "cell").alias("key"), "doc_id", "tokens", "near")
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(join, "a bigint, b bigint")
    return found.unionByName(near.where("near").select(F.col("doc_id").alias("a"), F.col("component").alias("b")))


def _sent_to_texts(ids: DataFrame, count: int) -> DataFrame:
    """``ids`` for a join with all texts; if they are few, the texts needn't be shuffled for it."""
    return F.broadcast(ids) if count <= BROADCAST_IDS else ids


def join_similar(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``; other columns are ignored) by similarity.

    Returns a row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links of similar documents lead to. Null, empty
    and blank texts have no shingles and are only in their own component, and
    so is a null ``doc_id``, whose component is null.
    """
    own = docs.select(F.col("doc_id").cast("long"), "text")
    chars = own.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(4, -(-chars // _CHARS_PER_PART))
    counted = stored(_recurring(own.where("doc_id is not null"), parts), "shingles")

    recurring = counted.where("n_shingles > 0 and 4 * shared >= 3 * n_shingles")
    copies = stored(recurring.groupBy("print").agg(F.min("doc_id").alias("first")), "copies")
    wanted = _sent_to_texts(copies.select(F.col("first").alias("doc_id")).distinct(), copies.count())
    packs = stored(own.join(wanted, "doc_id").mapInArrow(_packs, _PACK_FIELDS), "sets")
    groups = connected_components(_block_links(_unpacked(packs), _blocks(packs, parts)))
    of_set = copies.join(groups, F.col("first") == F.col("id"), "left").select("print", F.coalesce("component", "first").alias("found"))
    known = counted.join(of_set, "print", "left").select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
    nameless = own.where("doc_id is null").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return known.unionByName(nameless)


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and stay or go together;
    documents without an id or without words stay.
    """
    others = stored(join_similar(docs).where("doc_id <> component_id").select("doc_id").distinct(), "others")
    return docs.join(_sent_to_texts(others, others.count()), docs["doc_id"].cast("long") == others["doc_id"], "left_anti")
