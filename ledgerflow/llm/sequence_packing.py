"""Packs tokenised documents into as few fixed-length sequences as possible.

Only how many pieces there are of each length matters for the packing, and
that is at most ``capacity`` numbers however large the corpus. The driver
turns them into patterns, lists of lengths that share a sequence, each with
the number of sequences that use it. Spark then numbers the pieces of each
length and gives every piece its place in the patterns by a join.

Patterns are found by exact complement: the gap that a piece leaves is looked up
among single lengths, sums of two and sums of three, and a combination that
fills it exactly is used as often as its pieces last. What no combination fills
goes, longest first, where it leaves the least space.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.positions import with_start
from ledgerflow.llm.storage import stored
from ledgerflow.llm.tokens import encode_all

Pattern = tuple[tuple[int, ...], int]
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut what exceeds ``capacity``.

    Every document ends with ``end_id``. A longer one is cut into full pieces
    after a first piece with the rest; a null or empty text is one piece of
    length 1. Repeated documents and null ids are kept as they are.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode_all(tokenizer_file, map(pa.StringScalar.as_py, batch["text"])), strict=True
            ):
                ids += end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                    for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _exact_fills(counts: Mapping[int, int], capacity: int, most: int) -> tuple[list[Pattern], Counter[int]]:
    """Sequences that combinations of up to ``most`` pieces fill exactly beside a longer one, and the pieces left.

    All single fills come first, as pairs would use up pieces that longer ones
    need, and pairs come before triples for the same reason.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    patterns: list[Pattern] = []

    def use(*lengths: int) -> None:
        need = Counter(lengths)
        if times := min(left[length] // n for length, n in need.items()):
            left.subtract({length: n * times for length, n in need.items()})
            patterns.append((lengths, times))

    lengths = sorted(left, reverse=True)
    for longest in lengths:
        if longest == capacity:
            use(longest)
        elif left[longest] and left[capacity - longest] and capacity - longest <= longest:
            use(longest, capacity - longest)

    # The pairs of every sum, the most equal ones first. A triple is a length and the sum of a pair.
    pairs: dict[int, list[tuple[int, int]]] = {}
    still = [length for length in lengths if left[length]] if most > 1 else []
    for at, a in enumerate(reversed(still)):
        for b in still[len(still) - 1 - at :]:
            if a + b < capacity:
                pairs.setdefault(a + b, []).append((a, b))
    for longest in still:
        for a, b in pairs.get(capacity - longest, ()):
            if a <= longest and left[longest] and left[a] and left[b]:
                use(longest, a, b)
    for longest in still if most > 2 else []:
        for a in still:
            if a <= longest and left[longest]:
                for b, c in pairs.get(capacity - longest - a, ()):
                    if b <= a and left[longest] and left[a] and left[b] and left[c]:
                        use(longest, a, b, c)
    return patterns, left


def packing_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """``(lengths, sequences)`` pairs that use up ``counts`` (pieces by length).

    Exact fills of two or three pieces can save sequences or cost some, which
    depends on the lengths. So the packing with the fewest sequences is taken of
    those that allow fills of one, two and three pieces.
    """
    best, fewest = [], None
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    for most in (1, 2, 3):
        patterns, left = _exact_fills(counts, capacity, most)
        patterns += _best_fit(sorted(((length, n) for length, n in left.items() if n), reverse=True), capacity)
        used = sum(times for _, times in patterns)
        if fewest is None or used < fewest:
            best, fewest = patterns, used
        if fewest == least:
            break
    return best


def _best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Places ``(length, count)``, longest first, where each leaves the least space."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, count in pieces:
        while count:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:  # new sequences, each with as many of these pieces as fit
                each = min(capacity // length, count)
                lengths, times, room = (length,) * each, count // each, capacity - length * each
                count -= each * times
            else:
                opened, available = by_gap[gap].pop()
                each = min(gap // length, count)
                times = min(available, count // each)
                lengths, room = opened + (length,) * each, gap - length * each
                count -= each * times
                if available > times:
                    by_gap[gap].append((opened, available - times))
                if not by_gap[gap]:
                    del by_gap[gap]
            by_gap.setdefault(room, []).append((lengths, times))
    return [pattern for same in by_gap.values() for pattern in same]


def pack_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``length`` from 1 to ``capacity``).

    Within a sequence the pieces follow each other without gaps from offset 0.
    An empty table stays empty. ``pieces`` is stored first, as it is read
    several times and tokenising is what takes the time.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    places, sequence, used = [], 0, Counter()
    for lengths, times in packing_patterns(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    spark = pieces.sparkSession
    # Each pattern uses up a length or an open gap, so this table's size depends on capacity alone.
    table = spark.createDataFrame(places, "_length long, _from long, _to long, _shift long, offset long")
    key = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    numbered = with_start(pieces, ["length"], key, F.lit(1), sum(counts.values()), "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return numbered.join(F.broadcast(table), here).select(
        *pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"
    )
