"""Exact top-k inner products over a bit-sliced index.

The index stores blocks of rows by bits: for each attribute and each binary
digit, one bitmap with a bit per row. A query multiplies and adds with bitmap
arithmetic: for each one bit of its weight, an attribute's slices enter the
sum, shifted; full adders turn three bitmaps of one significance into a sum
and a carry until one is left. The result, the scores of all rows of a block,
is bit-sliced too, so the best rows are selected from the most significant
slice downward. Rows tied at the boundary are told apart by their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

ROWS_PER_BLOCK = 8192
QUERIES_PER_CHUNK = 256
BLOCKS_PER_TASK = 32
CHUNKS_PER_TASK = 256
_TASKS = 64  # a small table is dealt out to about so many
_BLOCK_SCHEMA = "ids binary, low binary, slices binary, bits int"
_CHUNK_SCHEMA = "query_ids binary, queries binary, type string"


def slice_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(low, slices)``: each attribute's least value, and the bitmaps of what lies above it.

    ``slices[attribute, bit]`` has one bit per row, padded to whole 64-bit words.
    """
    low = vectors.min(axis=0)
    above = (vectors - low).T
    bits = max(1, int(above.max()).bit_length())
    padded = np.zeros((above.shape[0], -(-above.shape[1] // 64) * 64), np.int64)
    padded[:, : above.shape[1]] = above
    planes = (padded[:, None, :] >> np.arange(bits)[:, None] & 1).astype(bool)
    return low, np.packbits(planes, axis=-1, bitorder="little").view(np.uint64)


def score_slices(query: np.ndarray, slices: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The bitmaps of every row's score above a base, least significant first, and that base.

    An attribute with a negative weight enters by its complement, so that all terms add.
    """
    bits = slices.shape[1]
    weights = np.abs(query)
    base = -int(weights[query < 0].sum()) * ((1 << bits) - 1)
    turned = np.where((query < 0)[:, None, None], ~slices, slices)
    levels: list[list[np.ndarray]] = [[] for _ in range(bits + int(weights.max(initial=0)).bit_length())]
    for shift in range(int(weights.max(initial=0)).bit_length()):
        own = turned[(weights >> shift & 1).astype(bool)]
        for bit in range(bits):
            levels[shift + bit].append(own[:, bit])
    sums, at = [], 0
    while at < len(levels):
        level = np.concatenate(levels[at]) if levels[at] else np.zeros((0, slices.shape[2]), np.uint64)
        carries = []
        while len(level) > 1:
            third = len(level) // 3
            if third:
                a, b, c = level[:third], level[third : 2 * third], level[2 * third : 3 * third]
                half = a ^ b
                carries.append(a & b | c & half)
                level = np.concatenate([half ^ c, level[3 * third :]])
            else:
                carries.append(level[:1] & level[1:])
                level = level[:1] ^ level[1:]
        if carries:
            if at + 1 == len(levels):
                levels.append([])
            levels[at + 1] += carries
        sums.append(level[0] if len(level) else np.zeros(slices.shape[2], np.uint64))
        at += 1
    return sums, base


def best_rows(sums: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows (indexes) with the highest scores among the bitmap ``rows``, ties to the first ones."""
    sure, tied = np.zeros_like(rows), rows
    for level in reversed(sums):
        ones = tied & level
        count = int(np.bitwise_count(sure | ones).sum())
        if count > k:
            tied = ones
        else:
            sure, tied = sure | ones, tied & ~level
        if count == k:
            tied = np.zeros_like(rows)
            break
    indexes = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
    return np.concatenate([indexes[0], indexes[1][: k - len(indexes[0])]])


def _quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Whole-number attributes; vectors that are null, empty or hold a null or non-finite value are left out."""
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    usable = F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & F.col(id_column).isNotNull() & finite
    return vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), whole.alias("v"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's vectors; shorter ones end with zeros."""
    out = np.zeros((batch.num_rows, width), np.int64)
    lists = batch["v"]
    lengths = lists.value_lengths().to_numpy()
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _grid(blocks: int, queries: int) -> tuple[int, int]:
    """Into how many parts the index and the queries are cut; each part of one meets each part of the other in a task."""
    chunks = max(1, -(-queries // QUERIES_PER_CHUNK))
    rows = max(-(-blocks // BLOCKS_PER_TASK), min(blocks, _TASKS))
    return rows, max(-(-chunks // CHUNKS_PER_TASK), min(chunks, -(-_TASKS // rows)))


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows ``(query_id, vec_id, score)`` of each query."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def nearest(
    vectors: DataFrame, k: int = 5, query_every: int = 50, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    Attributes are ``floor(scale * x)``. Queries are the rows whose id is a
    multiple of ``query_every``; rows that share a query's id are not its
    candidates. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``;
    ties go to the smaller id. An empty table gives no rows.
    """
    whole = stored(_quantised(vectors, id_column, vector_column, scale), "vectors")
    is_query = F.col("id") % query_every == 0
    total, asked, width = whole.select(F.count(F.lit(1)), F.count_if(is_query), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks = max(1, -(-total // ROWS_PER_BLOCK))
    index_parts, query_parts = _grid(blocks, asked)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["id"].to_numpy(), _matrix(b, width)) for b in batches if b.num_rows]
        if held:
            ids, rows = (np.concatenate(x) for x in zip(*held, strict=True))
            for at in range(0, len(ids), 2 * ROWS_PER_BLOCK):  # hashing makes few partitions longer than that
                low, slices = slice_rows(rows[at : at + 2 * ROWS_PER_BLOCK])
                own = ids[at : at + 2 * ROWS_PER_BLOCK]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (own, low, slices)] + [pa.array([slices.shape[1]], pa.int32())],
                    names=["ids", "low", "slices", "bits"],
                )

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_PER_CHUNK):
                part = batch.slice(at, QUERIES_PER_CHUNK)
                queries = _matrix(part, width)
                most = max(queries.max(initial=0), -1 - queries.min(initial=0))
                kind = np.dtype(next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max))
                values = [part["id"].to_numpy().tobytes(), queries.astype(kind).tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.binary()) for v in values] + [pa.array([kind.str])], names=["query_ids", "queries", "type"]
                )

    def search_block(query_ids: np.ndarray, queries: np.ndarray, block: dict) -> Iterator[np.ndarray]:
        ids, low = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["low"], np.int64)
        slices = np.frombuffer(block["slices"], np.uint64).reshape(width, block["bits"], -1)
        for query_id, query in zip(query_ids, queries, strict=True):
            sums, base = score_slices(query, slices)
            others = np.zeros(slices.shape[2] * 64, np.uint8)
            others[: len(ids)] = ids != query_id
            rows = best_rows(sums, np.packbits(others, bitorder="little").view(np.uint64), k)
            score = np.full(len(rows), base + int(query @ low))
            for significance, level in enumerate(sums):
                score += (level[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << significance
            yield np.stack([np.full(len(rows), query_id), ids[rows], score], axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query of the task with its best rows in all blocks of the task."""
        held = [row for batch in batches for row in batch.to_pylist()]
        own = [row for row in held if row["ids"] is not None]
        for chunk in held:
            if own and chunk["query_ids"] is not None:
                query_ids = np.frombuffer(chunk["query_ids"], np.int64)
                queries = np.frombuffer(chunk["queries"], chunk["type"]).reshape(-1, width).astype(np.int64)
                found = np.zeros((0, 3), np.int64)
                for block in own:
                    found = _best(np.concatenate([found, *search_block(query_ids, queries, block)]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], names=["query_id", "vec_id", "score"])

    index = stored(
        whole.repartition(blocks, "id").sortWithinPartitions("id").mapInArrow(build, _BLOCK_SCHEMA)
        .withColumn("row", F.spark_partition_id() % index_parts),
        "index",
    )
    queries = whole.where(is_query).repartition(query_parts).mapInArrow(chunk, _CHUNK_SCHEMA).withColumn("column", F.spark_partition_id())
    # A grid of tasks: every part of the index goes to a row of them, every part of the queries to a column.
    every = index.withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))).unionByName(
        queries.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(index_parts - 1)))), allowMissingColumns=True
    )
    tasks = every.withColumn("task", (F.col("row") * query_parts + F.col("column")).cast("int")).repartitionById(index_parts * query_parts, "task")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = tasks.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
