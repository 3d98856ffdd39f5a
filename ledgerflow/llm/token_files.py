"""Token ids in compact files: frequency-ranked ids in whole bytes.

A file is one row of a Parquet table, so it is committed, retried and read
like any Spark output. It holds the documents of one stretch of ascending
``doc_id``:

* ``vocabulary``: the ids that occur, most frequent first (ties: smaller id);
  an id is stored as its place in this list, so frequent ids take one byte;
* ``data``: the places, each in 1 to 4 little-endian bytes;
* ``control``: apart from the data, two bits for each place with its number of
  bytes less one, four to a byte, lowest bits first. The reader turns these
  bytes into lengths by one table lookup and so finds all places at once;
* ``doc_ids`` and ``lengths``: whose ids these are;
* ``part``, ``number``, ``before``: the file's place in the order, and the ids
  in earlier files of its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.tokens import encode_all

FILE_SCHEMA = (
    "part int, number int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "vocabulary binary, control binary, data binary"
)
READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
# For each control byte, the number of bytes of its four places.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(vocabulary, control, data)`` of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    by_count = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    place_of = np.zeros(len(counts), "<u4")
    place_of[by_count] = np.arange(len(by_count))
    places = place_of[ids]
    extra = (places >= 1 << 8).astype(np.uint8) + (places >= 1 << 16) + (places >= 1 << 24)
    padded = np.zeros(-(-len(places) // 4) * 4, np.uint8)
    padded[: len(places)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    widest = int(extra.max(initial=0)) + 1
    data = places.view(np.uint8).reshape(-1, 4)[:, :widest][np.arange(widest) <= extra[:, None]]
    return by_count.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(vocabulary: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    stream = np.frombuffer(data, np.uint8)
    first = np.cumsum(lengths) - lengths
    places = stream[first].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        places[longer] |= stream[first[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(vocabulary, "<u4")[places]


def token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, file_tokens: int = 2_000_000) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and return the stored table of files.

    Every document ends with ``end_id``; a null or empty text has only that.
    Files follow ascending ``doc_id`` (null first; documents that share an id
    in any order) and end with the first document that fills ``file_tokens``.
    An empty table gives no files. Other columns are ignored.
    """
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def file() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, number, before, len(ids), doc_ids, [len(t) // 4 for t in texts], *pack_ids(ids)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, _ARROW_TYPES, strict=True)], names=_NAMES
            )

        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode_all(tokenizer_file, map(pa.StringScalar.as_py, batch["text"])), strict=True
            ):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= file_tokens:
                    yield file()
                    number, before, held = number + 1, before + held, 0
                    doc_ids, texts = [], []
        if texts:
            yield file()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return stored(ordered.mapInArrow(write, FILE_SCHEMA), "token_files")


_NAMES = ["part", "number", "before", "n_tokens", "doc_ids", "lengths", "vocabulary", "control", "data"]
_ARROW_TYPES = [
    pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
    pa.binary(), pa.binary(), pa.binary(),
]


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode a table of files: one row per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    its own with the end id, ``ids_crc32`` the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    # One row per part, so bounded by the number of partitions that wrote the files.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("part_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["vocabulary"], row["control"], row["data"], row["n_tokens"])
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                start = row["part_start"] + row["before"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.join(F.broadcast(starts), "part").mapInArrow(read, READ_SCHEMA)
