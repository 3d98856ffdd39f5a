"""CSV export of the expenditure statement.

Spark writes one part file per partition, in parallel. The parts of a
range-sorted statement hold consecutive slices of it, so concatenating them in
partition order behind one header line gives the single file users download.
The concatenation uses the file system's own in-place concatenation where it
has one (HDFS) and otherwise streams the parts once through the Hadoop file
system API, so it works on any storage Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import Period

CSV_COLUMNS = [
    "tx_amount",
    "source",
    "id",
    "category",
    "subcategory",
    "remarks",
    "description",
    "tx_date",
]

# NULL is an empty field and an empty string is "", quotes are doubled, and
# leading or trailing spaces are kept.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def statement_file_name(period: Period) -> str:
    return f"{period.label()}_all-tx.csv"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_statement_csv(statement: DataFrame, period: Period, folder: str) -> str:
    """Write the numbered statement as ``<folder>/<start>_to_<end>_all-tx.csv``.

    Rows come in ``ordinal`` order; amounts have two decimals, dates are ISO.
    Returns the path of the file.
    """
    spark = statement.sparkSession
    parts = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    target = f"{folder.rstrip('/')}/{statement_file_name(period)}"
    (
        statement.orderBy("ordinal")
        .select(
            F.col("tx_amount").cast("string").alias("tx_amount"),
            *[F.col(c) for c in CSV_COLUMNS[1:-1]],
            F.date_format("tx_date", "yyyy-MM-dd").alias("tx_date"),
        )
        .write.options(**CSV_OPTIONS)
        .option("header", "false")
        .csv(parts)
    )
    _concatenate(spark, parts, target, ",".join(CSV_COLUMNS) + "\n")
    return target


def _concatenate(spark: SparkSession, parts: str, target: str, header: str) -> None:
    """Join the header and the part files, in partition order, into ``target``.

    Where the file system can concatenate files in place (HDFS), the parts are
    appended to the header file without copying their bytes; elsewhere they
    are streamed into the target once.
    """
    fs, parts_path = _hadoop_fs(spark, parts)
    _, target_path = _hadoop_fs(spark, target)
    jvm = spark.sparkContext._jvm
    part_paths = [
        s.getPath()
        for s in sorted(fs.listStatus(parts_path), key=lambda s: str(s.getPath().getName()))
        if str(s.getPath().getName()).startswith("part-")
    ]
    if _concat_in_place(spark, fs, target_path, part_paths, header):
        fs.delete(parts_path, True)
        return
    out = fs.create(target_path, False)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for path in part_paths:
            stream = fs.open(path)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    # The part files were made by this call only; remove them.
    fs.delete(parts_path, True)


def _concat_in_place(spark: SparkSession, fs, target_path, part_paths, header: str) -> bool:
    """Try the file system's own concatenation; False when it has none."""
    if not part_paths or fs.getUri().getScheme() in ("file", None):
        return False
    out = fs.create(target_path, False)
    try:
        out.write(bytearray(header.encode("utf-8")))
    finally:
        out.close()
    gateway = spark.sparkContext._gateway
    sources = gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(part_paths))
    for i, path in enumerate(part_paths):
        sources[i] = path
    try:
        fs.concat(target_path, sources)
        return True
    except Exception:
        # No in-place concatenation here: drop the header file made above and
        # let the caller stream the parts instead.
        fs.delete(target_path, False)
        return False


def _open_records(lines: DataFrame) -> dict[int, int]:
    """The blocks of the file that begin inside a quoted field, each with the block in which that record begins."""
    odd = F.count_if(F.regexp_count("line", F.lit('"')) % 2 == 1)
    found, quoted, began = {}, False, 0
    for block, changes in sorted(lines.groupBy("block").agg(odd).collect()):  # one row per block
        if quoted:
            found[block] = began
        if changes:
            began, quoted = block, quoted ^ (changes % 2 == 1)
    return found


def _records(lines: DataFrame) -> DataFrame:
    """The file's records in column ``record``, without the header; fields may hold line ends.

    Blocks are read in parallel. What a block has of a record that begins in an
    earlier one is put behind the piece there.
    """
    began = _open_records(lines)
    schema = pa.schema([("block", pa.int64()), ("began", pa.int64()), ("late", pa.bool_()), ("record", pa.string())])

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records and pieces of them; ``began`` is set for pieces, and those from a later block are ``late``."""
        at, held, quoted, late, header = None, [], False, False, False
        for batch in batches:
            found = []
            for block, line in zip(batch["block"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if block != at:
                    if held:
                        found.append((at, began[at] if late else at, late, "\n".join(held)))
                    at, held, quoted, late, header = block, [], block in began, block in began, block == 0
                held.append(line)
                quoted ^= line.count('"') % 2 == 1
                if not quoted:
                    if not header:
                        found.append((at, began[at] if late else None, late, "\n".join(held)))
                    held, late, header = [], False, False
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
        if held:
            row = (at, began[at] if late else at, late, "\n".join(held))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

    found = lines.mapInArrow(join_lines, "block bigint, began bigint, late boolean, record string")
    if not began:
        return found.select("record")
    # One record at most runs on from a block, so these pieces are few.
    pieces = F.array_sort(F.collect_list(F.struct("block", "record")))
    rest = found.where("late").groupBy("began").agg(F.array_join(pieces["record"], "\n").alias("rest"))
    return found.where("not late").join(F.broadcast(rest), "began", "left").select(F.concat_ws("\n", "record", "rest").alias("record"))


def read_statement_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported statement back, every column as text, in as many tasks as the file has blocks."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # An unquoted empty field is NULL and a quoted one ("") an empty string; the
    # reader tells them apart only if its NULL marker is not the empty string.
    options = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0000", "multiLine": "true"}
    return _records(lines).select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")
