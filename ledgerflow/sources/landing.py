"""Landing tables from raw statement files in a folder.

Statement files are read whole (``wholetext``), one row per file, with the
path and modification time Spark records for every file, which gives the same
``(file_path, delivered_at, content)`` shape as the landing tables, so every
parser and loader works on raw files too. Card records already extracted
from PDF statements are read as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas


def file_path() -> Column:
    """The path of the row's file. Spark records it percent-encoded; it is
    decoded here, with a literal ``+`` kept as it is."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def read_statement_files(spark: SparkSession, directory: str, file_glob: str) -> DataFrame:
    """Every file under ``directory`` (recursively) whose name matches ``file_glob``,
    as ``file_path``, ``delivered_at`` (modification time) and ``content``."""
    files = (
        spark.read.option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .text(directory, wholetext=True)
    )
    return files.select(
        file_path().alias("file_path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("content"),
    )


def read_card_record_files(spark: SparkSession, directory: str, file_glob: str = "*.json") -> DataFrame:
    """Extracted card statement records, one JSON object per line with
    ``statement_file_name``, ``delivered_at`` and ``transactions``."""
    return (
        spark.read.schema(schemas.CARD_STATEMENT_RECORDS)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .json(directory)
    )
