"""What a stream has stored after each of its batches.

A batch writes to ``<output>/version=<n>/attempt=<id>`` and ends with a small
file that lists the *runs*, Parquet tables of added or changed rows, that make
up every table from then on. The next batch reads that list and never looks at
older folders. As soon as ``FAN_IN`` runs of one level have come together they
are merged into one of the next level, so a table has few runs however long the
stream goes on, and a row is written again only once a level.

A batch that is replayed after a crash writes a new attempt. An attempt counts
once its list exists, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FAN_IN = 8
_LIST = "runs.json"
_VERSION = re.compile(r"^version=(\d+)$")


@dataclass(frozen=True)
class Run:
    level: int
    path: str


@dataclass
class Version:
    """The runs of each table, oldest first."""

    runs: dict[str, list[Run]] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        return [run.path for run in self.runs.get(table, [])]


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path)) if fs.exists(path) else []


def _read_attempt(spark: SparkSession, attempt: str) -> Version | None:
    fs, path = _fs(spark, f"{attempt}/{_LIST}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version({table: [Run(*run) for run in runs] for table, runs in json.loads(text).items()})


def _folder(output_dir: str, number: int) -> str:
    return f"{output_dir.rstrip('/')}/version={number:012d}"


def latest_version(spark: SparkSession, output_dir: str, before: int | None = None) -> Version:
    """The last complete version (before ``before``), or an empty one."""

    def complete(folder: str) -> Version | None:
        return next(filter(None, (_read_attempt(spark, attempt) for attempt in _children(spark, folder))), None)

    if before and (found := complete(_folder(output_dir, before - 1))):
        return found
    folders = [c for c in _children(spark, output_dir) if _VERSION.match(c.rsplit("/", 1)[-1])]
    for folder in reversed(folders):
        if before is None or folder.rsplit("/", 1)[-1] < _folder("", before).lstrip("/"):
            if found := complete(folder):
                return found
    return Version()


class Attempt:
    """One try at writing a version, which starts from the one before."""

    def __init__(self, spark: SparkSession, output_dir: str, number: int) -> None:
        self.spark = spark
        self.before = latest_version(spark, output_dir, number) if number else Version()
        self.after = Version(dict(self.before.runs))
        self.folder = f"{_folder(output_dir, number)}/attempt={uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def add(self, df: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Store the next run of ``table``; ``merge`` cleans up the rows of merged runs."""
        added = self.write(df, table)
        runs = [*self.before.runs.get(table, []), Run(0, f"{self.folder}/{table}.parquet")]
        level = 0
        while len(same := [run for run in runs if run.level == level]) >= FAN_IN:
            name = f"{table}_level{level + 1}"
            self.write(merge(self.spark.read.schema(df.schema).parquet(*[run.path for run in same])), name)
            # Higher levels are older, so the merged run takes the place of those it was made of.
            runs = [run for run in runs if run.level > level] + [Run(level + 1, f"{self.folder}/{name}.parquet")]
            level += 1
        self.after.runs[table] = runs
        return added

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Store ``table`` whole."""
        written = self.write(df, table)
        self.after.runs[table] = [Run(0, f"{self.folder}/{table}.parquet")]
        return written

    def complete(self) -> None:
        """Write the list of runs, under its final name only once it is whole."""
        text = json.dumps({table: [[run.level, run.path] for run in runs] for table, runs in self.after.runs.items()})
        fs, unfinished = _fs(self.spark, f"{self.folder}/_{_LIST}")
        out = fs.create(unfinished)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        fs.rename(unfinished, _fs(self.spark, f"{self.folder}/{_LIST}")[1])
