"""Writing job outputs: each table goes to ``<location>/<name>.parquet`` and is
read back, which also cuts the lineage of later steps.

Independent tables are written as concurrent Spark jobs from driver threads,
so small writes share the executors instead of queueing one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from ledgerflow.schemas import WRITE_ORDER

MAX_CONCURRENT_WRITES = 8


def materialize(df: DataFrame, location: str, name: str) -> DataFrame:
    """Write ``df`` as ``<location>/<name>.parquet`` and return it read back.

    Ledger tables are sorted by date within each output file (no shuffle).
    """
    path = f"{location}/{name}.parquet"
    order = [c for c in WRITE_ORDER.get(name, ()) if c in df.columns]
    (df.sortWithinPartitions(*order) if order else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(frames: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently; returns them read back by name."""
    if len(frames) <= 1:
        return {name: materialize(df, location, name) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(frames))) as pool:
        futures = {name: pool.submit(materialize, df, location, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}
