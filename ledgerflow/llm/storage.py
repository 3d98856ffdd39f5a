"""Tables written once to the shared folder and read back.

Writing cuts the lineage: later steps and retried tasks read the stored rows
instead of computing them again, whichever executor made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh place below the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{new_location(spark, 'llm')}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
