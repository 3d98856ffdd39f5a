"""Running totals within groups of which one may hold most of the rows.

A window over a whole group would sort it in one task. Instead each group is
cut into hash buckets of bounded size: a window runs inside each bucket, and
the bucket totals, a small table, give every bucket its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def with_start(
    df: DataFrame, group: Sequence[str], order: Sequence[str], size: Column, rows: int, name: str = "start_at"
) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group.

    The order within a group is by hash bucket, then by ``order``; rows equal
    in ``order`` may swap places. ``rows`` is the number of rows of ``df``,
    which is read twice and should be a stored table.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")).withColumn("_size", size)
    before = (Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*group, "_bucket").agg(F.sum("_size").alias("_total"))
    offsets = totals.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("_bucket").alias("_of"),
        F.coalesce(
            F.sum("_total").over(Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*before)), F.lit(0)
        ).alias("_offset"),
    )
    inside = F.coalesce(
        F.sum("_size").over(Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(*before)), F.lit(0)
    )
    same = F.col("_bucket") == F.col("_of")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        bucketed.withColumn("_inside", inside)
        .join(offsets, same)
        .withColumn(name, (F.col("_offset") + F.col("_inside")).cast("long"))
        .drop("_bucket", "_size", "_inside", "_of", "_offset", *[f"_{c}" for c in group])
    )
