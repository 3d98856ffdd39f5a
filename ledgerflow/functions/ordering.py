"""Distributed 1-based positions for sorted listings.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned and sorted by ``orderBy``; each
partition numbers its own rows, and a small table of per-partition counts
(one row per partition and group) turns those into global positions.

The numbered rows are written once to the shared folder and read back before
the counts are taken. Both uses must see the very same partitioning: computed
twice, the plan would run twice, and two range partitionings sample their
input independently, so their boundaries (and counts) could differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_location

_PID = "__lf_pid"
_LOCAL = "__lf_local"
_FIRST = "__lf_first"
_COUNT = "__lf_count"
_OFFSET = "__lf_offset"


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "ordinal",
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (within ``group``).

    With ``group`` the position restarts at 1 in every group; groups must be
    few (such as months), since the counts table grows with them. The order
    must be total (ties only between identical rows) for the numbering to be
    deterministic. This runs the sort and writes its result below the
    session's shared folder; sort by ``name`` to list the rows in order.
    """
    spark = df.sparkSession
    group_cols = [F.col(g) for g in group]
    ordered = df.orderBy(*[c.asc() for c in group_cols], *order)
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the record number inside the partition in the lower 33 bits.
    numbered = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL,
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
    )
    path = f"{new_location(spark, 'positions')}/rows.parquet"
    numbered.write.parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)

    stats = stored.groupBy(_PID, *group).agg(
        F.min(_LOCAL).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT)
    )
    running = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    stats = stats.withColumn(
        _OFFSET,
        F.coalesce(
            F.sum(_COUNT).over(running.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop(_COUNT)
    # The counts table has at most one row per partition and group, a bound
    # set by the partition count and the few groups, so it is broadcast.
    joined = stored.join(F.broadcast(stats), on=[_PID, *group], how="left")
    return joined.withColumn(
        name, (F.col(_OFFSET) + F.col(_LOCAL) - F.col(_FIRST) + 1).cast("long")
    ).drop(_PID, _LOCAL, _FIRST, _OFFSET)
