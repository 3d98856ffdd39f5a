"""New row ids that are distinct and unused.

New rows get ``max(existing id) + position``. Ids need no global order, only
distinct values that do not depend on how the input is partitioned, so the
rows are numbered within hash buckets of their key (a window over one bucket,
ordered by the key) and each bucket is offset by the sizes of the buckets
before it. Keys are unique, so buckets are even; the bucket-size table has one
row per bucket and is broadcast. Every step is a function of the data alone,
so a recomputed task gives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__lf_bucket"
_POSITION = "__lf_position"
_OFFSET = "__lf_offset"


def assign_ids(
    new_rows: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    name: str = "id",
    existing_col: str = "id",
    buckets: int | None = None,
    above: int = 0,
) -> DataFrame:
    """Add ``name`` to ``new_rows``, above ``above`` and every id in ``existing``.

    ``key`` must identify a new row (rows equal in it may swap ids). ``above``
    keeps clear of ids that no row has but something still names.
    """
    spark = new_rows.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = existing.select(F.greatest(F.max(existing_col), F.lit(above)).cast("long")).scalar()
    keyed = new_rows.withColumn(_BUCKET, F.pmod(F.xxhash64(*key), F.lit(count)).cast("int"))
    numbered = keyed.withColumn(
        _POSITION,
        F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*[F.col(k).asc() for k in key])),
    )
    sizes = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(F.lit(0)).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        numbered.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, (base + F.col(_OFFSET) + F.col(_POSITION)).cast("long"))
        .drop(_BUCKET, _POSITION, _OFFSET)
    )
