"""Join helpers for looking up a few keys in a large ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_for_keys(
    table: DataFrame,
    requests: DataFrame,
    on: Sequence[tuple[str, str]],
) -> DataFrame:
    """Rows of ``table`` whose key appears in ``requests``.

    ``on`` pairs a table column with the request column holding its value.
    A left-semi join lets Spark build the hash table from the distinct
    requested keys, so when they are few (by Spark's size check) the ledger
    streams past a broadcast instead of being shuffled; the small result is
    then joined to the requests.
    """
    table_cols = [t for t, _ in on]
    keys = requests.select(*[F.col(r).alias(t) for t, r in on]).dropna().dropDuplicates()
    return table.join(keys, table_cols, "left_semi")
