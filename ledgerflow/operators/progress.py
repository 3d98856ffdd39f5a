"""How far the hand work has come: the card-repayment linking backlog and the
share of spending still without a category, month by month.

Both are grouped aggregates (partially aggregated before their shuffle) over
one scan, joined to a calendar of the months in range so that empty months
show zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import Period, month_end, months_between
from ledgerflow.operators.monthly import month_calendar
from ledgerflow.operators.report import NOT_AVAILABLE
from ledgerflow.schemas import MONEY_SUM

# A card row is a repayment when one of its description elements reads this, or when it is linked to a debit.
REPAYMENT_MARK = "PAYMENT"


def repayment_backlog(
    spark: SparkSession, cards: DataFrame, first_month: dt.date | str, last_month: dt.date | str
) -> DataFrame:
    """Per month of the card row's date: repayment rows, how many are linked to
    their debit, and the count and amount of those still unlinked."""
    months = months_between(first_month, last_month)
    whole = Period(months[0], month_end(months[-1]))
    is_repayment = F.exists(
        F.coalesce(F.col("descriptions"), F.array()), lambda x: F.upper(F.trim(x)) == REPAYMENT_MARK
    ) | F.col("direct_debit_link").isNotNull()
    unlinked = F.col("direct_debit_link").isNull()
    per_month = (
        cards.filter(whole.contains("tx_date") & is_repayment)
        .groupBy(F.trunc("tx_date", "MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("repayments"),
            F.count("direct_debit_link").alias("linked"),
            F.count(F.when(unlinked, F.lit(1))).alias("unlinked"),
            F.sum(F.when(unlinked, F.col("tx_amount"))).cast(MONEY_SUM).alias("unlinked_amount"),
        )
    )
    return month_calendar(spark, first_month, last_month).join(per_month, "month", "left").select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("repayments", "linked", "unlinked")],
        F.coalesce(F.col("unlinked_amount"), F.lit(0)).cast(MONEY_SUM).alias("unlinked_amount"),
    )


def category_coverage(
    spark: SparkSession, statement_rows: DataFrame, first_month: dt.date | str, last_month: dt.date | str
) -> DataFrame:
    """Per month, from month-tagged statement rows: total spending (positive
    rows), the part without a category, and its share (NULL without spending)."""
    spending = F.col("tx_amount") > 0
    per_month = statement_rows.groupBy("month").agg(
        F.sum(F.when(spending, F.col("tx_amount"))).cast(MONEY_SUM).alias("spending"),
        F.sum(F.when(spending & (F.col("category") == NOT_AVAILABLE), F.col("tx_amount")))
        .cast(MONEY_SUM)
        .alias("unlabelled"),
        F.count(F.when(F.col("category") == NOT_AVAILABLE, F.lit(1))).alias("unlabelled_rows"),
    )
    out = month_calendar(spark, first_month, last_month).join(per_month, "month", "left").select(
        "month",
        F.coalesce(F.col("spending"), F.lit(0)).cast(MONEY_SUM).alias("spending"),
        F.coalesce(F.col("unlabelled"), F.lit(0)).cast(MONEY_SUM).alias("unlabelled"),
        F.coalesce(F.col("unlabelled_rows"), F.lit(0)).cast("long").alias("unlabelled_rows"),
    )
    return out.withColumn(
        "unlabelled_share",
        F.when(F.col("spending") > 0, F.round(F.col("unlabelled") / F.col("spending"), 4)).cast("decimal(10,4)"),
    )
