"""The expenditure report in euros. The plain report adds amounts of all currencies as if they were one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import Period
from ledgerflow.operators import report
from ledgerflow.sources.tables import Ledgers

EURO = "EUR"


def euro_rates(cards: DataFrame, period: Period) -> DataFrame:
    """Euros per unit of each foreign currency on every day of the period, from what the card paid for it.

    A rate holds until the next day with payments in the currency. There is one
    row per currency and day, so amounts find their rate by equality.
    """
    paid = (
        cards.where("tx_amount is not null and foreign_amount <> 0 and foreign_currency is not null")
        .where((F.col("tx_date") <= F.lit(period.end)) & (F.col("foreign_currency") != EURO))
        .groupBy(F.col("foreign_currency").alias("currency"), F.col("tx_date").alias("since"))
        .agg((F.sum(F.abs("tx_amount")).cast("double") / F.sum(F.abs("foreign_amount")).cast("double")).alias("rate"))
    )
    following = F.lead("since").over(Window.partitionBy("currency").orderBy("since"))
    held = (
        paid.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(period.end)))
        .withColumn("since", F.greatest("since", F.lit(period.start)))
        .where("until >= since")
    )
    return held.select("currency", F.explode(F.sequence("since", "until")).alias("tx_date"), "rate")


def statement_in_euros(
    ledgers: Ledgers,
    period: Period,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Sequence[str] = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """The statement's rows with their ``currency`` and ``euros``; a missing currency means euros.

    ``euros`` is NULL while the card has never paid in the currency.
    """
    legs = (
        report.debit_leg(ledgers.debits, ledgers.manual, ledgers.cards, ledgers.loans, period, lookback_months, keep=("currency",))
        .unionByName(report.card_leg(ledgers.cards, period).withColumn("currency", F.lit(EURO)))
        .unionByName(report.manual_leg(ledgers.manual, period, keep=("currency",)))
        .withColumn("currency", F.coalesce("currency", F.lit(EURO)))
    )
    rows = report.to_statement(report.categorise(legs, ledgers.categories), excluded)
    rate = F.when(F.col("currency") == EURO, F.lit(1.0)).otherwise(F.col("rate"))
    return rows.join(euro_rates(ledgers.cards, period), ["currency", "tx_date"], "left").select(
        "source", "id", "category", "subcategory", "tx_date", "tx_amount", "currency", (F.col("tx_amount").cast("double") * rate).alias("euros")
    )


def category_totals(statement: DataFrame) -> DataFrame:
    """Net euros per category and subcategory, and the number of rows ``without_rate`` that they leave out."""
    return statement.groupBy("category", "subcategory").agg(
        F.coalesce(F.sum("euros"), F.lit(0.0)).alias("euros"), F.count_if(F.col("euros").isNull()).alias("without_rate")
    )


def total_expenditure(totals: DataFrame) -> DataFrame:
    """The sum of the groups in which more was spent than received."""
    return totals.agg(F.coalesce(F.sum(F.when(F.col("euros") > 0, F.col("euros"))), F.lit(0.0)).alias("total_expenditure"))
