"""Finds the payments that return every month or year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.upkeep import STATEMENT_IN_ACCOUNT
from ledgerflow.schemas import CARD_KEY
from ledgerflow.sources.tables import Ledgers

PERIODS = {"Monthly": 1, "Yearly": 12}
MOST_DAYS_OFF = 3
GROUP = ("ledger", "account", "incoming", "payee")


def _payments(ledgers: Ledgers) -> DataFrame:
    """Rows of all ledgers with what tells that two of them are the same payment: account, direction and text."""
    none = {"id": "long", CARD_KEY[0]: "string", CARD_KEY[1]: "long"}

    def rows(table: DataFrame, ledger: str, account: Column, text: Column) -> DataFrame:
        keys = [F.col(c) if c in table.columns else F.lit(None).cast(t).alias(c) for c, t in none.items()]
        return table.select(
            F.lit(ledger).alias("ledger"), *keys, account.alias("account"), (F.col("tx_amount") > 0).alias("incoming"),
            F.regexp_replace(F.lower(text), r"[ \r\n0-9]", "").alias("payee"), "tx_date", "tx_amount",
        )

    own = F.when(F.col("bank") == STATEMENT_IN_ACCOUNT, F.substring_index("account", ":", 1)).otherwise(F.col("account"))
    payments = (
        rows(ledgers.debits, "debit", F.concat("bank", F.lit(" "), own), F.col("description"))
        .unionByName(rows(ledgers.cards, "card", F.col("card_number"), F.concat_ws("", "descriptions")))
        .unionByName(rows(ledgers.manual, "manual", F.lit(""), F.col("description")))
    )
    return payments.where("tx_amount <> 0 and tx_date is not null and account is not null and payee <> ''").drop("tx_amount")


def find_recurring_payments(ledgers: Ledgers) -> DataFrame:
    """Each ledger row that is part of a series, with ``recurrence``, ``Monthly`` or ``Yearly``.

    A series is three or more successive dates of one payment, each a month or a
    year after the one before, give or take ``MOST_DAYS_OFF`` days. Rows count
    whatever label they have. The windows run over distinct dates, so a payment
    made many times a day is no larger than any other.
    """
    payments = _payments(ledgers)
    dates = payments.select(*GROUP, "tx_date").distinct()
    by_date = Window.partitionBy(*GROUP).orderBy("tx_date")
    before = F.lag("tx_date").over(by_date)
    steps = {
        name: F.coalesce(F.abs(F.date_diff("tx_date", F.add_months(before, months))) <= MOST_DAYS_OFF, F.lit(False)) for name, months in PERIODS.items()
    }
    dates = dates.withColumns(steps)

    def in_series(name: str) -> Column:
        """Two steps in a row, of which this date is the end, the middle or the start."""
        at = [F.coalesce(F.lag(name, -i).over(by_date), F.lit(False)) for i in (-1, 0, 1, 2)]
        return (at[0] & at[1]) | (at[1] & at[2]) | (at[2] & at[3])

    recurrence = F.coalesce(*[F.when(in_series(name), F.lit(name)) for name in PERIODS])
    found = dates.withColumn("recurrence", recurrence).where("recurrence is not null").select(*GROUP, "tx_date", "recurrence")
    return payments.join(found, [*GROUP, "tx_date"]).select("ledger", "id", *CARD_KEY, "recurrence")
