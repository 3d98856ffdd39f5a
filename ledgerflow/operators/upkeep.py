"""Upkeep of the ledgers: gaps between statements, debits stored twice, open loans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import DEBIT_NATURAL_KEY, MONEY_SUM
from ledgerflow.sources.tables import Ledgers

# This bank's account text goes on after a colon with the name of the statement.
STATEMENT_IN_ACCOUNT = "bunq"
ANNOTATIONS = ("tx_category", "remarks", "recurrence")


def account_balance_breaks(debits: DataFrame, archive: DataFrame) -> DataFrame:
    """Ledger rows whose start balance no earlier row of their account leads to.

    Rows of one day have no order, so a row may continue any other row of its
    day or any row of ``previous_date``, the account's latest earlier day. Rows
    of an account's first day and rows without a start balance are not listed.

    End balances are grouped before they are joined, so an account with very
    many rows is only ever looked up by day and amount.
    """
    account = F.when(F.col("bank") == STATEMENT_IN_ACCOUNT, F.substring_index("account", ":", 1)).otherwise(F.col("account"))
    columns = ("id", "bank", account.alias("account"), "tx_date", "start_balance", "end_balance")
    rows = (
        debits.select(F.lit(False).alias("archived"), *columns)
        .unionByName(archive.select(F.lit(True).alias("archived"), *columns))
        .where("account is not null and tx_date is not null")
    )
    day = ["bank", "account", "tx_date"]
    days = rows.select(*day).distinct().withColumn(
        "previous_date", F.lag("tx_date").over(Window.partitionBy("bank", "account").orderBy("tx_date"))
    )
    ends = rows.where("end_balance is not null").groupBy(*day, F.col("end_balance").alias("start_balance")).agg(
        F.count(F.lit(1)).alias("ends")
    )
    earlier = ends.select("bank", "account", F.col("tx_date").alias("previous_date"), "start_balance", F.lit(True).alias("continues"))
    itself = F.when(F.col("start_balance") == F.col("end_balance"), 1).otherwise(0)
    return (
        rows.where("start_balance is not null")
        .join(days.where("previous_date is not null"), day)
        .join(ends, [*day, "start_balance"], "left")
        .where(F.coalesce("ends", F.lit(0)) <= itself)
        .join(earlier, ["bank", "account", "previous_date", "start_balance"], "left_anti")
        .select("archived", "id", "bank", "account", "tx_date", "start_balance", "previous_date")
    )


def loan_balances(loans: DataFrame) -> DataFrame:
    """What each person owes (negative) or is owed, per currency, over all open loans.

    A loan is open until a settlement that still exists closes it. Names that
    differ in case or surrounding spaces are one person.
    """
    settlements = loans.select(F.col("id").alias("settling_loan_tx_link"))
    still_open = loans.where(~F.coalesce("is_settlement", F.lit(False))).join(settlements, "settling_loan_tx_link", "left_anti")
    return still_open.groupBy(F.lower(F.trim("counterparty")).alias("counterparty"), "currency").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.sum("tx_amount_borrowed").cast(MONEY_SUM).alias("balance"),
        F.min("tx_date").alias("oldest"),
    )


@dataclass(frozen=True)
class MergedDebits:
    """The debits left, and ``(id, merged_into)`` for each one removed."""

    debits: DataFrame
    removed: DataFrame


def merge_duplicate_debits(debits: DataFrame) -> MergedDebits:
    """Make one debit of those that are equal in every imported column.

    The lowest id stays. An annotation it lacks comes from the lowest id that
    has one; an empty text counts as an annotation.
    """
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(f"_{c}") for c in ANNOTATIONS}
    groups = (
        debits.groupBy(*[F.col(c).alias(f"_{c}") for c in DEBIT_NATURAL_KEY])
        .agg(F.min("id").alias("merged_into"), F.count(F.lit(1)).alias("_copies"), *first.values())
        .where("_copies > 1")
    )
    same = F.lit(True)
    for c in DEBIT_NATURAL_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # Only repeated debits have a group, so most rows pass this join unchanged.
    grouped = debits.join(groups, same, "left")
    kept = grouped.where("merged_into is null or merged_into = id").select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in ANNOTATIONS else F.col(c) for c in debits.columns]
    )
    return MergedDebits(kept, grouped.where("merged_into <> id").select("id", "merged_into"))


def _moved(df: DataFrame, reference: str, removed: DataFrame) -> DataFrame:
    """``df`` with references to removed debits pointing at those they were merged into."""
    moves = removed.select(F.col("id").alias("_removed"), "merged_into")
    joined = df.join(moves, F.col(reference) == F.col("_removed"), "left")
    return joined.withColumn(reference, F.coalesce("merged_into", reference)).select(*df.columns)


def move_debit_references(ledgers: Ledgers, removed: DataFrame) -> Ledgers:
    """Point cards, manual rows and loans at the debits that stayed."""
    return ledgers.with_tables(
        cards=_moved(ledgers.cards, "direct_debit_link", removed),
        manual=_moved(ledgers.manual, "correcting_debit_tx_ref", removed),
        loans=_moved(ledgers.loans, "debit_tx_reference", removed),
    )


def debit_references(ledgers: Ledgers) -> DataFrame:
    """``(id, named_by)``: how many card, manual and loan rows name each debit."""
    named = (
        ledgers.cards.select(F.col("direct_debit_link").alias("id"))
        .unionByName(ledgers.manual.select(F.col("correcting_debit_tx_ref").alias("id")))
        .unionByName(ledgers.loans.select(F.col("debit_tx_reference").alias("id")))
    )
    return named.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("named_by"))
