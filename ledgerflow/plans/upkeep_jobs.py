"""Upkeep jobs over a folder of ledger tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import booking_order, categorising, entries, recurring, references, suggestions, upkeep
from ledgerflow.plans import defaults
from ledgerflow.plans.storage import materialize, materialize_all
from ledgerflow.session import new_location
from ledgerflow.sources.tables import read_ledgers, read_table


def account_balance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where an account's balance does not run on, so that statements are missing."""
    return upkeep.account_balance_breaks(
        read_table(spark, tables_dir, "debit_transactions"), read_table(spark, tables_dir, "debit_archive")
    )


def loan_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open loans netted per person and currency."""
    return upkeep.loan_balances(read_table(spark, tables_dir, "loans"))


def merge_duplicate_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge debits stored more than once; returns the debits left and what names them.

    The new debit, card, manual and loan tables are written to a fresh folder,
    and so is ``merged_debits``, which says where each removed id went.
    """
    location = new_location(spark, "merge_duplicate_debits")
    ledgers = read_ledgers(spark, tables_dir)
    merged = upkeep.merge_duplicate_debits(ledgers.debits)
    removed = materialize(merged.removed, location, "merged_debits")
    moved = upkeep.move_debit_references(ledgers, removed)
    written = materialize_all(
        {
            "debit_transactions": merged.debits,
            "credit_card_transactions": moved.cards,
            "manual_transactions": moved.manual,
            "loans": moved.loans,
        },
        location,
    )
    new = ledgers.with_tables(
        cards=written["credit_card_transactions"], manual=written["manual_transactions"], loans=written["loans"]
    )
    copies = removed.groupBy(F.col("merged_into").alias("id")).agg((F.count(F.lit(1)) + 1).alias("copies"))
    return (
        written["debit_transactions"]
        .join(copies, "id", "left")
        .join(upkeep.debit_references(new), "id", "left")
        .select(
            "id", *upkeep.ANNOTATIONS,
            F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
            F.coalesce("named_by", F.lit(0)).cast("long").alias("named_by"),
        )
    )


def audit_after_edits(spark: SparkSession, tables_dir: str, today: dt.date = defaults.TODAY) -> DataFrame:
    """Apply all entry requests to new tables, then list every broken reference and disagreeing link."""
    location = new_location(spark, "audit_after_edits")
    ledgers, requests = read_ledgers(spark, tables_dir), read_table(spark, tables_dir, "entry_requests")
    judged = materialize(entries.judge_entries(requests, ledgers, today), location, "judged_requests")
    entered = entries.apply_entries(judged, ledgers, references.highest_named_id(ledgers, requests))
    new = materialize_all({"tx_categories": entered.categories, "manual_transactions": entered.manual, "loans": entered.loans}, location)
    return references.broken_references(
        ledgers.with_tables(categories=new["tx_categories"], manual=new["manual_transactions"], loans=new["loans"])
    )


def suggest_repayment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank debit that probably paid each unlinked card repayment."""
    return suggestions.suggest_repayment_links(
        read_table(spark, tables_dir, "credit_card_transactions"), read_table(spark, tables_dir, "debit_transactions")
    )


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase behind each card refund."""
    return suggestions.match_refunds(read_table(spark, tables_dir, "credit_card_transactions"))


def predict_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every uncategorised row; how good they are is written beside them as ``accuracy``."""
    location = new_location(spark, "predict_categories")
    rows = materialize(categorising.categorisable_rows(read_ledgers(spark, tables_dir)), location, "rows")
    materialize(categorising.held_back_accuracy(rows.where("category_id is not null")), location, "accuracy")
    return materialize(categorising.predict_categories(rows), location, "suggested_categories")


def find_recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments that return every month or year."""
    return recurring.find_recurring_payments(read_ledgers(spark, tables_dir))


def _account_days(spark: SparkSession, tables_dir: str, job: str, single: bool = False) -> DataFrame:
    rows = booking_order.ledger_rows(read_table(spark, tables_dir, "debit_transactions"), read_table(spark, tables_dir, "debit_archive"))
    days = booking_order.account_days(booking_order.single_rows(rows) if single else rows)
    return materialize(days, new_location(spark, job), "account_days")


def order_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's rows, archived ones included, in the order the bank booked them."""
    return booking_order.order_account_rows(_account_days(spark, tables_dir, "order_account_rows"))


def balance_history(
    spark: SparkSession, tables_dir: str, months: tuple[str | dt.date, str | dt.date] = defaults.BALANCE_MONTHS
) -> DataFrame:
    """What every account held at the end of each month."""
    return booking_order.balance_history(_account_days(spark, tables_dir, "balance_history", single=True), *months)
