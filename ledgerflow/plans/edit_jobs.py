"""Edit jobs: judge a table of requests, write the new ledger tables and the
rejected requests to a fresh location, and return the result.

Parquet tables cannot be updated in place, so each run writes complete new
tables under ``new_location(...)``; readers switch to them. The judged
requests are written first and read back, so the validation joins run once
even though both the outcome report and the new tables need them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import annotations, entries
from ledgerflow.plans import defaults
from ledgerflow.plans.storage import materialize, materialize_all
from ledgerflow.session import new_location
from ledgerflow.sources.tables import read_ledgers, read_table


# ---------------------------------------------------------------- annotations


def _set_field(spark: SparkSession, tables_dir: str, field: str) -> DataFrame:
    """Apply only the requests for ``field``; all three ledgers use the stored verdicts."""
    ledgers = read_ledgers(spark, tables_dir)
    requests = read_table(spark, tables_dir, "annotation_requests").filter(F.col("field") == field)
    location = new_location(spark, "annotation_requests")
    judged = materialize(annotations.judge_annotations(requests, ledgers), location, "judged_requests")
    return annotations.ledger_view(annotations.apply_annotations(judged, ledgers, (field,)), field)


def set_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every ledger row after the pending category requests."""
    return _set_field(spark, tables_dir, "tx_category")


def set_remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remarks of every ledger row after the pending remark requests."""
    return _set_field(spark, tables_dir, "remarks")


def set_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurrence of every ledger row after the pending recurrence requests."""
    return _set_field(spark, tables_dir, "recurrence")


def run_annotation_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None):
    """Judge all annotation requests, write the three new ledgers and the
    outcomes; returns (outcomes, annotated ledgers, location)."""
    location = output_dir or new_location(spark, "annotation_requests")
    ledgers = read_ledgers(spark, tables_dir)
    requests = read_table(spark, tables_dir, "annotation_requests")
    judged = materialize(annotations.judge_annotations(requests, ledgers), location, "judged_requests")
    outcomes = annotations.request_outcomes(judged)
    applied = annotations.apply_annotations(judged, ledgers)
    written = materialize_all(
        {
            "rejected_requests": outcomes.filter(F.col("outcome") == "rejected"),
            "debit_transactions": applied.debits,
            "manual_transactions": applied.manual,
            "credit_card_transactions": applied.cards,
        },
        location,
    )
    new = annotations.AnnotatedLedgers(
        debits=written["debit_transactions"],
        manual=written["manual_transactions"],
        cards=written["credit_card_transactions"],
    )
    return outcomes, new, location


def apply_annotation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every annotation request; the new ledgers are written alongside."""
    outcomes, _, _ = run_annotation_requests(spark, tables_dir)
    return outcomes


# ---------------------------------------------------------------- entries


def _judged_entries(spark, tables_dir, location, today):
    ledgers = read_ledgers(spark, tables_dir)
    requests = read_table(spark, tables_dir, "entry_requests")
    judged = materialize(entries.judge_entries(requests, ledgers, today), location, "judged_requests")
    materialize(
        entries.entry_outcomes(judged).filter(~F.col("accepted")), location, "rejected_requests"
    )
    return ledgers, judged


def _only(spark, tables_dir, actions, today=defaults.TODAY):
    location = new_location(spark, "entry_requests")
    ledgers = read_ledgers(spark, tables_dir)
    requests = read_table(spark, tables_dir, "entry_requests").filter(F.col("action").isin(*actions))
    judged = materialize(entries.judge_entries(requests, ledgers, today), location, "judged_requests")
    materialize(
        entries.entry_outcomes(judged).filter(~F.col("accepted")), location, "rejected_requests"
    )
    return ledgers, judged, location


def add_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored categories plus the accepted new pairs."""
    ledgers, judged, location = _only(spark, tables_dir, ["add_category"])
    added = entries.new_category_rows(judged, ledgers.categories).drop("request_id")
    return materialize(ledgers.categories.unionByName(added), location, "tx_categories")


def delete_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories left after the delete requests; ledger rows are not touched."""
    ledgers, judged, location = _only(spark, tables_dir, ["delete_category"])
    return materialize(entries.remaining_categories(judged, ledgers.categories), location, "tx_categories")


def add_manual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual rows added by accepted cash-entry requests."""
    ledgers, judged, location = _only(spark, tables_dir, ["add_manual"])
    added = materialize(entries.new_manual_rows(judged, ledgers.manual), location, "added_manual")
    materialize(ledgers.manual.unionByName(added.drop("request_id")), location, "manual_transactions")
    return added


def delete_manual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual rows left after the delete requests."""
    ledgers, judged, location = _only(spark, tables_dir, ["delete_manual"])
    return materialize(entries.remaining_manual(judged, ledgers.manual), location, "manual_transactions")


def split_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual parts added by accepted split requests."""
    ledgers, judged, location = _only(spark, tables_dir, ["split_debit"])
    added = materialize(entries.new_manual_rows(judged, ledgers.manual), location, "added_manual")
    materialize(ledgers.manual.unionByName(added.drop("request_id")), location, "manual_transactions")
    return added


def add_loans(spark: SparkSession, tables_dir: str, today: dt.date = defaults.TODAY) -> DataFrame:
    """The loans added by accepted requests."""
    ledgers, judged, location = _only(spark, tables_dir, ["add_loan"], today)
    added = materialize(entries.new_loan_rows(judged, ledgers.loans), location, "added_loans")
    materialize(ledgers.loans.unionByName(added.drop("request_id")), location, "loans")
    return added


def delete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans left after the delete requests; nothing cascades."""
    ledgers, judged, location = _only(spark, tables_dir, ["delete_loan"])
    return materialize(entries.remaining_loans(judged, ledgers.loans), location, "loans")


def run_entry_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, today: dt.date = defaults.TODAY
):
    """Judge all entry requests together and write the new category, manual and
    loan tables; returns (outcomes, new tables, location)."""
    location = output_dir or new_location(spark, "entry_requests")
    ledgers, judged = _judged_entries(spark, tables_dir, location, today)
    tables = entries.apply_entries(judged, ledgers)
    new = materialize_all(
        {"tx_categories": tables.categories, "manual_transactions": tables.manual, "loans": tables.loans},
        location,
    )
    written = entries.EnteredTables(
        categories=new["tx_categories"],
        manual=new["manual_transactions"],
        loans=new["loans"],
        added_manual=tables.added_manual,
        added_loans=tables.added_loans,
        added_categories=tables.added_categories,
    )
    return entries.entry_outcomes(judged), written, location


def apply_entry_requests(spark: SparkSession, tables_dir: str, today: dt.date = defaults.TODAY) -> DataFrame:
    """Outcome of every entry request; the new tables are written alongside."""
    outcomes, _, _ = run_entry_requests(spark, tables_dir, today=today)
    return outcomes
