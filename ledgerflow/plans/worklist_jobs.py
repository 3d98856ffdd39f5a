"""Listing jobs over a folder of ledger tables.

Worklists cover the calendar months ``WORKLIST_MONTHS`` back from their end
day unless a period is given; the loan and manual listings use the report
period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import Period, period_filter as _period_filter
from ledgerflow.operators import progress, worklists
from ledgerflow.plans import defaults
from ledgerflow.sources.tables import read_table


def period_filter(
    spark: SparkSession,
    tables_dir: str,
    end: dt.date = defaults.WORKLIST_END,
    months: int = defaults.WORKLIST_MONTHS,
    start: dt.date | None = None,
) -> DataFrame:
    """Debits dated from ``start`` (default: first day of the month ``months - 1``
    months before ``end``'s month) through ``end``."""
    period = Period(start, end) if start is not None else Period.ending(end, months)
    debits = read_table(spark, tables_dir, "debit_transactions")
    return _period_filter(debits, period).select("id", "tx_date")


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worklists.list_categories(read_table(spark, tables_dir, "tx_categories"))


def debit_worklist(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.debit_worklist(
        read_table(spark, tables_dir, "debit_transactions"),
        read_table(spark, tables_dir, "tx_categories"),
        period,
    )


def manual_worklist(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.manual_worklist(
        read_table(spark, tables_dir, "manual_transactions"),
        read_table(spark, tables_dir, "tx_categories"),
        period,
    )


def card_worklist(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.card_worklist(
        read_table(spark, tables_dir, "credit_card_transactions"),
        read_table(spark, tables_dir, "tx_categories"),
        period,
    )


def repayment_candidates(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    pattern: str = worklists.CARD_REPAYMENT_PATTERN,
) -> DataFrame:
    return worklists.repayment_candidates(
        read_table(spark, tables_dir, "debit_transactions"),
        read_table(spark, tables_dir, "tx_categories"),
        period,
        pattern,
    )


def list_loans(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.list_loans(read_table(spark, tables_dir, "loans"), period)


def list_manual(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.list_manual(read_table(spark, tables_dir, "manual_transactions"), period)


def list_corrections(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return worklists.list_corrections(read_table(spark, tables_dir, "manual_transactions"), period)


def repayment_backlog(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
) -> DataFrame:
    """Per month, card repayment rows and how many still wait for their debit link."""
    return progress.repayment_backlog(spark, read_table(spark, tables_dir, "credit_card_transactions"), *months)
