"""Report jobs: read the ledgers from a folder, run one report stage or the
whole report, and return the result as a DataFrame.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are in :mod:`ledgerflow.plans.defaults`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import Period, add_months, months_between
from ledgerflow.operators import euros, monthly, progress, report, unusual
from ledgerflow.plans import defaults
from ledgerflow.plans.storage import materialize, materialize_all
from ledgerflow.session import new_location
from ledgerflow.sources import export
from ledgerflow.sources.tables import read_ledgers, read_table

Excluded = Sequence[str]


def loan_adjustments(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return report.loan_adjustments(read_table(spark, tables_dir, "loans"), period)


def drop_corrected_debits(
    spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD
) -> DataFrame:
    debits = read_table(spark, tables_dir, "debit_transactions").select("id", "tx_date")
    manual = read_table(spark, tables_dir, "manual_transactions")
    return report.drop_corrected_debits(debits, manual, period)


def drop_card_repayments(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    debits = read_table(spark, tables_dir, "debit_transactions").select("id", "tx_date")
    cards = read_table(spark, tables_dir, "credit_card_transactions")
    return report.drop_card_repayments(debits, cards, period, lookback_months)


def debit_leg(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    led = read_ledgers(spark, tables_dir)
    return report.debit_leg(led.debits, led.manual, led.cards, led.loans, period, lookback_months)


def card_leg(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return report.card_leg(read_table(spark, tables_dir, "credit_card_transactions"), period)


def manual_leg(spark: SparkSession, tables_dir: str, period: Period = defaults.REPORT_PERIOD) -> DataFrame:
    return report.manual_leg(read_table(spark, tables_dir, "manual_transactions"), period)


def unified_ledger(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    return report.unified_ledger(read_ledgers(spark, tables_dir), period, lookback_months)


def categorised_ledger(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    return report.categorised_ledger(read_ledgers(spark, tables_dir), period, lookback_months)


def expenditure_statement(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """The period's expenditure statement, largest spend first, numbered."""
    return report.expenditure_statement(read_ledgers(spark, tables_dir), period, lookback_months, excluded)


def _rows(spark, tables_dir, period, lookback_months, excluded) -> DataFrame:
    return report.statement_rows(read_ledgers(spark, tables_dir), period, lookback_months, excluded)


def total_flow(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    return report.total_flow(_rows(spark, tables_dir, period, lookback_months, excluded))


def category_totals(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    return report.category_totals(_rows(spark, tables_dir, period, lookback_months, excluded))


def total_expenditure(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    rows = _rows(spark, tables_dir, period, lookback_months, excluded)
    return report.total_expenditure(report.category_totals(rows, ordered=False))


def spend_hierarchy(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    rows = _rows(spark, tables_dir, period, lookback_months, excluded)
    return report.spend_hierarchy(report.category_totals(rows, ordered=False))


@dataclass(frozen=True)
class ReportOutputs:
    """Everything the report job delivers, each read back from where it was written."""

    statement: DataFrame
    total_flow: DataFrame
    category_totals: DataFrame
    total_expenditure: DataFrame
    spend_hierarchy: DataFrame
    csv_path: str
    location: str


def run_expenditure_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> ReportOutputs:
    """The whole report from one reading of the ledgers.

    The numbered statement is written once; totals, the spending tree and the
    CSV file are all computed from that written table, so they agree with it
    and the ledgers are scanned only once.
    """
    location = output_dir or new_location(spark, "expenditure_report")
    statement = report.expenditure_statement(read_ledgers(spark, tables_dir), period, lookback_months, excluded)
    statement.write.parquet(f"{location}/statement.parquet")
    stored = spark.read.parquet(f"{location}/statement.parquet")

    totals = report.category_totals(stored)
    totals.write.parquet(f"{location}/category_totals.parquet")
    totals = spark.read.parquet(f"{location}/category_totals.parquet")

    with ThreadPoolExecutor(max_workers=2) as pool:
        csv_future = pool.submit(export.write_statement_csv, stored, period, location)
        written = materialize_all(
            {
                "total_flow": report.total_flow(stored),
                "total_expenditure": report.total_expenditure(totals),
                "spend_hierarchy": report.spend_hierarchy(totals),
            },
            location,
        )
        csv_path = csv_future.result()
    return ReportOutputs(
        statement=stored,
        total_flow=written["total_flow"],
        category_totals=totals,
        total_expenditure=written["total_expenditure"],
        spend_hierarchy=written["spend_hierarchy"],
        csv_path=csv_path,
        location=location,
    )


def expenditure_report(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """Run the whole report job and return its statement."""
    outputs = run_expenditure_report(
        spark, tables_dir, period=period, lookback_months=lookback_months, excluded=excluded
    )
    return outputs.statement


def export_statement_csv(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    period: Period = defaults.REPORT_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """Write the statement CSV and return the file read back as text."""
    location = output_dir or new_location(spark, "export_statement_csv")
    statement = report.expenditure_statement(read_ledgers(spark, tables_dir), period, lookback_months, excluded)
    path = export.write_statement_csv(statement, period, location)
    return export.read_statement_csv(spark, path)


def monthly_statements(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    return monthly.monthly_statements(read_ledgers(spark, tables_dir), *months, lookback_months, excluded)


def monthly_category_totals(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    rows = monthly.monthly_statement_rows(read_ledgers(spark, tables_dir), *months, lookback_months, excluded)
    return monthly.monthly_category_totals(rows)


def monthly_totals(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    rows = monthly.monthly_statement_rows(read_ledgers(spark, tables_dir), *months, lookback_months, excluded)
    return monthly.monthly_totals(spark, monthly.monthly_category_totals(rows), *months)


def category_coverage(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """Per month, the spending in the statement and the part still uncategorised."""
    rows = monthly.monthly_statement_rows(read_ledgers(spark, tables_dir), *months, lookback_months, excluded)
    return progress.category_coverage(spark, rows, *months)


@dataclass(frozen=True)
class EuroReport:
    """The statement in euros and its totals, read back from where they were written."""

    statement: DataFrame
    category_totals: DataFrame
    total_expenditure: DataFrame


def run_report_in_euros(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    period: Period = defaults.WHOLE_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> EuroReport:
    """Write the statement in euros, then the totals computed from it."""
    location = output_dir or new_location(spark, "report_in_euros")
    rows = euros.statement_in_euros(read_ledgers(spark, tables_dir), period, lookback_months, excluded)
    statement = materialize(rows, location, "statement")
    totals = materialize(euros.category_totals(statement), location, "category_totals")
    return EuroReport(statement, totals, materialize(euros.total_expenditure(totals), location, "total_expenditure"))


def report_in_euros(
    spark: SparkSession,
    tables_dir: str,
    period: Period = defaults.WHOLE_PERIOD,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """Run the report in euros and return its statement."""
    return run_report_in_euros(spark, tables_dir, None, period, lookback_months, excluded).statement


def unusual_spending(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.UNUSUAL_MONTHS,
    share: float = unusual.DEFAULT_SHARE,
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Excluded = report.DEFAULT_EXCLUDED,
) -> DataFrame:
    """Each month's payments far above what their category usually sees."""
    first_peers = add_months(months_between(*months)[0], -unusual.PEER_MONTHS)
    rows = monthly.monthly_statement_rows(read_ledgers(spark, tables_dir), first_peers, months[1], lookback_months, excluded)
    spending = rows.where("tx_amount > 0").drop("remarks", "description")
    return unusual.unusual_spending(materialize(spending, new_location(spark, "unusual_spending"), "spending"), *months, share)
