"""Report and listing jobs against the DuckDB SQL at sf0.01."""

import pytest
from compare import assert_same, duck, spark_rows

from ledgerflow import Period
from ledgerflow.plans import defaults, report_jobs

PERIOD = defaults.REPORT_PERIOD
PARAMS = {
    "start": PERIOD.start,
    "end": PERIOD.end,
    "lookback_start": PERIOD.lookback_start(1),
    "lookback": 1,
    "excluded": "'Foreign Transfer'",
    "pattern": "'INT CARD SERVICES'",
}

REPORT = [
    "loan_adjustments", "drop_corrected_debits", "drop_card_repayments", "debit_leg", "card_leg",
    "manual_leg", "unified_ledger", "categorised_ledger", "expenditure_statement", "total_flow",
    "category_totals", "total_expenditure", "spend_hierarchy",
]
LISTINGS = [
    "list_categories", "debit_worklist", "manual_worklist", "card_worklist", "repayment_candidates",
    "list_loans", "list_manual", "list_corrections",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_monthly_equals_single_months(spark, sf001):
    """Each month of the back-fill equals the single-period statement of that month."""
    monthly = report_jobs.monthly_statements(spark, sf001, months=("2024-06", "2024-08"))
    for first in ("2024-06-01", "2024-07-01", "2024-08-01"):
        one = report_jobs.expenditure_statement(spark, sf001, period=Period.month(first))
        part = monthly.filter(monthly.month == first).drop("month")
        assert_same(spark_rows(part), spark_rows(one))
