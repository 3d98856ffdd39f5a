"""The report on a month of made-up ledgers, with answers derived by hand."""

from decimal import Decimal

from ledgers import D, march_ledgers

from ledgerflow import Period
from ledgerflow.operators import report, worklists

MARCH = Period("2024-03-01", "2024-03-31")


def test_statement_rows_and_order(spark):
    statement = report.expenditure_statement(march_ledgers(spark), MARCH)
    got = [
        (r.tx_amount, r.source, r.id, r.category, r.subcategory, r.description, str(r.tx_date), r.ordinal)
        for r in statement.orderBy("ordinal").collect()
    ]
    assert got == [
        (D("75.00"), "debit:abn_current", "8", "na", "na", "{}", "2024-03-03", 1),
        (D("60.00"), "manual", "1", "Food", "Groceries", "March part", "2024-03-10", 2),
        (D("60.00"), "debit:abn_current", "1", "Food", "Dining", "{}", "2024-03-05", 3),
        (D("45.00"), "credit", "Statement-03.pdf, 0", "Travel", "Rail", '{RAIL,"DEN HAAG"}', "2024-03-01", 4),
        (D("12.50"), "debit:bunq", "6", "na", "na", "Kiosk", "2024-03-31", 5),
        (D("8.00"), "manual", "3", "Food", "Dining", "Cash lunch", "2024-03-12", 6),
        (D("-5.00"), "debit:bunq", "9", "Food", "Groceries", "Refund", "2024-03-20", 7),
        (D("-2000.00"), "debit:abn_current", "4", "Income", "Salary", "{}", "2024-03-25", 8),
    ]


def test_totals_and_hierarchy(spark):
    rows = report.statement_rows(march_ledgers(spark), MARCH)
    assert report.total_flow(rows).first().total_flow == D("-1744.50")
    totals = report.category_totals(rows)
    assert [(r.category, r.subcategory, r.tx_amount) for r in totals.orderBy("ordinal").collect()] == [
        ("na", "na", D("87.50")),
        ("Food", "Dining", D("68.00")),
        ("Food", "Groceries", D("55.00")),
        ("Travel", "Rail", D("45.00")),
        ("Income", "Salary", D("-2000.00")),
    ]
    # Positive groups, not positive rows: the refund lowers its own group.
    assert report.total_expenditure(totals).first().total_expenditure == D("255.50")
    tree = {(r.level, r.category, r.subcategory): r.tx_amount for r in report.spend_hierarchy(totals).collect()}
    assert tree[(0, None, None)] == D("255.50")
    assert tree[(1, "Food", None)] == D("123.00")
    assert tree[(1, "na", None)] == D("87.50")
    assert tree[(1, "Travel", None)] == D("45.00")
    assert sum(v for (level, _, _), v in tree.items() if level == 1) == tree[(0, None, None)]


def test_empty_period_gives_zero_totals(spark):
    rows = report.statement_rows(march_ledgers(spark), Period("2030-01-01", "2030-01-31"))
    assert rows.count() == 0
    assert report.total_flow(rows).first().total_flow == Decimal("0.00")
    totals = report.category_totals(rows)
    assert report.total_expenditure(totals).first().total_expenditure == Decimal("0.00")
    assert [(r.level, r.tx_amount) for r in report.spend_hierarchy(totals).collect()] == [(0, Decimal("0.00"))]


def test_lookback_is_a_parameter(spark):
    led = march_ledgers(spark)
    ids = {r.id for r in report.debit_leg(led.debits, led.manual, led.cards, led.loans, MARCH, 2).collect()}
    # With two months of look-back the January card row also removes debit 8.
    assert "8" not in ids and "2" not in ids


def test_excluded_categories_are_exact(spark):
    led = march_ledgers(spark)
    rows = report.statement_rows(led, MARCH, excluded=("foreign transfer",))
    assert "5" in {r.id for r in rows.collect()}


def test_worklist_orders(spark):
    led = march_ledgers(spark)
    debit_ids = [r.id for r in worklists.debit_worklist(led.debits, led.categories, MARCH).orderBy("ordinal").collect()]
    assert debit_ids == [6, 8, 2, 4, 9, 5, 3, 1]
    repay = [r.id for r in worklists.repayment_candidates(led.debits, led.categories, MARCH).orderBy("ordinal").collect()]
    assert repay == [8, 2]
    assert [r.id for r in worklists.list_manual(led.manual, MARCH).orderBy("ordinal").collect()] == [3, 1]
    assert [r.id for r in worklists.list_corrections(led.manual, MARCH).orderBy("ordinal").collect()] == [2, 1]


def test_period_defaults():
    assert Period.ending("2024-09-15", 3) == Period("2024-07-01", "2024-09-15")
    assert Period.ending("2024-09-15", 1) == Period("2024-09-01", "2024-09-15")
    assert Period.ending("2024-09-15", 0) == Period("2024-09-01", "2024-09-15")
    assert Period("2024-03-31", "2024-04-30").lookback_start(1).isoformat() == "2024-02-29"
