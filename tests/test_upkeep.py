"""Upkeep jobs: worked examples and the DuckDB SQL. All rows built here are made up for the tests."""

import pytest
from compare import  spark_rows
from ledgers import D, day, frame, march_ledgers

from ledgerflow import schemas
from ledgerflow.operators import upkeep


def _debits(spark, rows):
    return frame(spark, schemas.DEBITS, [
        {"id": i, "bank": bank, "account": account, "tx_date": date and day(date),
         "start_balance": start and D(start), "end_balance": end and D(end)}
        for i, bank, account, date, start, end in rows
    ])


def test_balance_breaks(spark):
    archive = _debits(spark, [(1, "bunq", "A:2023-12", "2024-01-01", "0.00", "10.00")])
    debits = _debits(spark, [
        (1, "bunq", "A:2024-01", "2024-01-05", "10.00", "7.00"),  # goes on from the archived row
        (2, "bunq", "A:2024-01", "2024-01-05", "7.00", "5.00"),  # from a row of its own day
        (3, "bunq", "A:2024-01", "2024-01-05", "3.00", "3.00"),  # only from itself
        (4, "bunq", "A:2024-02", "2024-02-01", "10.00", None),  # from a day before the previous one
        (5, "bunq", "A:2024-02", "2024-02-01", None, "1.00"),
        (6, "abn", "A:2024-02", "2024-02-01", "9.00", "1.00"),  # another account's first day
        (7, "bunq", None, "2024-02-01", "9.00", "1.00"),
        (8, "bunq", "A:2024-02", None, "9.00", "1.00"),
        (9, "abn", "A:2024-02", "2024-02-02", "4.00", "4.00"),  # these two, stored twice, go on from each other
        (10, "abn", "A:2024-02", "2024-02-02", "4.00", "4.00"),
    ])
    found = spark_rows(upkeep.account_balance_breaks(debits, archive), ["archived", "id", "account", "previous_date"])
    assert sorted(found) == [(False, 3, "A", "2024-01-01"), (False, 4, "A", "2024-01-05")]
    assert upkeep.account_balance_breaks(debits.limit(0), archive.limit(0)).count() == 0


def test_loan_balances(spark):
    loan = {"tx_date": day("2024-03-05"), "remarks": "r"}
    loans = frame(spark, schemas.LOANS, [
        {**loan, "id": 1, "counterparty": " Sam", "tx_amount_borrowed": D("-5.00"), "settling_loan_tx_link": 99},
        {**loan, "id": 2, "counterparty": "sam ", "tx_amount_borrowed": D("5.00"), "tx_date": day("2024-01-05")},
        {**loan, "id": 3, "counterparty": "Sam", "tx_amount_borrowed": D("7.00"), "currency": "EUR"},
        {**loan, "id": 4, "counterparty": "Sam", "tx_amount_borrowed": D("8.00"), "settling_loan_tx_link": 5},
        {**loan, "id": 5, "counterparty": "Sam", "tx_amount_borrowed": D("-8.00"), "is_settlement": True},
    ])
    assert sorted(spark_rows(upkeep.loan_balances(loans)), key=str) == [
        ("sam", "EUR", 1, "7.00", "2024-03-05"), ("sam", None, 2, "0.00", "2024-01-05")
    ]


def test_merge_debits(spark):
    """Copies become one debit with all annotations; what named them names it; a second run changes nothing."""
    ledgers = march_ledgers(spark)
    same = {"bank": "bunq", "tx_amount": D("-1.00"), "tx_date": day("2024-03-09"), "description": "Tea"}
    copies = frame(spark, schemas.DEBITS, [
        {**same, "id": 30, "recurrence": "Monthly"},
        {**same, "id": 20, "remarks": ""},
        {**same, "id": 40, "remarks": "late", "recurrence": "Yearly", "tx_category": 2},
        {**same, "id": 50, "description": "tea"},
    ])
    merged = upkeep.merge_duplicate_debits(ledgers.debits.unionByName(copies))
    left = {r.id: r for r in merged.debits.collect()}
    assert sorted(left) == [*range(1, 10), 20, 50]
    assert (left[20].tx_category, left[20].remarks, left[20].recurrence) == (2, "", "Monthly")
    assert sorted(spark_rows(merged.removed)) == [(30, 20), (40, 20)]
    assert upkeep.merge_duplicate_debits(merged.debits).removed.count() == 0

    removed = spark.createDataFrame([(2, 1), (3, 1)], "id long, merged_into long")
    moved = upkeep.move_debit_references(ledgers, removed)
    assert moved.cards.columns == ledgers.cards.columns
    before, after = (dict(spark_rows(upkeep.debit_references(x))) for x in (ledgers, moved))
    assert after[1] == before[1] + before[2] + before[3] and not {2, 3} & after.keys()
