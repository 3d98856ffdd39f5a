"""Small ledgers built by the tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.sources.tables import Ledgers


def D(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows_for(schema, records: list[dict]) -> list[tuple]:
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in records]


def frame(spark, schema, records: list[dict]):
    return spark.createDataFrame(rows_for(schema, records), schema)


def march_ledgers(spark) -> Ledgers:
    """A month of made-up ledgers covering each rule of the report."""
    categories = [
        {"id": 1, "category": "Food", "subcategory": "Groceries"},
        {"id": 2, "category": "Food", "subcategory": "Dining"},
        {"id": 3, "category": "Income", "subcategory": "Salary"},
        {"id": 4, "category": "Foreign Transfer", "subcategory": "Family"},
        {"id": 5, "category": "Travel", "subcategory": "Rail"},
    ]

    def debit(i, bank, amount, date, cat, desc):
        return {
            "id": i, "bank": bank, "tx_amount": D(amount), "tx_date": day(date), "tx_category": cat,
            "description": desc, "desc_json": "{}", "currency": "EUR",
        }

    debits = [
        debit(1, "abn_current", "-100.00", "2024-03-05", 2, "Dinner"),
        debit(2, "abn_current", "-250.00", "2024-03-02", None, "Int Card Services"),
        debit(3, "bunq", "-90.00", "2024-03-10", 1, "Market"),
        debit(4, "abn_current", "2000.00", "2024-03-25", 3, "Salary"),
        debit(5, "bunq", "-500.00", "2024-03-15", 4, "Gift"),
        debit(6, "bunq", "-12.50", "2024-03-31", None, "Kiosk"),
        debit(7, "abn_current", "-40.00", "2024-02-29", 1, "Bakery"),
        debit(8, "abn_current", "-75.00", "2024-03-03", None, "INT CARD SERVICES"),
        debit(9, "bunq", "5.00", "2024-03-20", 1, "Refund"),
    ]
    cards = [
        {"statement_file_name": "Statement-01.pdf", "statement_id_in_file": 0, "tx_amount": D("75.00"),
         "tx_date": day("2024-01-31"), "direct_debit_link": 8, "descriptions": ["PAYMENT"]},
        {"statement_file_name": "Statement-02.pdf", "statement_id_in_file": 0, "tx_amount": D("250.00"),
         "tx_date": day("2024-02-01"), "direct_debit_link": 2, "descriptions": ["PAYMENT"]},
        {"statement_file_name": "Statement-03.pdf", "statement_id_in_file": 0, "tx_amount": D("-45.00"),
         "tx_date": day("2024-03-01"), "tx_category": 5, "descriptions": ["RAIL", "DEN HAAG"]},
    ]
    manual = [
        {"id": 1, "tx_amount": D("-60.00"), "tx_date": day("2024-03-10"), "tx_category": 1,
         "correcting_debit_tx_ref": 3, "correcting_tx_date": day("2024-03-10"), "description": "March part",
         "currency": "EUR", "remarks": ""},
        {"id": 2, "tx_amount": D("-30.00"), "tx_date": day("2024-04-02"), "tx_category": 1,
         "correcting_debit_tx_ref": 3, "correcting_tx_date": day("2024-03-10"), "description": "April part",
         "currency": "EUR", "remarks": ""},
        {"id": 3, "tx_amount": D("-8.00"), "tx_date": day("2024-03-12"), "tx_category": 2,
         "description": "Cash lunch", "currency": "EUR", "remarks": ""},
    ]
    loans = [
        {"id": 1, "tx_amount_borrowed": D("-30.00"), "counterparty": "Sam", "tx_date": day("2024-03-05"),
         "debit_tx_reference": 1, "currency": "EUR", "remarks": "r", "is_settlement": False},
        {"id": 2, "tx_amount_borrowed": D("-10.00"), "counterparty": "Alex", "tx_date": day("2024-03-05"),
         "debit_tx_reference": 1, "currency": "EUR", "remarks": "r", "is_settlement": False},
        {"id": 3, "tx_amount_borrowed": D("-4.00"), "counterparty": "Alex", "tx_date": day("2024-03-12"),
         "manual_tx_reference": 3, "currency": "EUR", "remarks": "r", "is_settlement": False},
    ]
    return Ledgers(
        categories=frame(spark, schemas.CATEGORIES, categories),
        debits=frame(spark, schemas.DEBITS, debits),
        cards=frame(spark, schemas.CARDS, cards),
        manual=frame(spark, schemas.MANUAL, manual),
        loans=frame(spark, schemas.LOANS, loans),
    )
