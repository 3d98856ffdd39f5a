"""Broken references and suggestions: planted cases and the DuckDB SQL. All rows built here are made up."""

import datetime as dt

import pytest
from ledgers import D, day, frame, march_ledgers
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import categorising, recurring, suggestions


def test_the_latest_purchase_that_is_large_enough_wins(spark):
    def card(name, position, amount, date, payee="Shop", number="12**", link=None, category=None):
        return {
            "statement_file_name": name, "statement_id_in_file": position, "tx_amount": amount and D(amount), "tx_date": date and day(date),
            "descriptions": [payee, "NL"], "card_number": number, "direct_debit_link": link, "tx_category": category,
        }

    cards = frame(spark, schemas.CARDS, [
        card("b", 0, "5.00", "2024-03-10", " SHOP "),
        card("a", 1, "-9.00", "2024-03-01"), card("a", 2, "-5.00", "2024-03-09", category=1), card("a", 10, "-5.00", "2024-03-09", category=2),
        card("a", 3, "-4.99", "2024-03-10"), card("a", 4, "-9.00", "2024-03-11"), card("a", 5, "-9.00", "2024-03-10", number="34**"),
        card("a", 6, "-9.00", "2024-03-10", link=8), card("a", 7, None, "2024-03-10"), card("a", 8, "-9.00", None),
        card("b", 1, "10.00", "2024-03-10"), card("b", 2, "1.00", "2024-03-10", " "), card("b", 3, "1.00", "2024-03-10", None),
    ])
    assert [tuple(r) for r in suggestions.match_refunds(cards).collect()] == [("b", 0, "a", 10, 2)]


def test_suggested_categories_follow_the_words(spark):
    """Made-up shops whose names tell the category; a description that always had one category keeps it."""
    ledgers = march_ledgers(spark)
    debits = [
        {"id": i, "bank": "bunq", "tx_amount": D("-5.00"), "description": f"{('Bakery', 'Station')[i % 2]} number {chr(97 + i % 23)}", "tx_category": (1, 5)[i % 2]}
        for i in range(300)
    ]
    debits += [{**debits[1], "id": 400 + i, "description": "Station bakery", "tx_category": 1} for i in range(20)]
    debits += [{**debits[0], "id": 500 + i, "description": text, "tx_category": old} for i, (text, old) in enumerate(
        [("the BAKERY", None), ("Station west", 99), ("Station bakery", None), (None, None), ("", None)]
    )]
    rows = categorising.categorisable_rows(ledgers.with_tables(debits=frame(spark, schemas.DEBITS, debits)))
    got = {r["id"]: r for r in categorising.predict_categories(rows).where("ledger = 'debit'").collect()}
    assert [got[500 + i]["category_id"] for i in range(3)] == [1, 5, 1] and set(got) == set(range(500, 505))
    assert got[502]["confidence"] == 1 and all(0 <= r["confidence"] <= 1 and r["category_id"] in (1, 5, 2) for r in got.values())
    accuracy = categorising.held_back_accuracy(rows.where("category_id is not null")).first()
    assert accuracy["suggested"] > 0.9 > accuracy["commonest"]
    nothing = rows.withColumn("category_id", F.lit(None).cast("long"))
    assert categorising.predict_categories(nothing).count() == 0


def test_series_are_told_from_irregular_payments(spark):
    def payments(first, text, dates, account="A"):
        return [{"id": first + i, "bank": "abn", "account": account, "tx_amount": D("-5.00"), "description": text, "tx_date": day(d)} for i, d in enumerate(dates)]

    debits = frame(spark, schemas.DEBITS, [
        *payments(0, "Rent 01/24", ["2024-01-31", "2024-02-29", "2024-02-29", "2024-03-26", "2024-06-01"]),  # paid twice in February, then a gap
        *payments(10, "Insurance", ["2021-05-01", "2022-05-04", "2023-05-02"]),
        *payments(20, "Shop", ["2024-01-01", "2024-02-01", "2024-02-10", "2024-03-01"]),  # a date in between
        *payments(30, "Gym", ["2024-01-01", "2024-02-01"]), *payments(40, "Gym", ["2024-03-01"], "B"),
    ])
    ledgers = march_ledgers(spark)
    found = recurring.find_recurring_payments(ledgers.with_tables(debits=debits)).collect()
    assert {(r["id"], r["recurrence"]) for r in found} == {*((i, "Monthly") for i in range(4)), *((10 + i, "Yearly") for i in range(3))}
