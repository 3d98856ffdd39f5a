"""The report in euros and unusual spending. All rows built here are made up for the tests."""

import datetime as dt
from bisect import bisect_left, bisect_right
from ledgers import D, day, frame, march_ledgers

from ledgerflow import Period, schemas
from ledgerflow.functions.dates import add_months
from ledgerflow.operators import euros
from ledgerflow.plans import report_jobs


def test_latest_rate_counts(spark):
    card = {"statement_file_name": "Statement-09.pdf", "foreign_currency": "USD", "direct_debit_link": 999}
    cards = frame(spark, schemas.CARDS, [
        {**card, "tx_date": day("2024-02-01"), "tx_amount": D("-9.00"), "foreign_amount": D("10.00")},
        {**card, "tx_date": day("2024-03-11"), "tx_amount": D("-8.00"), "foreign_amount": D("10.00")},
        {**card, "tx_date": day("2024-03-11"), "tx_amount": D("4.00"), "foreign_amount": D("-10.00")},
        {**card, "tx_date": day("2024-03-12"), "tx_amount": D("4.00"), "foreign_amount": D("0.00")},
        {**card, "tx_date": day("2024-03-12"), "tx_amount": None, "foreign_amount": D("1.00")},
    ])
    manual = frame(spark, schemas.MANUAL, [
        {"id": i, "tx_amount": D("-100.00"), "tx_date": day(f"2024-03-{date}"), "currency": currency}
        for i, date, currency in [(1, "10", "USD"), (2, "11", "USD"), (3, "31", "USD"), (4, "31", "usd"), (5, "31", None), (6, "31", "EUR")]
    ])
    ledgers = march_ledgers(spark).with_tables(cards=cards, manual=manual)
    rows = euros.statement_in_euros(ledgers, Period.month("2024-03-01")).where("source = 'manual'").collect()
    assert {r.id: r.euros and round(r.euros, 6) for r in rows} == {"1": 90, "2": 60, "3": 60, "4": None, "5": 100, "6": 100}


def test_unusual_spending(spark, sf001):
    """Limits lie within the allowed error among all peers, and no payment above its limit is missing."""
    found = report_jobs.unusual_spending(spark, sf001, share=0.9).collect()
    rows = report_jobs.monthly_statements(spark, sf001).where("tx_amount > 0").collect()
    amounts = {}
    for r in rows:
        amounts.setdefault((r.month, r.category, r.subcategory), []).append(r.tx_amount)
    limits = {(r.month, r.category, r.subcategory): r for r in found}
    assert found and len({(r.month, r.source, r.id) for r in found}) == len(found)
    for (month, *group), one in limits.items():
        peers = sorted(a for back in range(1, 13) for a in amounts.get((add_months(month, -back), *group), []))
        assert one.peers == len(peers) and one.usual_limit in peers
        assert bisect_left(peers, one.usual_limit) <= 0.905 * len(peers)
        assert bisect_right(peers, one.usual_limit) >= 0.895 * len(peers)
        above = sum(a > one.usual_limit for a in amounts[month, *group])
        assert above == sum((r.month, r.category, r.subcategory) == (month, *group) for r in found)
