"""Booking order and month-end balances against all orders of small days. All rows are made up for the tests."""

import random
from collections import defaultdict
from itertools import permutations

from ledgers import D, day, frame

from ledgerflow import schemas
from ledgerflow.operators import booking_order
from ledgerflow.plans import upkeep_jobs


def _random_debits(seed, accounts=25, days=8):
    """Days of one to five rows between few balances, so that round trips, gaps and ties abound."""
    pick, rows = random.Random(seed), []
    for account in range(accounts):
        for date in range(1, days + 1):
            for _ in range(pick.randint(1, 5)):
                start, end = (pick.choice([None, "1.00", "-2.00", "3.50", "3.50", "1.00"]) for _ in range(2))
                rows.append({
                    "id": len(rows), "bank": "bunq", "account": f"A{account}:{date}", "tx_date": day(f"2024-{date:02d}-05"),
                    "start_balance": start and D(start), "end_balance": end and D(end), "description": str(len(rows)),
                })
    return rows


def _runs_on(before, row):
    return before is not None and before == row["start_balance"]


def _run_ons(rows):
    return sum(_runs_on(a["end_balance"], b) for a, b in zip(rows, rows[1:]))


def _by_day(rows):
    days = defaultdict(list)
    for row in rows:
        days[row["account"].split(":")[0], row["tx_date"]].append(row)
    return days


def test_order_equals_best_of_all_orders(spark, scratch):
    rows = _random_debits(1)
    frame(spark, schemas.DEBITS, rows[::2]).write.parquet(f"{scratch}/debit_transactions.parquet")
    frame(spark, schemas.DEBITS, rows[1::2]).write.parquet(f"{scratch}/debit_archive.parquet")
    found = sorted(upkeep_jobs.order_account_rows(spark, scratch).collect(), key=lambda r: (r.account, r.position))
    assert sorted((r.id, r.archived) for r in found) == [(r["id"], r["id"] % 2 == 1) for r in rows]
    placed, before, account = defaultdict(list), None, None
    for i, r in enumerate(found):
        row = rows[r.id]
        if r.account != account:
            before, account, first = None, r.account, i
        assert r.position == i - first + 1
        assert r.runs_on == _runs_on(before, row)
        placed[r.account, r.tx_date].append((row, before))
        before = row["end_balance"]
    for key, group in _by_day(rows).items():
        orders = list(permutations(group))
        most = max(map(_run_ons, orders))
        ours, before = [row for row, _ in placed[key]], placed[key][0][1]
        assert _run_ons(ours) == most
        if any(_runs_on(before, o[0]) for o in orders if _run_ons(o) == most):
            assert _runs_on(before, ours[0])


def test_balance_equals_all_orders(spark, scratch):
    rows = _random_debits(2)
    frame(spark, schemas.DEBITS, rows + [{**rows[0], "id": -1}]).write.parquet(f"{scratch}/debit_transactions.parquet")
    frame(spark, schemas.DEBITS, rows[:40]).write.parquet(f"{scratch}/debit_archive.parquet")  # copies count once
    found = {(r.account, r.month): r for r in upkeep_jobs.balance_history(spark, scratch, ("2024-02", "2024-10")).collect()}
    assert len(found) == 25 * 9
    held = {}
    for (account, date), group in sorted(_by_day(rows).items()):
        orders = [o for o in permutations(group) if _run_ons(o) == len(o) - 1]
        ends = {o[-1]["end_balance"] for o in orders}
        if len(ends) > 1:
            ends = {o[-1]["end_balance"] for o in orders if _runs_on(held.get(account), o[0])}
        held[account] = ends.pop() if len(ends) == 1 else None
        if date.month > 1:
            assert found[account, date.replace(day=1)].balance == held[account]
        if date.month == 8:  # nothing moves afterwards
            last = found[account, day("2024-10-01")]
            assert (last.last_date, last.balance) == (date, held[account])


def test_no_rows(spark, scratch):
    for name in ("debit_transactions", "debit_archive"):
        frame(spark, schemas.DEBITS, [{"id": 1, "bank": "bunq"}]).write.parquet(f"{scratch}/{name}.parquet")
    assert upkeep_jobs.order_account_rows(spark, scratch).count() == 0
    assert upkeep_jobs.balance_history(spark, scratch).count() == 0


def test_long_day_is_one_walk():
    """A day of many rows, shuffled, comes back as one run."""
    rows = list(range(50_000))
    random.Random(3).shuffle(rows)
    (walk,) = booking_order.fewest_walks(rows, [r + 1 for r in rows])
    assert [rows[i] for i in walk] == sorted(rows)
