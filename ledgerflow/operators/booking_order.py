"""The order in which the bank booked an account's rows, and what the account held each month.

The ledger keeps no order within a day, but every row starts at the balance at
which the row before it ended. A day is therefore walked like a set of roads
between balances, in as few walks as possible. Only these walks are found in
Python, for one day of one account at a time. What a day hands on to the next is
one balance, so an account is followed from day to day by its days alone,
however many rows a day has.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import month_end, months_between
from ledgerflow.operators.upkeep import STATEMENT_IN_ACCOUNT
from ledgerflow.schemas import DEBIT_NATURAL_KEY, MONEY

ACCOUNT = ("bank", "account")


def fewest_walks(starts: list[int | None], ends: list[int | None]) -> list[list[int]]:
    """Row numbers in as few walks as possible, each row starting where the one before it ended.

    Walks that return to their own start come first. A missing balance equals
    nothing, not even another missing one.
    """
    outside = "outside"
    roads, surplus = defaultdict(list), Counter()
    for row, (start, end) in enumerate(zip(starts, ends)):
        start = ("start of", row) if start is None else start
        end = ("end of", row) if end is None else end
        roads[start].append((row, end))
        surplus.update({start: 1})
        surplus.subtract({end: 1})
    # Walks enter where more rows start than end, and leave where more end. With
    # a way back outside, all of them make one round trip.
    for balance, more in surplus.items():
        roads[outside] += [(None, balance)] * more
        roads[balance] += [(None, outside)] * -more

    def round_trip(balance) -> list[int | None]:
        taken, path = [], [(None, balance)]
        while path:
            ahead = roads[path[-1][1]]
            if ahead:
                path.append(ahead.pop())
            else:
                taken.append(path.pop()[0])
        return taken[-2::-1]

    walks = [[]]
    for row in round_trip(outside):
        if row is None:
            walks.append([])
        else:
            walks[-1].append(row)
    returning = [round_trip(balance) for balance in list(roads) if roads[balance]]
    return returning + [walk for walk in walks if walk]


@F.arrow_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def _walks(starts: pa.Array, ends: pa.Array) -> pa.Array:
    found = [fewest_walks(*day) for day in zip(starts.to_pylist(), ends.to_pylist())]
    return pa.array(found, pa.list_(pa.list_(pa.int32())))


def ledger_rows(debits: DataFrame, archive: DataFrame) -> DataFrame:
    """Dated rows of ledger and archive; ``holder`` is the account without the name of a statement."""
    holder = F.when(F.col("bank") == STATEMENT_IN_ACCOUNT, F.substring_index("account", ":", 1)).otherwise(F.col("account"))
    columns = ["id", *DEBIT_NATURAL_KEY]
    rows = debits.select(F.lit(False).alias("archived"), *columns).unionByName(archive.select(F.lit(True).alias("archived"), *columns))
    return rows.where("account is not null and tx_date is not null").withColumn("holder", holder)


def _cents(balance: str) -> Column:
    return (F.col(balance) * 100).cast("long")


def _returns(walk: Column) -> Column:
    return F.coalesce(F.get(walk, F.lit(0))["start"] == F.element_at(walk, -1)["end"], F.lit(False))


def account_days(rows: DataFrame) -> DataFrame:
    """One row per account and day with its ``walks``: arrays of ``(start, end, archived, id)``, balances in cents.

    ``begins`` holds the balances at which the last walk can begin. The result is
    used more than once, so write it before going on.
    """
    row = F.struct(_cents("start_balance").alias("start"), _cents("end_balance").alias("end"), "archived", "id")
    days = rows.groupBy("bank", F.col("holder").alias("account"), "tx_date").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    days = days.withColumn("walks", _walks("rows.start", "rows.end"))
    days = days.withColumn("walks", F.transform("walks", lambda walk: F.transform(walk, lambda i: F.get("rows", i))))
    last = F.element_at("walks", -1)
    begins = F.when(_returns(last), F.array_distinct(last["start"])).otherwise(F.array(F.get(last, F.lit(0))["start"]))
    return days.select(*ACCOUNT, "tx_date", "walks", begins.alias("begins"))


def _follow(days: DataFrame, leaves: Callable[[int | None, dict], int | None]) -> DataFrame:
    """The balance ``before`` and ``after`` each day, and the number of ``earlier`` rows of the account.

    ``leaves(before, day)`` tells the balance after a day. An account's days are
    gathered in one task, with one balance each, or those of a round trip.
    """
    last = F.element_at("walks", -1)
    summary = days.select(
        *ACCOUNT, "tx_date", "begins", F.size("walks").alias("walks"), F.size(F.flatten("walks")).alias("rows"), _returns(last).alias("returns"),
        F.element_at(last, -1)["end"].alias("end"),
        F.element_at(F.get("walks", F.size("walks") - 2), -1)["end"].alias("end_before_last"),
    )
    schema = pa.schema([
        ("bank", pa.string()), ("account", pa.string()), ("tx_date", pa.date32()), ("before", pa.int64()), ("after", pa.int64()), ("earlier", pa.int64()),
    ])

    def follow(table: pa.Table) -> pa.Table:
        balance, earlier, out = None, 0, []
        for day in table.sort_by("tx_date").to_pylist():
            after = leaves(balance, day)
            out.append({**{c: day[c] for c in (*ACCOUNT, "tx_date")}, "before": balance, "after": after, "earlier": earlier})
            balance, earlier = after, earlier + day["rows"]
        return pa.Table.from_pylist(out, schema)

    return summary.groupBy(*ACCOUNT).applyInArrow(follow, "bank string, account string, tx_date date, before long, after long, earlier long")


def _last_end(before: int | None, day: dict) -> int | None:
    """Where a day ends if the last walk that can begin at ``before`` is moved to the front."""
    if before is None or before not in day["begins"]:
        return day["end"]
    if day["walks"] > 1:
        return day["end_before_last"]
    return before if day["returns"] else day["end"]


def order_account_rows(days: DataFrame) -> DataFrame:
    """Every row with its ``position`` in its account, and whether it ``runs_on`` from the row before.

    As many rows of a day as possible run on from each other. Where such an order
    can go on from the account's previous day, it does.
    """
    placed = days.drop("begins").join(_follow(days, _last_end), [*ACCOUNT, "tx_date"])

    def can_begin(walk: Column) -> Column:
        return (F.get(walk, F.lit(0))["start"] == F.col("before")) | (_returns(walk) & F.array_contains(walk["start"], F.col("before")))

    placed = placed.withColumn("front", F.array_max(F.transform("walks", lambda walk, i: F.when(can_begin(walk), i))))
    walk = F.get("walks", "front")
    placed = placed.withColumn("skip", F.array_position(walk["start"], F.col("before")).cast("int") - 1)
    turned = F.concat(F.slice(walk, F.col("skip") + 1, F.size(walk)), F.slice(walk, 1, F.col("skip")))
    others = F.filter("walks", lambda _, i: i != F.col("front"))
    placed = placed.withColumn("rows", F.flatten(F.when(F.col("front").isNull(), F.col("walks")).otherwise(F.concat(F.array(turned), others))))
    placed = placed.withColumn("ends", F.concat(F.array("before"), F.col("rows.end")))
    one = placed.select(*ACCOUNT, "tx_date", "earlier", F.posexplode(F.arrays_zip("rows", "ends")).alias("at", "row")).where("row.rows is not null")
    return one.select(
        "row.rows.archived", "row.rows.id", *ACCOUNT, "tx_date", (F.col("earlier") + F.col("at") + 1).alias("position"),
        F.coalesce(F.col("row.rows.start") == F.col("row.ends"), F.lit(False)).alias("runs_on"),
    )


def _only_end(before: int | None, day: dict) -> int | None:
    """The one balance a day can end on if all its rows run on from each other."""
    if day["walks"] > 1:
        return None
    if not day["returns"] or len(day["begins"]) == 1:
        return day["end"]
    return before if before in day["begins"] else None


def single_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with those equal in all imported columns counted once."""
    return rows.groupBy("holder", *DEBIT_NATURAL_KEY).agg(F.min(F.struct("archived", "id")).alias("first")).select("*", "first.*").drop("first")


def balance_history(days: DataFrame, first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """What each account held at the end of every month of the range, from its first month with rows on.

    ``balance`` is NULL where the rows of ``last_date`` don't run on from each
    other, or could end on several balances.
    """
    months = months_between(first_month, last_month)
    by_month = Window.partitionBy(*ACCOUNT).orderBy("month")
    held = (
        _follow(days, _only_end)
        .where(F.col("tx_date") <= F.lit(month_end(months[-1])))
        .groupBy(*ACCOUNT, F.trunc("tx_date", "MM").alias("month"))
        .agg(F.max(F.struct("tx_date", "after")).alias("last"))
        .withColumn("until", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(months[-1])))
        .where(F.col("until") >= F.lit(months[0]))
    )
    shown = F.sequence(F.greatest("month", F.lit(months[0])), F.col("until"), F.expr("interval 1 month"))
    return held.select(
        *ACCOUNT, F.explode(shown).alias("month"), F.col("last.tx_date").alias("last_date"),
        (F.col("last.after").cast("decimal(20,0)") / 100).cast(MONEY).alias("balance"),
    )
