"""Monthly category totals that stay current while statements keep arriving.

One stream loads bank and card statements. A batch then withdraws from the
totals what the rows it changed counted before, and adds what they count now.
Both come from the monthly report itself, run over just these rows:

* new debits, which no other row names yet;
* the card rows of delivered statements, before and after;
* where a linked card row moved to another day, the debit it repaid, as that may
  now count in other months, with all that decides about it.

The totals hold one row per month and category, so they are written whole after
every batch. Nothing is refused for being late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.operators import monthly, report
from ledgerflow.operators.references import highest_named_id
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledgers
from ledgerflow.streaming import ingest_stream as loading
from ledgerflow.streaming.versions import Attempt, latest_version

TOTALS = "category_totals"
GROUP = ("month", "category", "subcategory")


def _summed(rows: DataFrame) -> DataFrame:
    """Totals of rows with ``tx_amount``, ``amounts`` (how many are known) and ``rows``; groups without rows go."""
    sums = [F.sum("tx_amount").cast(MONEY_SUM).alias("tx_amount"), *[F.sum(c).cast("long").alias(c) for c in ("amounts", "rows")]]
    return rows.groupBy(*GROUP).agg(*sums).where("rows <> 0")


def _counted(statement: DataFrame, times: int) -> DataFrame:
    known = F.coalesce("tx_amount", F.lit(0))
    return statement.select(
        *GROUP, (known * times).cast(MONEY_SUM).alias("tx_amount"),
        F.when(F.col("tx_amount").isNull(), 0).otherwise(times).cast("long").alias("amounts"), F.lit(times).cast("long").alias("rows"),
    )


def _affected(attempt: Attempt, stored: Ledgers, added: DataFrame, before: DataFrame, after: DataFrame) -> tuple[Ledgers, Ledgers]:
    """The ledgers before and after a batch, cut to the rows that can make a difference."""
    key, columns = list(schemas.CARD_KEY), schemas.CARDS.fieldNames()
    now = after.select(*key, F.col("tx_date").alias("_now"))
    moved = before.join(now, key).where("direct_debit_link is not null and not tx_date <=> _now")
    ids = attempt.write(moved.select(F.col("direct_debit_link").alias("id")).distinct(), "moved_repayments")
    rivals = loading.current_cards(attempt.spark, attempt.before, stored.cards, ids.withColumnRenamed("id", "direct_debit_link"))
    rivals = rivals.join(after.select(*key), key, "left_anti").select(*columns)
    debits = stored.debits.join(ids, "id", "left_semi").select(*schemas.DEBITS.fieldNames())
    named = {
        "manual": stored.manual.join(ids.withColumnRenamed("id", "correcting_debit_tx_ref"), "correcting_debit_tx_ref", "left_semi"),
        "loans": stored.loans.join(ids.withColumnRenamed("id", "debit_tx_reference"), "debit_tx_reference", "left_semi"),
    }
    return (
        stored.with_tables(debits=debits, cards=before.select(*columns).unionByName(rivals), **named),
        stored.with_tables(debits=debits.unionByName(added), cards=after.select(*columns).unionByName(rivals), **named),
    )


def start_live_totals(
    spark: SparkSession,
    tab_source: loading.LandingSource,
    mt940_source: loading.LandingSource,
    card_source: loading.LandingSource,
    stored: Ledgers,
    output_dir: str,
    checkpoint_dir: str,
    months: tuple[str | dt.date, str | dt.date],
    lookback_months: int = report.DEFAULT_LOOKBACK_MONTHS,
    excluded: Sequence[str] = report.DEFAULT_EXCLUDED,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream on top of the ``stored`` ledgers; :func:`category_totals` reads its result at any time.

    The first start computes the totals of the stored ledgers. A restart needs
    the same ledgers, folders and parameters and goes on where it stopped.
    """

    def statement(ledgers: Ledgers) -> DataFrame:
        return monthly.monthly_statement_rows(ledgers, *months, lookback_months, excluded)

    if not latest_version(spark, output_dir).paths(TOTALS):
        start = Attempt(spark, output_dir, 0)
        start.replace(_summed(_counted(statement(stored), 1)), TOTALS)
        start.complete()
    above = highest_named_id(stored)

    def process(batch: DataFrame, epoch: int) -> None:
        attempt = Attempt(batch.sparkSession, output_dir, epoch + 1)
        arrived = attempt.write(batch, "landing")
        texts = {name: arrived.where(F.col("format") == name).select(*schemas.TAB_FILES.fieldNames()) for name in ("tab", "mt940")}
        deliveries = arrived.where("format = 'card'").select(*schemas.CARD_STATEMENT_RECORDS.fieldNames())
        added, tab, mt940 = loading.load_debits(attempt, texts["tab"], texts["mt940"], stored.debits, above)
        after, before, cards = loading.load_cards(attempt, deliveries, stored.cards, epoch)
        loading.add_status(attempt, tab, mt940, cards)
        was, now = _affected(attempt, stored, added, before, after)
        totals = attempt.spark.read.parquet(*attempt.before.paths(TOTALS))
        changes = _counted(statement(now), 1).unionByName(_counted(statement(was), -1))
        attempt.replace(_summed(totals.unionByName(changes)), TOTALS)
        attempt.complete()

    sources = {"tab": (tab_source, schemas.TAB_FILES), "mt940": (mt940_source, schemas.MT940_FILES), "card": (card_source, schemas.CARD_STATEMENT_RECORDS)}
    tab, mt940, card = (
        loading.read_stream(spark, source, schema, max_files_per_trigger).withColumn("format", F.lit(name))
        for name, (source, schema) in sources.items()
    )
    writer = (
        tab.unionByName(mt940).unionByName(card, allowMissingColumns=True)
        .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def category_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Net total per month, category and subcategory after the last complete batch."""
    totals = spark.read.parquet(*latest_version(spark, output_dir).paths(TOTALS))
    return totals.select(*GROUP, F.when(F.col("amounts") > 0, F.col("tx_amount")).alias("tx_amount"))
