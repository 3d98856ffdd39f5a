"""Totals kept current by a stream equal those of a batch load, over restarts, replays, late and re-issued statements."""

import glob
import os
from pyspark.sql import functions as F
from ledgerflow.sources import statements
from ledgerflow.streaming import versions

MONTHS = ("2022-03", "2024-12")


def moved_statement(ledgers):
    """A made-up re-issue of a stored statement with a linked repayment: all rows come three months later."""
    linked = ledgers.cards.where("direct_debit_link is not null and tx_date between '2022-06-01' and '2024-06-01'")
    name = linked.agg(F.min("statement_file_name")).first()[0]
    row = F.struct(
        "statement_id_in_file", "card_number", F.col("tx_amount").cast("string").alias("amount"), "country_code",
        F.add_months("tx_date", 3).cast("string").alias("date"), "descriptions", F.col("exchange_rate").cast("string").alias("exchange_rate"),
        F.coalesce(F.col("foreign_amount").cast("string"), F.lit("")).alias("foreign_amount"), "foreign_currency",
    )
    rows = ledgers.cards.where(F.col("statement_file_name") == name).groupBy("statement_file_name").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return rows.select(
        "statement_file_name", F.lit("2025-06-01").cast("timestamp").alias("delivered_at"),
        F.transform("rows", lambda r: r.dropFields("statement_id_in_file")).alias("transactions"),
    )


def test_a_long_stream_keeps_few_runs(spark, scratch, monkeypatch):
    """Runs of 30 one-row batches; each starts from a list that hardly grows."""
    monkeypatch.setattr(versions, "FAN_IN", 4)
    most = 0
    for number in range(30):
        attempt = versions.Attempt(spark, scratch, number)
        attempt.add(spark.range(number, number + 1).coalesce(1), "rows")
        versions.Attempt(spark, scratch, number).write(spark.range(1), "rows")  # an attempt that never completes
        attempt.complete()
        most = max(most, len(attempt.after.paths("rows")))
    paths = versions.latest_version(spark, scratch).paths("rows")
    assert most <= 3 * 3 and sorted(r[0] for r in spark.read.parquet(*paths).collect()) == list(range(30))
