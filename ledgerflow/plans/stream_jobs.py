"""Streaming loader jobs over landing tables, each one Parquet file or a folder of them.

Each job starts its stream with an ``availableNow`` trigger, so it consumes
every landed file and stops, then returns the table the stream left. A
scheduled deployment starts the same streams with a 60-second trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import defaults
from ledgerflow.session import new_location
from ledgerflow.sources.tables import read_ledgers, read_table
from ledgerflow.streaming import ingest_stream as stream
from ledgerflow.streaming import live_totals


def stream_ingest_debits(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The debit table after the TAB and MT940 stream has loaded every landed file."""
    location = output_dir or new_location(spark, "stream_ingest_debits")
    initial = read_table(spark, tables_dir, "debit_transactions")
    query = stream.start_debit_stream(
        spark,
        stream.LandingSource(f"{tables_dir}/tab_files*.parquet"),
        stream.LandingSource(f"{tables_dir}/mt940_files*.parquet"),
        initial,
        f"{location}/tables",
        f"{location}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return stream.debit_table(spark, f"{location}/tables", initial)


def stream_ingest_cards(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The card table after the card stream has applied every landed delivery."""
    location = output_dir or new_location(spark, "stream_ingest_cards")
    initial = read_table(spark, tables_dir, "credit_card_transactions")
    query = stream.start_card_stream(
        spark,
        stream.LandingSource(f"{tables_dir}/card_statement_records*.parquet"),
        initial,
        f"{location}/tables",
        f"{location}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return stream.final_cards(spark, f"{location}/tables", initial)


def live_category_totals(
    spark: SparkSession,
    tables_dir: str,
    months: tuple[str | dt.date, str | dt.date] = defaults.BACKFILL,
    output_dir: str | None = None,
) -> DataFrame:
    """The monthly category totals after the stream has loaded every landed file."""
    location = output_dir or new_location(spark, "live_category_totals")
    query = live_totals.start_live_totals(
        spark,
        stream.LandingSource(f"{tables_dir}/tab_files*.parquet"),
        stream.LandingSource(f"{tables_dir}/mt940_files*.parquet"),
        stream.LandingSource(f"{tables_dir}/card_statement_records*.parquet"),
        read_ledgers(spark, tables_dir),
        f"{location}/tables",
        f"{location}/checkpoint",
        months,
        available_now=True,
    )
    query.awaitTermination()
    return live_totals.category_totals(spark, f"{location}/tables")
