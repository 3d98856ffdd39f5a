"""Statement loading as restartable Structured Streaming queries.

Landing items arrive as Parquet files of landing rows in a folder; a file
source picks up new files (no watermark: a late or old statement is never
refused). Each micro-batch applies the batch loading rules to the items it
received, against the table left by the previous batch:

* the debit stream reads TAB and MT940 landing files together, so one query
  is the only writer of the debit table. Debits are only ever appended, so a
  batch writes just the rows it adds; the table is the stored rows plus these;
* the card stream upserts card deliveries. A batch writes only the rows of
  the keys it touches, tagged with its epoch; the table is, per key, the row
  of the latest epoch holding it, else the stored row. Each row keeps the
  delivery time of its import, so a delivery older than one already applied
  in an earlier batch does not overwrite it.

Each batch leaves a new version of its table (``ledgerflow.streaming.versions``),
so a replayed batch changes nothing, and what a batch reads and writes does not
grow with the number of batches before it. The checkpoint records which landing
files were consumed, so a restart neither skips a file nor reads one twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.operators import ingest
from ledgerflow.sources import landing, statements
from ledgerflow.streaming.versions import Attempt, Version, latest_version

ADDED_DEBITS = "added_debits"
CARD_CHANGES = "card_changes"
STATUS_TABLE = "file_status"


@dataclass(frozen=True)
class LandingSource:
    """A landing folder, or a path pattern of tables, and the file-name pattern to pick up.

    By default it holds Parquet files of landing rows. With ``raw``
    it holds the statement files themselves (read whole, one row per file,
    with the file's path and modification time), or, for cards, JSON lines of
    extracted records; sub-folders such as one per delivery are searched too.
    """

    directory: str
    file_glob: str = "*.parquet"
    raw: bool = False


def read_stream(spark: SparkSession, source: LandingSource, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.option("pathGlobFilter", source.file_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not source.raw:
        return reader.schema(schema).parquet(source.directory)
    reader = reader.option("recursiveFileLookup", "true")
    if schema is schemas.CARD_STATEMENT_RECORDS:
        return reader.schema(schema).json(source.directory)
    return reader.text(source.directory, wholetext=True).select(
        landing.file_path().alias("file_path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("content"),
    )


STATUS_SCHEMA = (
    "format string, file_path string, delivered_at timestamp, entries bigint, accepted boolean, reason string"
)


def read_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """What became of every landed item so far, once each."""
    paths = latest_version(spark, output_dir).paths(STATUS_TABLE)
    return spark.read.schema(STATUS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATUS_SCHEMA)


def add_status(attempt: Attempt, tab: DataFrame | None = None, mt940: DataFrame | None = None, cards: DataFrame | None = None) -> None:
    """Store the status of a batch's parsed items."""
    spark = attempt.spark
    no_text, no_cards = spark.createDataFrame([], schemas.TAB_FILES), spark.createDataFrame([], schemas.CARD_STATEMENT_RECORDS)
    status = ingest.statement_file_status(
        statements.tab_files_parsed(no_text) if tab is None else tab,
        statements.mt940_files_parsed(no_text) if mt940 is None else mt940,
        statements.card_deliveries_parsed(no_cards) if cards is None else cards,
    )
    attempt.add(status, STATUS_TABLE)


# ---------------------------------------------------------------- debit stream


def _debits(spark: SparkSession, version: Version, initial: DataFrame) -> DataFrame:
    table, paths = initial.select(*schemas.DEBITS.fieldNames()), version.paths(ADDED_DEBITS)
    return table.unionByName(spark.read.schema(schemas.DEBITS).parquet(*paths)) if paths else table


def debit_table(spark: SparkSession, output_dir: str, initial: DataFrame) -> DataFrame:
    """The debit table as the stream has built it: the stored rows plus all additions."""
    return _debits(spark, latest_version(spark, output_dir), initial)


def load_debits(attempt: Attempt, tab_files: DataFrame, mt940_files: DataFrame, initial: DataFrame, above: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the debits that landed files add (ids over ``above``); returns them and the parsed TAB and MT940 files."""
    tab = attempt.write(statements.tab_files_parsed(tab_files), "parsed_tab")
    mt940 = attempt.write(statements.mt940_files_parsed(mt940_files), "parsed_mt940")
    rows = attempt.write(ingest.tab_debit_rows(tab).unionByName(ingest.mt940_debit_rows(mt940)), "debit_batch")
    stored = _debits(attempt.spark, attempt.before, initial)
    return attempt.add(ingest.added_debits(stored, rows, above), ADDED_DEBITS), tab, mt940


def _debit_batch(initial: DataFrame, output_dir: str):
    def process(batch: DataFrame, epoch: int) -> None:
        attempt = Attempt(batch.sparkSession, output_dir, epoch + 1)
        arrived = attempt.write(batch, "landing")
        tab, mt940 = (arrived.filter(F.col("format") == name).drop("format") for name in ("tab", "mt940"))
        _, tab, mt940 = load_debits(attempt, tab, mt940, initial)
        add_status(attempt, tab=tab, mt940=mt940)
        attempt.complete()

    return process


def start_debit_stream(
    spark: SparkSession,
    tab_source: LandingSource,
    mt940_source: LandingSource,
    initial_debits: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the debit loading stream (TAB and MT940, one writer).

    With ``available_now`` it processes every landed file and stops; otherwise
    it polls every ``interval``.
    """
    tab = read_stream(spark, tab_source, schemas.TAB_FILES, max_files_per_trigger)
    mt940 = read_stream(spark, mt940_source, schemas.MT940_FILES, max_files_per_trigger)
    arriving = tab.withColumn("format", F.lit("tab")).unionByName(mt940.withColumn("format", F.lit("mt940")))
    writer = arriving.writeStream.foreachBatch(_debit_batch(initial_debits, output_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ---------------------------------------------------------------- card stream

DELIVERY = "_delivered_at"


def upsert_cards_tracked(stored: DataFrame, card_parsed: DataFrame) -> DataFrame:
    """Upsert like :func:`ledgerflow.operators.ingest.upsert_cards`, but keep per key
    the delivery time of the held import and ignore older deliveries."""
    if DELIVERY not in stored.columns:
        stored = stored.withColumn(DELIVERY, F.lit(None).cast("timestamp"))
    rows = ingest.card_batch_rows(card_parsed)
    latest = rows.groupBy(*schemas.CARD_KEY).agg(
        F.max_by(F.struct(*schemas.CARD_IMPORTED), F.col("delivered_at")).alias("_new"),
        F.max("delivered_at").alias("_batch_delivery"),
    )
    key = list(schemas.CARD_KEY)
    updated = stored.alias("s").join(latest.alias("n"), key, "left")
    take_new = F.col("n._batch_delivery").isNotNull() & (
        F.col(f"s.{DELIVERY}").isNull() | (F.col("n._batch_delivery") >= F.col(f"s.{DELIVERY}"))
    )
    cols = []
    for f in schemas.CARDS.fields:
        if f.name in schemas.CARD_KEY:
            cols.append(F.col(f.name))
        elif f.name in schemas.CARD_IMPORTED:
            cols.append(F.when(take_new, F.col(f"n._new.{f.name}")).otherwise(F.col(f"s.{f.name}")).alias(f.name))
        else:
            cols.append(F.col(f"s.{f.name}").alias(f.name))
    cols.append(F.when(take_new, F.col("n._batch_delivery")).otherwise(F.col(f"s.{DELIVERY}")).alias(DELIVERY))
    inserted = latest.join(stored.select(*key), key, "left_anti").select(
        *[
            F.col(f.name) if f.name in schemas.CARD_KEY
            else F.col(f"_new.{f.name}").alias(f.name) if f.name in schemas.CARD_IMPORTED
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.CARDS.fields
        ],
        F.col("_batch_delivery").alias(DELIVERY),
    )
    return updated.select(*cols).unionByName(inserted)


_EPOCH_COL = "_epoch"


def _latest(changes: DataFrame) -> DataFrame:
    """Per card key, the row of the latest epoch."""
    key = list(schemas.CARD_KEY)
    row = F.struct(*[c for c in changes.columns if c not in key])
    return changes.groupBy(*key).agg(F.max_by(row, F.col(_EPOCH_COL)).alias("_row")).select(*key, "_row.*")


def current_cards(
    spark: SparkSession, version: Version, initial: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """The cards of a version, with the delivery time of each row's import; only those that match ``wanted``, if given.

    ``wanted`` holds distinct values of columns that loading never changes, so it
    is applied before stored and changed rows are put together.
    """
    base = initial if DELIVERY in initial.columns else initial.withColumn(DELIVERY, F.lit(None).cast("timestamp"))
    base = base.select(*schemas.CARDS.fieldNames(), DELIVERY)
    paths = version.paths(CARD_CHANGES)
    changes = spark.read.parquet(*paths) if paths else None
    if wanted is not None:
        base = base.join(wanted, wanted.columns, "left_semi")
        changes = changes and changes.join(wanted, wanted.columns, "left_semi")
    if changes is None:
        return base
    latest = _latest(changes).drop(_EPOCH_COL)
    key = list(schemas.CARD_KEY)
    return latest.unionByName(base.join(latest.select(*key), key, "left_anti"))


def load_cards(attempt: Attempt, deliveries: DataFrame, initial: DataFrame, epoch: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the card rows that landed deliveries change; returns them, the same rows before, and the parsed deliveries."""
    parsed = attempt.write(statements.card_deliveries_parsed(deliveries), "parsed_cards")
    touched = ingest.card_batch_rows(parsed).select(*schemas.CARD_KEY).dropDuplicates()
    before = current_cards(attempt.spark, attempt.before, initial, touched)
    changed = upsert_cards_tracked(before, parsed).withColumn(_EPOCH_COL, F.lit(epoch))
    return attempt.add(changed, CARD_CHANGES, _latest), before, parsed


def _card_batch(initial: DataFrame, output_dir: str):
    def process(batch: DataFrame, epoch: int) -> None:
        attempt = Attempt(batch.sparkSession, output_dir, epoch + 1)
        _, _, parsed = load_cards(attempt, attempt.write(batch, "landing"), initial, epoch)
        add_status(attempt, cards=parsed)
        attempt.complete()

    return process


def start_card_stream(
    spark: SparkSession,
    card_source: LandingSource,
    initial_cards: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the card loading stream, the only writer of the card table."""
    records = read_stream(spark, card_source, schemas.CARD_STATEMENT_RECORDS, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(_card_batch(initial_cards, output_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def final_cards(spark: SparkSession, output_dir: str, initial: DataFrame) -> DataFrame:
    """The card table as the stream left it, without its delivery bookkeeping."""
    return current_cards(spark, latest_version(spark, output_dir), initial).drop(DELIVERY)
