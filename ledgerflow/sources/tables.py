"""Read and write the ledger tables as Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as ``<folder>/<name>.parquet``; refuses to overwrite by default.

    Parquet has no in-place update, so every edit writes its result to a new
    folder and readers switch to it. Ledger tables are sorted by date within
    each file so that date filters skip row groups.
    """
    path = table_path(folder, name)
    order = [c for c in schemas.WRITE_ORDER.get(name, ()) if c in df.columns]
    (df.sortWithinPartitions(*order) if order else df).write.mode(mode).parquet(path)
    return path


@dataclass(frozen=True)
class Ledgers:
    """The five ledger tables."""

    categories: DataFrame
    debits: DataFrame
    cards: DataFrame
    manual: DataFrame
    loans: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Ledgers":
        return replace(self, **tables)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "tx_categories": self.categories,
            "debit_transactions": self.debits,
            "credit_card_transactions": self.cards,
            "manual_transactions": self.manual,
            "loans": self.loans,
        }


def read_ledgers(spark: SparkSession, folder: str) -> Ledgers:
    """Read the five ledger tables stored in ``folder``."""
    return Ledgers(
        categories=read_table(spark, folder, "tx_categories"),
        debits=read_table(spark, folder, "debit_transactions"),
        cards=read_table(spark, folder, "credit_card_transactions"),
        manual=read_table(spark, folder, "manual_transactions"),
        loans=read_table(spark, folder, "loans"),
    )


def write_ledgers(ledgers: Ledgers, folder: str) -> Ledgers:
    """Write all five tables below ``folder`` and return them read back."""
    spark = ledgers.debits.sparkSession
    for name, df in ledgers.as_dict().items():
        write_table(df, folder, name)
    return read_ledgers(spark, folder)
