"""Splits documents into the rows a model learns from and the rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int = 5) -> Column:
    """Whether a row's ``doc_id`` falls into the fold that no model learns from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def training_rows(docs: DataFrame, folds: int = 5) -> DataFrame:
    return docs.where(~held_out(folds))
