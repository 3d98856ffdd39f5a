"""Column expressions on texts. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "\t\n\x0b\f\r "
SPACE_CLASS = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null, empty or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE_CLASS}+"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
