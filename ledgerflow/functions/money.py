"""Strict parsing of amounts and dates from statement text.

A field that does not match its pattern becomes NULL and flags its row, so
one bad value never aborts the job (ANSI casts would) and the file holding it
can be rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, since $ would also match before a final line break.
# Statement amounts with a decimal comma: optional minus, digits, comma, two digits.
COMMA_AMOUNT = r"^-?[0-9]+,[0-9]{2}\z"
# Extracted card amounts: optional minus, digits, optional point with one or two digits.
POINT_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A float as written in extracted card records.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def comma_amount(text: Column) -> Column:
    """``-12,34`` to DECIMAL(18,2); NULL unless the text matches exactly."""
    return F.when(
        text.rlike(COMMA_AMOUNT),
        F.regexp_replace(text, ",", ".").try_cast("decimal(18,2)"),
    )


def point_amount(text: Column) -> Column:
    """``-12.3`` to DECIMAL(18,2); NULL unless the text matches exactly."""
    return F.when(text.rlike(POINT_AMOUNT), text.try_cast("decimal(18,2)"))


def strict_date(text: Column, fmt: str, pattern: str) -> Column:
    """Parse ``text`` as a date in ``fmt`` when it has the shape ``pattern``;
    impossible dates (such as 2024-02-30) give NULL."""
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def float_value(text: Column) -> Column:
    return F.when(text.rlike(FLOAT_TEXT), text.try_cast("float"))
