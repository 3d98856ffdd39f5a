"""Text expressions shared by the operators; all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array element is quoted in array text when it is empty, spells NULL in
# any case, or holds white space or one of these characters: { } , " \
_NEEDS_QUOTES = r'[\s{},"\\]'


def _array_element_text(x: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r"\\$1"), F.lit('"'))
    return (
        F.when(x.isNull(), F.lit("NULL"))
        .when((x == F.lit("")) | (F.upper(x) == F.lit("NULL")) | x.rlike(_NEEDS_QUOTES), quoted)
        .otherwise(x)
    )


def array_text(arr: Column) -> Column:
    """Render an array of strings as SQL array text: ``['RAIL', 'DEN HAAG']`` gives
    ``{RAIL,"DEN HAAG"}``; a NULL array gives NULL."""
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("{"), F.array_join(F.transform(arr, _array_element_text), ","), F.lit("}")),
    )


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def glob_regex(pattern: str) -> str:
    """A case-sensitive, whole-name regular expression for a ``*``/``?`` glob."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def matches_glob(name: Column, pattern: str) -> Column:
    """True when ``name`` matches the glob; NULL names never match."""
    return F.coalesce(name.rlike(glob_regex(pattern)), F.lit(False))


def contains_ignore_case(text: Column, pattern: str) -> Column:
    """Case-insensitive substring test; NULL text never matches."""
    return F.coalesce(
        F.locate(pattern.lower(), F.lower(text)) > 0, F.lit(False)
    )
