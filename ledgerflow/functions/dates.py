"""Report periods and the period filter."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Move ``day`` by whole months, keeping the day number or clamping to month end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return add_months(month_start(day), 1) - dt.timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range ``[start, end]``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @classmethod
    def ending(cls, end: dt.date | str | None = None, months: int = 1) -> "Period":
        """The default period: from the first day of the month ``max(months, 1) - 1``
        months before ``end``'s month, through ``end`` (default today)."""
        end_day = _as_date(end) if end is not None else dt.date.today()
        start = month_start(add_months(end_day, 1 - max(months, 1)))
        return cls(start, end_day)

    @classmethod
    def month(cls, first_day: dt.date | str) -> "Period":
        day = month_start(_as_date(first_day))
        return cls(day, month_end(day))

    def lookback_start(self, months: int) -> dt.date:
        """``start`` moved back ``months`` months (card repayment look-back)."""
        return add_months(self.start, -months)

    def contains(self, column: str | Column) -> Column:
        """Inclusive range test; NULL dates never qualify."""
        col = F.col(column) if isinstance(column, str) else column
        return col.between(F.lit(self.start), F.lit(self.end))

    def label(self) -> str:
        return f"{self.start.isoformat()}_to_{self.end.isoformat()}"


def months_between(first_month: dt.date | str, last_month: dt.date | str) -> list[dt.date]:
    """First days of every calendar month from ``first_month`` to ``last_month``."""
    first = month_start(_parse_month(first_month))
    last = month_start(_parse_month(last_month))
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = add_months(current, 1)
    return months


def _parse_month(value: dt.date | str) -> dt.date:
    if isinstance(value, str) and len(value) == 7:
        return dt.date.fromisoformat(value + "-01")
    return _as_date(value)


def period_filter(df, period: Period, date_col: str = "tx_date"):
    """Rows of ``df`` dated inside ``period``, both ends included."""
    return df.filter(period.contains(date_col))
