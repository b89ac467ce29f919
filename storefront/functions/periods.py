"""Leaderboard periods: a period name plus a date label give half-open midnight bounds."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of

PERIODS = ("all", "day", "month", "year")

_SHAPES = {
    "day": re.compile(r"(\d{4})-(\d{2})-(\d{2})", re.ASCII),
    "month": re.compile(r"(\d{4})-(\d{2})", re.ASCII),
    "year": re.compile(r"(\d{4})", re.ASCII),
}


def period_bounds(period: str, date: str | None = None):
    """Bounds ``(start, end)`` of a period as naive datetimes, or ``None`` for 'all'.

    'day' takes 'YYYY-MM-DD', 'month' 'YYYY-MM' and 'year' 'YYYY'; the range is
    [start, end) between consecutive midnights. A wrong shape, an impossible
    calendar date (month 13, 30 February) or an unknown period is a ValueError.
    """
    if period == "all":
        return None
    if period not in _SHAPES:
        raise ValueError(f"unknown period: {period!r}")
    m = _SHAPES[period].fullmatch(date or "")
    if not m:
        raise ValueError(f"date {date!r} does not fit period {period!r}")
    parts = [int(p) for p in m.groups()]
    try:
        if period == "day":
            start = dt.date(parts[0], parts[1], parts[2])
            end = start + dt.timedelta(days=1)
        elif period == "month":
            start = dt.date(parts[0], parts[1], 1)
            end = dt.date(parts[0] + parts[1] // 12, parts[1] % 12 + 1, 1)
        else:
            start = dt.date(parts[0], 1, 1)
            end = dt.date(parts[0] + 1, 1, 1)
    except ValueError as exc:
        raise ValueError(f"impossible date {date!r} for period {period!r}") from exc
    midnight = dt.time(0, 0)
    return dt.datetime.combine(start, midnight), dt.datetime.combine(end, midnight)


def period_start(unit: str, ts) -> Column:
    """First midnight of the day, month or year containing ``ts`` (TIMESTAMP_NTZ)."""
    return F.date_trunc(unit.upper(), col_of(ts)).cast("timestamp_ntz")


def period_end(unit: str, start) -> Column:
    """The midnight that ends the period beginning at ``start``."""
    day = F.to_date(col_of(start))
    if unit == "day":
        return F.date_add(day, 1).cast("timestamp_ntz")
    if unit == "month":
        return F.add_months(day, 1).cast("timestamp_ntz")
    if unit == "year":
        return F.add_months(day, 12).cast("timestamp_ntz")
    raise ValueError(unit)


def period_label(unit: str, ts) -> Column:
    """The date label of the period containing ``ts``: 'YYYY-MM-DD', 'YYYY-MM' or 'YYYY'."""
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[unit]
    return F.date_format(col_of(ts), fmt)
