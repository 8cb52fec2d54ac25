"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of an instant, counted in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_iso_week_monday(ts: str | Column) -> Column:
    """Monday of the ISO week holding an instant, in UTC.

    Day 0 (1970-01-01) was a Thursday, so ``(day + 3) mod 7`` counts days since
    the preceding Monday.
    """
    day = utc_unix_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))
