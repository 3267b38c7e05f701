"""Date helpers for ISO ``yyyy-MM-dd`` text, which is how order and run dates are stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso(day: str | dt.date) -> str:
    """Normalise a date or ISO text to ``yyyy-MM-dd`` text (validating it)."""
    if isinstance(day, dt.date):
        return day.isoformat()
    return dt.date.fromisoformat(day).isoformat()


def shift(day: str | dt.date, days: int) -> str:
    return (dt.date.fromisoformat(iso(day)) + dt.timedelta(days=days)).isoformat()


def date_range(start: str, end: str) -> list[str]:
    """Every day from ``start`` to ``end`` inclusive, as ISO text."""
    first, last = dt.date.fromisoformat(iso(start)), dt.date.fromisoformat(iso(end))
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def parse_iso_date(col: Column) -> Column:
    """Text to date when it is a valid ``yyyy-MM-dd`` date, else NULL (never raises)."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def is_iso_date(col: Column) -> Column:
    """True when ``col`` is a valid ``yyyy-MM-dd`` date, False otherwise (NULL included)."""
    return F.coalesce(parse_iso_date(col).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_instant(day: str) -> Column:
    """Midnight UTC at the start of ``day`` as epoch seconds."""
    epoch = dt.datetime.fromisoformat(iso(day)).replace(tzinfo=dt.timezone.utc)
    return F.lit(int(epoch.timestamp()))
