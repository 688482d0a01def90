"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE = "yyyyMMdd"


def parse_compact_date(text: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date; NULL unless it is exactly 8 digits
    forming a real calendar day. Never raises, even under ANSI mode."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, COMPACT_DATE))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[Jan 1, next Jan 1)`` of a year, for filters
    that push down to the scan, unlike ``year(date) = y``."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
