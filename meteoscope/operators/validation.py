"""Validation of raw reading lines into clean rows and quarantined rejects.

A line fails the first of these rules it breaks, checked in order:

``station``  NULL, or not exactly 11 characters of A-Z and 0-9
``date``     NULL, or not 8 digits forming a real ``yyyyMMdd`` day
``element``  NULL, or not exactly 4 characters of A-Z and 0-9
``value``    NULL, or the missing-value sentinel -9999

Nothing is trimmed or case-folded, so padded or lower-case text fails.
Quality flags do not make a line invalid: a flagged reading is still a
well-formed line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.functions.text import is_element_code, is_station_id

MISSING_SENTINEL = -9999
RAW_COLUMNS = ["station", "date", "observation", "value", "mflag", "qflag", "sflag",
               "obstime", "received_at"]


def reject_reason(station: str = "station", date: str = "date",
                  element: str = "observation", value: str = "value") -> Column:
    """The first validation rule a line breaks, or NULL for a valid line."""
    s, d, e, v = F.col(station), F.col(date), F.col(element), F.col(value)
    return (F.when(s.isNull() | ~is_station_id(s), F.lit("station"))
            .when(d.isNull() | parse_compact_date(d).isNull(), F.lit("date"))
            .when(e.isNull() | ~is_element_code(e), F.lit("element"))
            .when(v.isNull() | (v == MISSING_SENTINEL), F.lit("value")))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Distinct valid lines with ``date`` as a date; every other column is
    unchanged. Exact repeats collapse; lines differing in any column stay."""
    return (raw.select(*RAW_COLUMNS)
            .where(reject_reason().isNull())
            .distinct()
            .withColumn("date", parse_compact_date("date")))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every invalid line, repeats repeated, unchanged, with its reason."""
    return (raw.select(*RAW_COLUMNS, reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))
