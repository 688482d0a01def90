"""Row filters on raw readings, the city list and daily rows.

Each takes and returns a DataFrame, so they chain with ``df.transform`` and
Catalyst pushes the comparisons into the parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.functions.text import known_station

DEFAULT_ELEMENTS = ("TMAX", "TMIN", "PRCP")


def filter_known_station(df: DataFrame, col: str = "station") -> DataFrame:
    """Drop rows whose station is NULL or the text ``NULL``."""
    return df.where(known_station(col))


def filter_date_text_range(df: DataFrame, start: str = "20160101", end: str = "20180101",
                           col: str = "date") -> DataFrame:
    """Keep raw date texts in ``[start, end)`` by text order. Half-open, so a
    whole year is ``['2016xxxx', '2017xxxx')`` with no prefix surprises."""
    c = F.col(col)
    return df.where((c >= F.lit(start)) & (c < F.lit(end)))


def filter_valid_date_text(df: DataFrame, col: str = "date") -> DataFrame:
    """Keep lines whose date text is 8 digits forming a real calendar day."""
    return df.where(parse_compact_date(col).isNotNull())


def filter_quality_passed(df: DataFrame, col: str = "qflag") -> DataFrame:
    """Keep readings with no quality flag."""
    return df.where(F.col(col).isNull())


def filter_elements(df: DataFrame, elements: Iterable[str] = DEFAULT_ELEMENTS,
                    col: str = "observation") -> DataFrame:
    """Keep the given element codes, matched exactly (case and spaces count)."""
    return df.where(F.col(col).isin(list(elements)))


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date, col: str = "date") -> DataFrame:
    """Keep dates in ``[start, end)``; a range pushes down, ``year(d) = y`` does not."""
    c = F.col(col)
    return df.where((c >= F.lit(start)) & (c < F.lit(end)))


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset`` (default: all columns)."""
    return df.dropna(how="any", subset=subset)


def usable_readings(df: DataFrame, elements: Iterable[str] = DEFAULT_ELEMENTS) -> DataFrame:
    """Quality-passed readings of the given elements with a non-NULL station
    and a valid ``yyyyMMdd`` date of any year, with the parsed ``day``."""
    return (df.transform(filter_quality_passed)
            .transform(lambda d: filter_elements(d, elements))
            .where(F.col("station").isNotNull())
            .withColumn("day", parse_compact_date("date"))
            .where(F.col("day").isNotNull()))
