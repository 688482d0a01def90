"""Yearly means of gap-filled measures, per station and per city.

All of these come from one aggregate per (city line, year) holding the row
count ``n`` and each measure's non-NULL count ``c`` and sum ``s``. With the
station mean ``m = sum(s) / sum(c)`` over all years, the yearly mean of the
filled values is ``(s + (n - c) * m) / n``: the NULLs each contribute ``m``.
So the daily rows are scanned and shuffled once, with map-side partial
aggregation, and everything after works on that small aggregate. Filling the
rows first and averaging them gives the same numbers, at the cost of a join
of every daily row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.schemas import CITY_KEYS

DEFAULT_MEASURES = ("tmax", "tmin", "prcp")
DEFAULT_YEARS = (2016, 2017)


def _moments(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key and year (NULL for a NULL date): n, c_<m> and s_<m>."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.count(v).alias(f"c_{m}"), F.sum(v).alias(f"s_{m}")]
    return df.groupBy(*keys, F.year("date").alias("year")).agg(*aggs)


def _filled_mean(n: Column, c: Column, s: Column, station_mean: Column) -> Column:
    """Mean of the filled values of a group: NULL when the station has no value."""
    return F.when(station_mean.isNotNull(),
                  (F.coalesce(s, F.lit(0.0)) + (n - c) * station_mean) / n)


def _with_station_year_means(moments: DataFrame, measures: Sequence[str],
                             station: str = "station") -> DataFrame:
    """Add ``mean_<m>``, the station's yearly mean of filled values, to each
    (key, year) row of ``moments``. Windows run over the small aggregate."""
    w_station = Window.partitionBy(station)
    w_year = Window.partitionBy(station, "year")
    cols = [F.col(c) for c in moments.columns]
    n_year = F.sum("n").over(w_year)
    for m in measures:
        mean_all = F.when(F.col(station).isNotNull(),
                          F.try_divide(F.sum(f"s_{m}").over(w_station),
                                               F.sum(f"c_{m}").over(w_station)))
        cols.append(_filled_mean(n_year, F.sum(f"c_{m}").over(w_year),
                                 F.sum(f"s_{m}").over(w_year), mean_all).alias(f"mean_{m}"))
    cols.append(n_year.alias("n_station_year"))
    return moments.select(*cols)


def yearly_station_means(daily: DataFrame, measures: Sequence[str] = DEFAULT_MEASURES) -> DataFrame:
    """One row per station and non-NULL year: ``n_rows`` and ``mean_<m>``, the
    mean of the gap-filled measure over the station's rows that year. Rows
    with a NULL date still count in the fill means."""
    mom = _moments(daily.select("station", "date", *measures), ["station"], measures)
    out = _with_station_year_means(mom, measures)
    return out.where(F.col("year").isNotNull()).select(
        "station", "year", F.col("n").alias("n_rows"), *[f"mean_{m}" for m in measures])


def city_year_means(daily: DataFrame, measures: Sequence[str] = DEFAULT_MEASURES,
                    keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """One row per distinct city line and year in which it has rows, with its
    station's yearly filled means ``mean_<m>`` (NULL keys kept as values)."""
    mom = _moments(daily.select(*keys, "date", *measures), keys, measures)
    out = _with_station_year_means(mom, measures, station=keys[0])
    return out.where(F.col("year").isNotNull()).select(
        *keys, "year", *[f"mean_{m}" for m in measures])


def city_climate_summary(daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                         measures: Sequence[str] = DEFAULT_MEASURES,
                         keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Per distinct city line with rows in every one of ``years``: the station's
    yearly mean of each filled measure, as ``avg_<m>_<year>`` columns.
    Lines with a NULL key never appear."""
    per_year = city_year_means(daily, measures, keys)
    per_year = per_year.where(F.col("year").isin(list(years)))
    for k in keys:
        per_year = per_year.where(F.col(k).isNotNull())
    aggs, present = [], []
    for y in years:
        present.append(F.max(F.when(F.col("year") == y, F.lit(1))).alias(f"_has_{y}"))
        for m in measures:
            aggs.append(F.max(F.when(F.col("year") == y, F.col(f"mean_{m}"))).alias(f"avg_{m}_{y}"))
    wide = per_year.groupBy(*keys).agg(*present, *aggs)
    for y in years:
        wide = wide.where(F.col(f"_has_{y}").isNotNull())
    return wide.select(*keys, *[f"avg_{m}_{y}" for y in years for m in measures])


def summary_attrition(daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      measures: Sequence[str] = DEFAULT_MEASURES,
                      keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Why each distinct city line of the daily rows does or does not reach
    the summary and the statistical series: its rows per year, whether it
    is a summary row, whether all its yearly means exist, and the first
    reason it drops out ('null_key', 'no_<year>', 'incomplete') or 'ok'."""
    mom = _moments(daily.select(*keys, "date", *measures), keys, measures)
    per_year = _with_station_year_means(mom, measures, station=keys[0])
    aggs = []
    for y in years:
        aggs.append(F.coalesce(F.sum(F.when(F.col("year") == y, F.col("n"))), F.lit(0)).alias(f"rows_{y}"))
        for m in measures:
            aggs.append(F.max(F.when(F.col("year") == y, F.col(f"mean_{m}"))).alias(f"_{m}_{y}"))
    wide = per_year.groupBy(*keys).agg(*aggs)
    null_key = F.greatest(*[F.col(k).isNull() for k in keys])
    has_all = F.least(*[F.col(f"rows_{y}") > 0 for y in years])
    in_summary = ~null_key & has_all
    complete = in_summary & F.least(*[F.col(f"_{m}_{y}").isNotNull() for y in years for m in measures])
    reason = F.when(null_key, F.lit("null_key"))
    for y in years:
        reason = reason.when(F.col(f"rows_{y}") == 0, F.lit(f"no_{y}"))
    reason = reason.when(~complete, F.lit("incomplete")).otherwise(F.lit("ok"))
    return wide.select(*keys, *[f"rows_{y}" for y in years], in_summary.alias("in_summary"),
                       complete.alias("complete"), reason.alias("reason"))
