"""Profiles of the raw readings: skew, flags, inventories and sketches.

All of these reduce the raw lines with partial (map-side) aggregation or a
fixed-size sketch per group, so the busiest station never travels through
the shuffle as individual lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date

# Physically plausible ranges of the kept elements, in tenths of a unit.
TEMPERATURE_RANGE = (-900, 600)
PRECIPITATION_RANGE = (0, 20000)


def quality_flag_profile(raw: DataFrame) -> DataFrame:
    """Lines per (element, quality flag) and their share of the element's
    lines; NULL element and NULL flag are groups of their own."""
    counts = raw.groupBy("observation", "qflag").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("observation")
    return counts.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(w))


def station_line_counts(raw: DataFrame) -> DataFrame:
    """Lines per non-NULL station and their share of all lines of the table
    (NULL stations count in the total). The total is a scalar subquery,
    computed once and used as a constant."""
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = (raw.where(F.col("station").isNotNull())
              .groupBy("station").agg(F.count(F.lit(1)).alias("n_lines")))
    return counts.withColumn("share", F.col("n_lines") / total)


def station_line_skew(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stations by line count, ties by station text."""
    ranked = station_line_counts(raw).orderBy(F.col("n_lines").desc(), F.col("station").asc()).limit(top)
    w = Window.orderBy(F.col("n_lines").desc(), F.col("station").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "station", "n_lines", "share")


def heavy_stations(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all lines. The per-station
    counts are exact and cheap: one partial aggregate per map task, one row
    per station through the shuffle."""
    return (station_line_counts(raw).where(F.col("share") >= min_share)
            .select("station", F.col("share").alias("share_est")))


def distinct_stations_per_day(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct stations per day from a mergeable HyperLogLog sketch
    (Apache DataSketches, 2^lg_k buckets, about 0.8% relative standard error
    at lg_k = 14). Each day's sketch has a bounded size whatever the number
    of lines, and small days are counted exactly: the sketch keeps a list of
    hashed values until it fills."""
    return (readings.groupBy(F.col("day").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station", lg_k))
                 .cast("double").alias("n_stations_est")))


def station_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per station
    from a fixed-size quantile sketch (rank error at most n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (values.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("station", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def element_inventory(raw: DataFrame) -> DataFrame:
    """Per station and element code: first and last day, distinct days and
    lines of quality-passed, validly dated data."""
    d = (raw.select("station", "observation", "date", "qflag")
         .where(F.col("qflag").isNull() & F.col("station").isNotNull()
                & F.col("observation").isNotNull())
         .withColumn("day", parse_compact_date("date"))
         .where(F.col("day").isNotNull()))
    return d.groupBy("station", "observation").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.countDistinct("day").alias("n_days"), F.count(F.lit(1)).alias("n_lines"))


def implausible() -> Column:
    """Why the value of a TMAX, TMIN or PRCP line can't be right: the -9999
    sentinel ('sentinel') or a physically implausible value ('range'); else NULL."""
    v, e = F.col("value"), F.col("observation")
    t_lo, t_hi = TEMPERATURE_RANGE
    p_lo, p_hi = PRECIPITATION_RANGE
    return F.when(e.isin("TMAX", "TMIN", "PRCP"), F.when(v == -9999, F.lit("sentinel")).when(
        F.when(e == "PRCP", (v < p_lo) | (v > p_hi)).otherwise((v < t_lo) | (v > t_hi)), F.lit("range")))


def out_of_range_readings(raw: DataFrame) -> DataFrame:
    """Quality-passed lines whose value is implausible, and why."""
    return (raw.where(F.col("qflag").isNull())
            .select("station", "date", "observation", "value", "received_at", implausible().alias("rule"))
            .where(F.col("rule").isNotNull()))
