"""Calendar views of the station-day table: normals, rolling windows, gaps,
coverage and monthly climate.

Windows here are partitioned by station (or station and month). A station
has at most one row per calendar day, so even the busiest station's window
partition is bounded by the length of the record, not by how often its lines
were re-delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def temperature_anomalies(days: DataFrame) -> DataFrame:
    """Each station-day with a maximum temperature against the station's
    normal for that calendar month over all years."""
    d = days.where(F.col("tmax").isNotNull()).withColumn("month", F.month("date"))
    w = Window.partitionBy("station", "month")
    return d.select(
        "station", "date", "tmax",
        F.avg("tmax").over(w).alias("normal"),
        F.count(F.lit(1)).over(w).alias("n_normal"),
    ).select("station", "date", "tmax", "normal",
             (F.col("tmax") - F.col("normal")).alias("anomaly"), "n_normal")


def rolling_mean_tmax(days: DataFrame, width_days: int = 7) -> DataFrame:
    """Trailing mean of daily maximum temperature over calendar days
    ``[date - width + 1, date]``; missing days do not count."""
    d = days.where(F.col("tmax").isNotNull()).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("station").orderBy("_day").rangeBetween(-(width_days - 1), 0)
    return d.select("station", "date", "tmax",
                    F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
                    F.avg("tmax").over(w).alias("mean_7d"))


def missing_days(days: DataFrame, start: dt.date = dt.date(2016, 1, 1),
                 end: dt.date = dt.date(2017, 12, 31)) -> DataFrame:
    """Per station with a reported day in ``[start, end]``: reported days,
    missing days and the longest run of unreported days, counting from the
    range's ends. A day is reported when any element is non-NULL."""
    span = (end - start).days + 1
    value_cols = [c for c in days.columns if c not in ("station", "date")]
    reported = (days.where(F.greatest(*[F.col(c).isNotNull() for c in value_cols]))
                .where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
                .select("station", F.unix_date("date").alias("d")))
    lo, hi = (start - dt.date(1970, 1, 1)).days, (end - dt.date(1970, 1, 1)).days
    w = Window.partitionBy("station").orderBy("d")
    gaps = reported.select(
        "station", "d",
        (F.coalesce(F.lead("d").over(w), F.lit(hi + 1)) - F.col("d") - 1).alias("gap_after"))
    return gaps.groupBy("station").agg(
        F.count(F.lit(1)).alias("reported_days"),
        F.greatest(F.max("gap_after"), F.min("d") - F.lit(lo)).cast("int").alias("longest_gap"),
    ).select("station", "reported_days",
             (F.lit(span) - F.col("reported_days")).alias("missing_days"), "longest_gap")


def monthly_climate(days: DataFrame) -> DataFrame:
    """Per station, year and month: days, mean maximum and minimum, total
    precipitation, days with precipitation and wet days (raw units)."""
    return days.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.sum(F.col("prcp").cast("long")).alias("total_prcp"),
        F.count("prcp").alias("prcp_days"),
        F.count(F.when(F.col("prcp") > 0, F.lit(1))).alias("wet_days"))


def year_coverage(readings: DataFrame) -> DataFrame:
    """Per station, year and element: distinct days reported, the year's
    length and their ratio. ``readings`` has station, observation and day."""
    return (readings.groupBy("station", F.year("day").alias("year"),
                             F.col("observation").alias("element"))
            .agg(F.countDistinct("day").alias("days_reported"))
            .withColumn("days_in_year", F.when(
                ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0),
                F.lit(366)).otherwise(F.lit(365)))
            .withColumn("coverage", F.col("days_reported") / F.col("days_in_year")))


def temperature_inconsistencies(days: DataFrame) -> DataFrame:
    """Station-days whose minimum temperature exceeds the maximum."""
    return (days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
                       & (F.col("tmin") > F.col("tmax")))
            .select("station", "date", "tmax", "tmin",
                    (F.col("tmin") - F.col("tmax")).alias("gap")))
