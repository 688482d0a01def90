"""What long daily records show beyond their means: breaks, seasonal curves,
coverage at every level, and spells of one kind of weather."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def likeliest_breaks(anomalies: DataFrame, least: int = 30) -> DataFrame:
    """The date at which each station's anomalies shift the most.

    Every date with at least ``least`` anomalies before it and from it on is tried.
    ``score`` is n_before * n_after * shift^2 / (n * variance), between 0 and n; of
    equal scores, to 6 decimals, the earliest date counts. Prefix sums try all
    dates in one pass over a station's days. Stations without such a date or with
    equal anomalies throughout have no row.
    """
    whole = Window.partitionBy("station")
    before = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = anomalies.select(
        "station", "date", F.count("*").over(whole).alias("n"), F.sum("anomaly").over(whole).alias("total"),
        F.var_pop("anomaly").over(whole).alias("variance"), F.count("*").over(before).alias("n_before"),
        F.sum("anomaly").over(before).alias("sum_before"),
        (F.min("anomaly").over(whole) < F.max("anomaly").over(whole)).alias("varies"))
    n_after = F.col("n") - F.col("n_before")
    shift = (F.col("total") - F.col("sum_before")) / n_after - F.col("sum_before") / F.col("n_before")
    tried = days.where(F.col("varies") & (F.col("n_before") >= least) & (n_after >= least)).select(
        "station", F.col("date").alias("break_date"), "n_before", n_after.alias("n_after"), shift.alias("shift"),
        (F.col("n_before") * n_after * shift * shift / (F.col("n") * F.col("variance"))).alias("score"))
    best = F.min_by(F.struct(*tried.columns[1:]), F.struct(-F.round("score", 6), "break_date"))
    return tried.groupBy("station").agg(best.alias("best")).select("station", "best.*")


def seasonal_curves(values: DataFrame, by: Sequence[str], least_months: int = 6) -> DataFrame:
    """Fit ``level + a cos t + b sin t`` per group, t being the share of the year.

    ``values`` has the columns ``by``, ``date`` and ``value``. The least-squares
    solution needs only sums, so each group is one aggregate. Groups with values in
    fewer than ``least_months`` calendar months have no row. ``amplitude`` is half
    the yearly swing and ``peak_day`` the day of the year, from 0, on which the curve
    is highest; it and ``r2`` are NULL where all values are equal.
    """
    angle = F.dayofyear("date") * (2 * pi / 365.25)
    v = values.where(F.col("value").isNotNull()).select(
        *by, F.month("date").alias("month"), F.col("value").cast("double").alias("v"),
        F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    sums = v.groupBy(*by).agg(
        F.count("*").alias("n_days"), F.count_distinct("month").alias("months"),
        *[F.avg(x).alias(f"m_{x}") for x in "vcs"], (F.min("v") < F.max("v")).alias("varies"),
        *[F.regr_sxy(x, y).alias(f"{x}{y}") for x, y in ("vv", "vc", "vs", "cc", "cs", "ss")])
    s = {name: F.col(name) for name in sums.columns}
    det = s["cc"] * s["ss"] - s["cs"] * s["cs"]
    fit = sums.where(F.col("months") >= least_months).withColumns({
        "a": F.when(s["varies"], (s["vc"] * s["ss"] - s["vs"] * s["cs"]) / det).otherwise(0.0),
        "b": F.when(s["varies"], (s["vs"] * s["cc"] - s["vc"] * s["cs"]) / det).otherwise(0.0)})
    a, b = F.col("a"), F.col("b")
    peak = F.pmod(F.atan2(b, a) * (365.25 / (2 * pi)), F.lit(365.25))
    return fit.select(
        *by, "n_days", (s["m_v"] - a * s["m_c"] - b * s["m_s"]).alias("level"), F.hypot(a, b).alias("amplitude"),
        F.when(s["varies"], peak).alias("peak_day"),
        F.when(s["varies"], (a * s["vc"] + b * s["vs"]) / s["vv"]).alias("r2"))


def coverage_totals(coverage: DataFrame) -> DataFrame:
    """Sum up coverage per station, element and year over every combination of
    country, station, element and year; NULL stands for all. A station is only
    given with its country, the first two characters of its id."""
    parts = coverage.withColumn("country", F.substring("station", 1, 2))
    places = ([], ["country"], ["country", "station"])
    sets = [[*place, *kind] for place in places for kind in ([], ["element"], ["year"], ["element", "year"])]
    keys = ["country", "station", "element", "year"]
    # Stations are counted apart from the grouping column, which is NULL in totals.
    return parts.withColumn("member", F.col("station")).groupingSets(
        [[F.col(c) for c in s] for s in sets], *keys).agg(
        F.count_distinct("member").alias("n_stations"), F.sum("days_reported").alias("days_reported"),
        F.sum(F.col("days_in_year").cast("long")).alias("days_possible")).withColumn(
        "coverage", F.col("days_reported") / F.col("days_possible"))


def spells(days: DataFrame, by: Sequence[str], kinds: Mapping[str, Column], least: int = 5) -> DataFrame:
    """The longest runs of consecutive days that are of one kind.

    ``days`` has one row per group ``by`` and ``date``. ``kinds`` maps names to
    conditions; a day may be of several kinds, and one without the value it needs is
    of none. Runs of fewer than ``least`` days are left out.
    """
    kind = F.explode(F.array(*[F.when(condition, F.lit(name)) for name, condition in kinds.items()]))
    found = days.select(*by, "date", kind.alias("kind")).where(F.col("kind").isNotNull())
    place = F.row_number().over(Window.partitionBy(*by, "kind").orderBy("date"))
    runs = found.withColumn("run", F.date_sub("date", place)).groupBy(*by, "kind", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("n_days"))
    return runs.where(F.col("n_days") >= least).drop("run")
