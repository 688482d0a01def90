"""Hypothesis tests relating city visitor counts to yearly mean weather.

The summary becomes six series (three elements by two years) of one point
per city line; each test is a grouped aggregate over all series at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.operators import lowess as lowess_ops
from meteoscope.operators import stats, summary
from meteoscope.operators.dimension import broadcast_if_small, listed_cities
from meteoscope.operators.resampling import STATISTICS, regression_intervals
from meteoscope.operators.reshape import station_day_pivot, unpivot_columns
from meteoscope.session import output_dir, staged, work_dir
from meteoscope.sources.readers import read_summary_json, read_table
from meteoscope.sources.writers import write_json_gzip, write_text_lines

SERIES = ["element", "year"]
POINT_KEYS = ["element", "year", "station", "city", "country"]


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.city_climate_summary(read_table(spark, data_dir, "daily_readings"))


def city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six statistical series, one point per complete summary row."""
    return stats.series_points(_summary(spark, data_dir))


def report_from_points(points: DataFrame) -> DataFrame:
    """Per series: regression, normality (of ln x for precipitation) and the
    pooled two-sample t-test of x against y, in one row."""
    sample = points.withColumn(
        "_norm_x", F.when(F.col("element") == "PRCP", F.col("log_x")).otherwise(F.col("x")))
    sample = sample.withColumn("_ok", F.col("_norm_x").isNotNull())
    return (stats.series_tests(sample, shape_of="_norm_x", require_all="_ok")
            .select(*SERIES, "n", "slope", "intercept", "r_value", "p_value", "std_err",
                    "normal_p", "t_stat", "t_p"))


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics per series: the summary of the daily rows is written
    as gzip JSON Lines, read back as the report job reads it, tested, and
    the numbered text report is written beside it, in a fresh output folder
    of this job; returns the results."""
    out = output_dir(spark, "hypothesis_report", data_dir)
    write_json_gzip(_summary(spark, data_dir), f"{out}/summary")
    return run_hypothesis_report(spark, f"{out}/summary", f"{out}/report")


def run_hypothesis_report(spark: SparkSession, summary_path: str, report_dir: str) -> DataFrame:
    """Batch job: read the summary as JSON Lines (a file or a folder), test
    every series and write the numbered text report; returns the results.
    The results are checkpointed so the report and the returned table come
    from one computation."""
    results = report_from_points(stats.series_points(read_summary_json(spark, summary_path)))
    work_dir(spark)
    results = results.checkpoint(eager=True)
    write_text_lines(report_text(results), report_dir, "text", ["block"])
    return results


REPORT_LINES = {
    "slope": "visitors gained per unit", "intercept": "visitors at zero", "r_value": "correlation",
    "p_value": "chance of such a slope by luck", "std_err": "standard error of the slope",
    "normal_p": "chance of such a shape if normal", "t_stat": "t of weather against visitors",
    "t_p": "chance of such a t by luck"}


def report_text(results: DataFrame) -> DataFrame:
    """One numbered text block per series: a heading with its element, year
    and number of cities, then one aligned line per statistic. Blocks are in
    element order TMAX, TMIN, PRCP and then year."""
    order = F.coalesce(F.array_position(F.array(*map(F.lit, ("TMAX", "TMIN", "PRCP"))), F.col("element")),
                       F.lit(0))
    block = F.dense_rank().over(Window.orderBy(F.when(order > 0, order).otherwise(4), "year"))
    width = max(map(len, REPORT_LINES.values()))
    lines = [F.concat(F.lit(f"  {label:<{width}}  "), F.coalesce(F.col(c).cast("string"), F.lit("-")))
             for c, label in REPORT_LINES.items()]
    heading = F.format_string("%d. %s %d, %d cities", "block", "element", "year", "n")
    return (results.withColumn("block", block.cast("int"))
            .select("block", "element", "year", F.concat_ws("\n", heading, *lines, F.lit("")).alias("text")))


def hypothesis_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered text report as rows: block number, series and its text."""
    return report_text(hypothesis_report(spark, data_dir))


def regression_fitted_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' least-squares line evaluated at every city's x."""
    pts = stats.series_points(_summary(spark, data_dir))
    return stats.fitted_line(pts).select(*POINT_KEYS, "x", "y", "fitted")


def lowess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact robust LOWESS of visitors against each series' x."""
    pts = stats.series_points(_summary(spark, data_dir)).select(*POINT_KEYS, "x", "y")
    return lowess_ops.lowess(pts, SERIES).select(*POINT_KEYS, "x", "y", "fitted")


def approx_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOWESS within 1% of each series' range of visitors, for long series."""
    pts = stats.series_points(_summary(spark, data_dir)).select(*POINT_KEYS, "x", "y")
    return (lowess_ops.lowess_approx(pts, SERIES)
            .select(*POINT_KEYS, "x", "y", F.col("fitted").alias("fitted_est")))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, regression line and smoothed curve per series, as one table."""
    pts = staged(stats.series_points(_summary(spark, data_dir)), "chart")
    keys = [*POINT_KEYS, "num_visitors", "x"]
    points = pts.select(*keys, F.lit("points").alias("layer"), F.col("y"))
    line = stats.fitted_line(pts).select(*keys, F.lit("line").alias("layer"), F.col("fitted").alias("y"))
    smooth = (lowess_ops.lowess(pts.select(*keys, "y"), SERIES)
              .select(*keys, F.lit("smooth").alias("layer"), F.col("fitted").alias("y")))
    return (points.unionByName(line).unionByName(smooth)
            .select("element", "year", "layer", "station", "city", "country", "num_visitors", "x", "y"))


def _station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of non-NULL values per station, year and element of the
    station-day table (no filling), in long form."""
    days = station_day_pivot(read_table(spark, data_dir, "observations"))
    means = days.groupBy("station", F.year("date").alias("year")).agg(
        *[F.avg(c).alias(c) for c in ("tmax", "tmin", "prcp")])
    return unpivot_columns(means, ["station", "year"],
                           {"tmax": ("TMAX",), "tmin": ("TMIN",), "prcp": ("PRCP",)},
                           ["element"], "mean").where(F.col("mean").isNotNull())


def visitor_regression_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element and year of the raw readings, regress listed cities'
    visitor counts on their station's yearly mean (raw units)."""
    means = _station_year_means(spark, data_dir)
    cities = (listed_cities(read_table(spark, data_dir, "city_stations"))
              .where(F.col("num_visitors").isNotNull()).distinct())
    dim, _ = broadcast_if_small(cities)
    pts = means.join(dim, "station").select(
        "element", F.col("year").cast("int").alias("year"), F.col("mean").alias("x"),
        F.col("num_visitors").cast("double").alias("y"))
    return stats.linear_regression(pts)


def climate_normality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality of stations' yearly means per element and year; log of the
    mean for precipitation, NULL when any mean is not positive."""
    means = _station_year_means(spark, data_dir)
    sample = means.select(
        "element", F.col("year").cast("int").alias("year"),
        F.when(F.col("element") == "PRCP", F.when(F.col("mean") > 0, F.log("mean")))
        .otherwise(F.col("mean")).alias("v"),
        ((F.col("element") != "PRCP") | (F.col("mean") > 0)).alias("ok"))
    return stats.normality_test(sample, col="v", require_all="ok").select(
        *SERIES, "n", "g1", "b2", "normal_p")


def write_summary_json(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the city summary as gzip JSON Lines, the input of the report job."""
    write_json_gzip(_summary(spark, data_dir), out_dir)


def visitor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rank correlation of visitors with each series' yearly mean,
    robust to the few very large cities that dominate Pearson's r."""
    return stats.rank_correlation(stats.series_points(_summary(spark, data_dir)))


def report_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of slope, intercept and correlation per series, over resamples
    of the cities. A series without cities has NULL statistics."""
    points = stats.series_points(_summary(spark, data_dir))
    found = regression_intervals(points, SERIES, ["station", "city", "country"])
    every = spark.createDataFrame([(e, y, s) for e in stats.DEFAULT_DIVISORS for y in (2016, 2017) for s in STATISTICS],
                                  "element string, year int, statistic string")
    return every.join(found, [*SERIES, "statistic"], "left").fillna(0, "n")
