"""Single pipeline steps applied on their own to the tables of a folder.

Each function runs one reader, writer, filter, join, aggregate or test of
the pipelines over the whole tables, so every building block can be run,
timed and checked in isolation. Steps that are whole queries elsewhere
(the extract, the summary, the tests, the model) live in their modules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date, year_bounds
from meteoscope.operators import filters, imputation, stats, summary
from meteoscope.plans.hypothesis import hypothesis_report, report_text
from meteoscope.schemas import CITY_LIST_SCHEMA, RAW_OBSERVATION_SCHEMA
from meteoscope.session import new_run_dir
from meteoscope.sources.readers import (
    read_city_list_csv,
    read_observations_csv,
    read_summary_json,
    read_table,
)
from meteoscope.sources.writers import write_csv, write_json_gzip, write_text_lines


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_readings")


def scan_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings written as headerless CSV and scanned back with the
    fixed eight-column schema (the form the extract job reads)."""
    path = new_run_dir(spark, "raw-csv")
    write_csv(_obs(spark, data_dir).select(*RAW_OBSERVATION_SCHEMA.fieldNames()), path)
    return read_observations_csv(spark, path)


def scan_stations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city list written as headerless UTF-8 CSV and scanned back with
    its fixed five-column schema; empty fields come back NULL."""
    path = new_run_dir(spark, "cities-csv")
    write_csv(read_table(spark, data_dir, "city_stations").select(*CITY_LIST_SCHEMA.fieldNames()), path)
    return read_city_list_csv(spark, path)


def scan_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary written as gzip JSON Lines and read back with an
    summary's schema, as the report job reads a summary folder."""
    path = new_run_dir(spark, "summary-json")
    write_json_gzip(summary.city_climate_summary(_daily(spark, data_dir)), path)
    return read_summary_json(spark, path)


def sink_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered text report written in block order and read back as
    text lines."""
    path = new_run_dir(spark, "report")
    write_text_lines(report_text(hypothesis_report(spark, data_dir)), path, "text", ["block"])
    return spark.read.text(path)


def cache_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-passed readings of the three elements kept in memory (and on
    disk when memory is short) for reuse by several jobs. The caller releases
    them with ``unpersist()``."""
    kept = (_obs(spark, data_dir).select("station", "date", "observation", "value", "qflag")
            .transform(filters.filter_quality_passed).transform(filters.filter_elements)
            .drop("qflag"))
    return kept.persist(StorageLevel.MEMORY_AND_DISK)


def filter_known_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """City lines whose station is neither NULL nor the text 'NULL'."""
    return read_table(spark, data_dir, "city_stations").transform(filters.filter_known_station)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose date text lies in [20160101, 20180101)."""
    return _obs(spark, data_dir).transform(filters.filter_date_text_range)


def filter_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without a quality flag."""
    return _obs(spark, data_dir).transform(filters.filter_quality_passed)


def filter_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of TMAX, TMIN and PRCP, matched exactly."""
    return _obs(spark, data_dir).transform(filters.filter_elements)


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of 2016, as a date range that reaches the scan."""
    lo, hi = year_bounds(2016)
    return _daily(spark, data_dir).transform(lambda d: filters.filter_date_range(d, lo, hi))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with no NULL in any column."""
    return summary.city_climate_summary(_daily(spark, data_dir)).transform(filters.drop_incomplete_rows)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's label and feature columns of the gap-filled daily rows."""
    filled = imputation.gap_fill(_daily(spark, data_dir).select("station", "prcp", "tmax", "tmin", "date",
                                                                 "city", "country", "num_visitors"))
    return filled.select("num_visitors", "tmax_filled", "tmin_filled", "prcp_filled")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without the flag, observation-time and arrival columns."""
    return _obs(spark, data_dir).drop("mflag", "qflag", "sflag", "obstime", "received_at")


def derive_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with the date text replaced by the parsed date."""
    return (_obs(spark, data_dir).withColumn("parsed", parse_compact_date("date"))
            .drop("date").withColumnsRenamed({"parsed": "date"}))


def join_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily row of 2016-2017 with its station's yearly means of the
    gap-filled measures attached (one row per station and year joined back;
    adaptive execution broadcasts it)."""
    daily = _daily(spark, data_dir)
    means = summary.yearly_station_means(daily).where(F.col("year").isin(2016, 2017))
    rows = daily.where(F.year("date").isin(2016, 2017)).withColumn("year", F.year("date"))
    return rows.join(means.drop("n_rows"), ["station", "year"], "inner")


def pick_one_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per quality-passed station, date text and element: the
    smallest non-NULL value of its repeated lines."""
    lines = _obs(spark, data_dir).where(F.col("qflag").isNull())
    return lines.groupBy("station", "date", "observation").agg(F.min("value").alias("value"))


def distinct_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct city lines of the daily rows."""
    return _daily(spark, data_dir).select("station", "city", "country", "num_visitors").distinct()


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text with its parsed day (NULL when invalid)."""
    return _obs(spark, data_dir).select("date").distinct().select(
        F.col("date").alias("date_text"), parse_compact_date("date").alias("date"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with their calendar year."""
    return _daily(spark, data_dir).withColumn("year", F.year("date"))


def null_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum temperature with gaps replaced by the station mean."""
    return imputation.gap_fill(_daily(spark, data_dir).select("station", "date", "tmax"), ["tmax"])


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of visitors on each series' scaled yearly mean."""
    pts = stats.series_points(summary.city_climate_summary(_daily(spark, data_dir)))
    return stats.linear_regression(pts)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """K² normality test of each series (ln x for precipitation)."""
    pts = stats.series_points(summary.city_climate_summary(_daily(spark, data_dir)))
    v = F.when(F.col("element") == "PRCP", F.col("log_x")).otherwise(F.col("x"))
    sample = pts.withColumn("v", v).withColumn("ok", v.isNotNull())
    return stats.normality_test(sample, col="v", require_all="ok")


def two_sample_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-sample t-test of each series' x against visitors."""
    pts = stats.series_points(summary.city_climate_summary(_daily(spark, data_dir)))
    return stats.two_sample_ttest(pts)
