"""Yearly summaries of the daily rows: station means, gap filling, yearly
means per station and per city, and the six-mean city summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.functions.text import strip_outer_space
from meteoscope.operators import imputation, summary
from meteoscope.operators.reshape import pivot_elements, unpivot_columns
from meteoscope.plans.extract import build_daily
from meteoscope.schemas import DAILY_SCHEMA
from meteoscope.session import new_run_dir, output_dir
from meteoscope.sources.readers import read_daily_json, read_summary_json, read_table
from meteoscope.sources.writers import write_json_gzip

MEASURES = ("tmax", "tmin", "prcp")


def run_city_summary(spark: SparkSession, daily_dir: str, out_dir: str,
                     years: Sequence[int] = (2016, 2017), measures: Sequence[str] = MEASURES,
                     station_key: str = "station") -> DataFrame:
    """Batch job: read daily JSON Lines with the fixed schema (measures as
    floats), write the city summary as gzip JSON Lines over ``out_dir``,
    and return the written summary read back."""
    daily = read_daily_json(spark, daily_dir)
    keys = [station_key, "city", "country", "num_visitors"]
    write_json_gzip(summary.city_climate_summary(daily, years, measures, keys), out_dir)
    return read_summary_json(spark, out_dir)


def city_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six gap-filled yearly means per city line for 2016 and 2017: the daily
    rows are read with the fixed daily schema (measures as floats), the
    summary is written as gzip JSON Lines to a fresh output folder of this
    job and returned as written."""
    daily = read_table(spark, data_dir, "daily_readings").select(
        *[F.col(f.name).cast(f.dataType) for f in DAILY_SCHEMA.fields])
    result = summary.city_climate_summary(daily)
    out = output_dir(spark, "city_climate_summary", data_dir)
    write_json_gzip(result, out)
    return read_summary_json(spark, out)


def raw_to_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract then summarise, linked by files like the batch jobs: the daily
    rows are written as gzip JSON Lines under the work folder, read back with
    their fixed schema, summarised, and the summary is written and read back."""
    run = new_run_dir(spark, "raw-to-summary")
    daily = build_daily(read_table(spark, data_dir, "observations"),
                        read_table(spark, data_dir, "city_stations"))
    write_json_gzip(daily, f"{run}/daily")
    out = summary.city_climate_summary(read_daily_json(spark, f"{run}/daily"))
    write_json_gzip(out, f"{run}/summary")
    cols = out.columns
    return read_summary_json(spark, f"{run}/summary").select(*cols)


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, row count and mean of each measure over every row."""
    return imputation.station_means(read_table(spark, data_dir, "daily_readings"))


def gap_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with station means and gap-filled measures."""
    daily = read_table(spark, data_dir, "daily_readings")
    return imputation.gap_fill(daily.select(
        "station", "prcp", "tmax", "tmin", "date", "city", "country", "num_visitors", "station_2"))


def yearly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, the mean of each gap-filled measure."""
    return summary.yearly_station_means(read_table(spark, data_dir, "daily_readings"))


def city_year_climate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary in long form: every distinct city line, every year
    in which its station has rows, every element, with the station's yearly
    mean of filled values (NULL keys kept as values)."""
    daily = read_table(spark, data_dir, "daily_readings")
    means = summary.yearly_station_means(daily).drop("n_rows")
    lines = daily.select("station", "city", "country", "num_visitors").distinct()
    per_year = lines.join(means, "station").select(
        "station", "city", "country", "num_visitors", "year", "mean_tmax", "mean_tmin", "mean_prcp")
    return unpivot_columns(
        per_year, ["station", "city", "country", "num_visitors", "year"],
        {"mean_tmax": ("TMAX",), "mean_tmin": ("TMIN",), "mean_prcp": ("PRCP",)},
        ["element"], "mean")


def station_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six gap-filled yearly means for every station in the raw readings,
    listed for a city or not: the extract without the city join."""
    obs = read_table(spark, data_dir, "observations")
    kept = (obs.select("station", "date", "observation", "value", "qflag")
            .where(F.col("qflag").isNull()
                   & F.col("observation").isin("TMAX", "TMIN", "PRCP")
                   & (F.col("date") >= "20160101") & (F.col("date") < "20180101")))
    wide = (pivot_elements(kept, keys=("station", "date"))
            .withColumn("date", parse_compact_date("date"))
            .where(F.col("date").isNotNull() & F.col("station").isNotNull()))
    per_year = summary.yearly_station_means(wide)
    years = (2016, 2017)
    aggs, present = [], []
    for y in years:
        present.append(F.max(F.when(F.col("year") == y, F.lit(1))).alias(f"_has_{y}"))
        for m in MEASURES:
            aggs.append(F.max(F.when(F.col("year") == y, F.col(f"mean_{m}"))).alias(f"avg_{m}_{y}"))
    wide_years = per_year.where(F.col("year").isin(*years)).groupBy("station").agg(*present, *aggs)
    for y in years:
        wide_years = wide_years.where(F.col(f"_has_{y}").isNotNull())
    return wide_years.select("station", *[f"avg_{m}_{y}" for y in years for m in MEASURES])


def country_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary rolled up to countries (outer white space removed)."""
    s = summary.city_climate_summary(read_table(spark, data_dir, "daily_readings"))
    avg_cols = [c for c in s.columns if c.startswith("avg_")]
    return (s.withColumn("country", strip_outer_space("country"))
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_cities"),
                 F.sum(F.col("num_visitors").cast("long")).alias("total_visitors"),
                 *[F.avg(c).alias(c) for c in avg_cols]))


def daily_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row written as gzip JSON Lines under the work folder and
    read back with the fixed daily schema: NULL fields are omitted on write
    and come back NULL; dates, floats and non-ASCII text survive."""
    daily = read_table(spark, data_dir, "daily_readings").select(*DAILY_SCHEMA.fieldNames())
    path = output_dir(spark, "daily_json_roundtrip", data_dir)
    write_json_gzip(daily, path)
    return read_daily_json(spark, path)


def summary_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city line of the daily rows, whether and why it reaches the
    summary and the complete rows the statistics use."""
    return summary.summary_attrition(read_table(spark, data_dir, "daily_readings"))
