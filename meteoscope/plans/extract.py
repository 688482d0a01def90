"""The daily extract: raw long-form readings and the city list to wide daily
rows, one per station, day and matching city line.

Plan: filters at the scan (quality flag, element codes, date-text range), a
broadcast semi-join that drops unlisted stations before the shuffle, one
aggregation per (station, date text) with map-side partial aggregation, and
a broadcast join that fans each station-day out to its city lines. The join
comes after the aggregation, so a station re-delivered many times is already
one row per day when it meets the city list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.operators.dimension import city_dimension, join_cities, keep_listed_stations
from meteoscope.operators.filters import (
    filter_date_text_range,
    filter_elements,
    filter_quality_passed,
)
from meteoscope.operators.reshape import pivot_elements
from meteoscope.schemas import CITY_LIST_SCHEMA, ELEMENTS, EXTRACT_SCHEMA, RAW_OBSERVATION_SCHEMA
from meteoscope.session import output_dir
from meteoscope.sources.readers import read_city_list_csv, read_observations_csv, read_table
from meteoscope.sources.writers import write_json_gzip, write_partitioned_by_year

DAILY_COLUMNS = ["station", "prcp", "tmax", "tmin", "date", "city", "country", "num_visitors"]


def build_daily(observations: DataFrame, cities: DataFrame, start: str | None = "20160101",
                end: str | None = "20180101", elements: Mapping[str, str] = ELEMENTS) -> DataFrame:
    """Wide daily rows from raw readings and the city list.

    ``start``/``end`` bound the raw date text in text order, half-open. With
    both ``None`` every line whose date text is a valid ``yyyyMMdd`` day is
    kept instead, any year. Per station and date text each element takes its
    smallest non-NULL value; ``date`` is the parsed text, NULL when invalid.
    """
    obs = (observations.select("station", "date", "observation", "value", "qflag")
           .transform(filter_quality_passed)
           .transform(lambda d: filter_elements(d, list(elements))))
    if start is None and end is None:
        obs = obs.where(parse_compact_date("date").isNotNull())
    else:
        obs = obs.transform(lambda d: filter_date_text_range(d, start, end))
    dim = city_dimension(cities)
    obs = keep_listed_stations(obs, cities, dim=dim)
    wide = pivot_elements(obs, keys=("station", "date"), elements=elements)
    wide = wide.withColumn("date", parse_compact_date("date"))
    return join_cities(wide, cities, dim=dim).select(
        "station", *sorted(elements.values()), "date", "city", "country", "num_visitors")


def run_extract(spark: SparkSession, observations_path: str, city_list_path: str, out_dir: str,
                start: str = "20160101", end: str = "20180101",
                elements: Mapping[str, str] = ELEMENTS) -> None:
    """Batch job: read headerless raw CSV readings and the city CSV with
    their fixed schemas, and overwrite ``out_dir`` with gzip JSON Lines."""
    obs = read_observations_csv(spark, observations_path)
    cities = read_city_list_csv(spark, city_list_path)
    write_json_gzip(build_daily(obs, cities, start, end, elements), out_dir)


def extract_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows for 2016-2017 from the ``observations`` and ``city_stations``
    tables of ``data_dir``: the raw lines are read with the fixed raw schema,
    the daily rows written as gzip JSON Lines to a fresh output folder of this
    job and returned as written."""
    raw = read_table(spark, data_dir, "observations").select(
        *[F.col(f.name).try_cast(f.dataType) for f in RAW_OBSERVATION_SCHEMA.fields])
    cities = read_table(spark, data_dir, "city_stations").select(
        *[F.col(f.name).try_cast(f.dataType) for f in CITY_LIST_SCHEMA.fields])
    out = output_dir(spark, "extract_daily", data_dir)
    write_json_gzip(build_daily(raw, cities), out)
    return spark.read.schema(EXTRACT_SCHEMA).json(out)


def daily_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows over the whole record (every valid day), with ``year``."""
    daily = build_daily(read_table(spark, data_dir, "observations"),
                        read_table(spark, data_dir, "city_stations"), start=None, end=None)
    return daily.withColumn("year", F.year("date"))


def extract_daily_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-record extract written as parquet partitioned by year to a
    fresh output folder of this job (writing into an existing folder
    replaces only the years written) and returned as written."""
    out = output_dir(spark, "extract_daily_all_years", data_dir)
    write_daily_by_year(daily_all_years(spark, data_dir), out)
    return spark.read.parquet(out).select(*DAILY_COLUMNS, F.col("year").cast("int"))


def write_daily_by_year(daily_with_year: DataFrame, out_dir: str) -> None:
    """Write the all-years extract partitioned by year as parquet; rewriting
    some years replaces only those partitions."""
    write_partitioned_by_year(daily_with_year, out_dir, "year")
