"""Queries that relate readings to the city list: the clean dimension, its
problems, stations and cities that fall out of the extract, and per-city
climate views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.functions.text import known_station
from meteoscope.operators import dimension, summary
from meteoscope.operators.dimension import broadcast_if_small
from meteoscope.operators.filters import filter_date_text_range, filter_elements, filter_quality_passed
from meteoscope.operators.reshape import unpivot_columns
from meteoscope.schemas import CITY_LIST_SCHEMA
from meteoscope.session import output_dir
from meteoscope.sources.readers import read_city_list_csv, read_table

EXTRACT_ELEMENTS = ("TMAX", "TMIN", "PRCP")


def _extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the daily extract keeps: quality passed, the three elements,
    date text in [20160101, 20180101)."""
    return (read_table(spark, data_dir, "observations")
            .select("station", "date", "observation", "qflag")
            .transform(filter_quality_passed)
            .transform(lambda d: filter_elements(d, EXTRACT_ELEMENTS))
            .transform(filter_date_text_range))


def load_city_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean city dimension from the ``city_stations`` table, read with
    its fixed five-column schema and written as one small parquet file to a
    fresh output folder of this job, for broadcast use; returned as written."""
    raw = read_table(spark, data_dir, "city_stations").select(
        *[F.col(f.name).cast(f.dataType) for f in CITY_LIST_SCHEMA.fields])
    out = output_dir(spark, "load_city_stations", data_dir)
    dimension.clean_city_list(raw).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_load_city_list(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Batch job: read the headerless city CSV with its fixed schema, clean
    it and write it as one small parquet file for broadcast use."""
    clean = dimension.clean_city_list(read_city_list_csv(spark, csv_path))
    clean.coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def city_station_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the city-list problems that change downstream results; all
    six issues are always listed."""
    cities = read_table(spark, data_dir, "city_stations").select(
        "city", "country", "num_visitors", "station", "station_2")
    obs_stations = (read_table(spark, data_dir, "observations").select("station")
                    .where(F.col("station").isNotNull()).distinct())
    listed = known_station("station")
    repeats = (cities.groupBy(*cities.columns).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n")))
    pairs = (cities.where(listed).groupBy("station")
             .agg(F.size(F.collect_set(F.struct("city", "country"))).alias("n_pairs")))
    shared = (cities.where(listed).join(pairs.where(F.col("n_pairs") > 1), "station", "left_semi")
              .agg(F.count(F.lit(1)).alias("n")))
    no_readings = (cities.where(listed).join(obs_stations, "station", "left_anti")
                   .agg(F.count(F.lit(1)).alias("n")))
    simple = cities.agg(
        F.count(F.when(F.col("station").isNull() | (F.col("station") == ""), 1)).alias("station_null"),
        F.count(F.when(F.col("station") == "NULL", 1)).alias("station_null_text"),
        F.count(F.when(F.col("num_visitors").isNull(), 1)).alias("visitors_null"))
    parts = [
        simple.select(F.lit("station_null").alias("issue"), F.col("station_null").alias("n_rows")),
        simple.select(F.lit("station_null_text").alias("issue"), F.col("station_null_text").alias("n_rows")),
        repeats.select(F.lit("repeated_line").alias("issue"), F.col("n").cast("long").alias("n_rows")),
        shared.select(F.lit("shared_station").alias("issue"), F.col("n").alias("n_rows")),
        simple.select(F.lit("visitors_null").alias("issue"), F.col("visitors_null").alias("n_rows")),
        no_readings.select(F.lit("no_readings").alias("issue"), F.col("n").alias("n_rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines from stations no city line lists, per station."""
    lines = _extract_lines(spark, data_dir).where(F.col("station").isNotNull())
    listed = (read_table(spark, data_dir, "city_stations").select("station")
              .where(F.col("station").isNotNull()).distinct())
    dim, _ = broadcast_if_small(listed)
    return (lines.join(dim, "station", "left_anti")
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("date").alias("n_days")))


def cities_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed cities whose station contributes no line to the extract."""
    reporting = _extract_lines(spark, data_dir).select("station").where(
        F.col("station").isNotNull()).distinct()
    cities = (read_table(spark, data_dir, "city_stations")
              .where(known_station("station")).select("city", "country", "station").distinct())
    return cities.join(reporting, "station", "left_anti").select("city", "country", "station")


def annual_precip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly precipitation per listed city: reporting days, total, wet days
    and the largest day. Aggregated per station and year before the join."""
    obs = (read_table(spark, data_dir, "observations")
           .select("station", "date", "observation", "value", "qflag")
           .where(F.col("qflag").isNull() & (F.col("observation") == "PRCP")
                  & F.col("station").isNotNull())
           .withColumn("day", parse_compact_date("date"))
           .where(F.col("day").isNotNull()))
    daily = obs.groupBy("station", "day").agg(F.min("value").alias("prcp"))
    yearly = (daily.where(F.col("prcp").isNotNull())
              .groupBy("station", F.year("day").alias("year"))
              .agg(F.count(F.lit(1)).alias("days_reported"),
                   F.sum(F.col("prcp").cast("long")).alias("total_prcp"),
                   F.count(F.when(F.col("prcp") > 0, 1)).alias("wet_days"),
                   F.max("prcp").alias("max_prcp")))
    cities = dimension.listed_cities(read_table(spark, data_dir, "city_stations")).distinct()
    dim, _ = broadcast_if_small(cities)
    return yearly.join(dim, "station").select(
        "station", "city", "country", "num_visitors", "year",
        "days_reported", "total_prcp", "wet_days", "max_prcp")


def hottest_days_per_city(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Each city's hottest days per year by daily maximum, ties by date.
    The rank filter lets Spark keep only a per-task top-k before the
    shuffle (window group limit)."""
    daily = (read_table(spark, data_dir, "daily_readings")
             .select("city", "country", "date", "tmax")
             .where(F.col("date").isNotNull() & F.col("tmax").isNotNull()))
    days = (daily.groupBy("city", "country", F.year("date").alias("year"), "date")
            .agg(F.max(F.col("tmax").cast("double")).alias("tmax")))
    w = Window.partitionBy("city", "country", "year").orderBy(F.col("tmax").desc(), F.col("date").asc())
    return (days.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("city", "country", "year", F.col("rank").cast("int").alias("rank"), "date", "tmax"))


def city_climate_ranks(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top cities by each yearly mean of the summary, ties sharing a rank."""
    s = summary.city_climate_summary(read_table(spark, data_dir, "daily_readings"))
    cols = {f"avg_{m}_{y}": (m.upper(), y) for y in (2016, 2017) for m in ("tmax", "tmin", "prcp")}
    long = unpivot_columns(s, ["station", "city", "country", "num_visitors"], cols,
                           ["element", "year"], "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("element", "year").orderBy(F.col("value").desc())
    return (long.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= top)
            .select("element", F.col("year").cast("int").alias("year"),
                    F.col("rank").cast("int").alias("rank"),
                    "station", "city", "country", "num_visitors", "value"))
