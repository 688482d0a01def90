"""Queries on long records: breaks, seasonal curves, coverage and spells, to judge
stations before their means are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import calendar, records
from meteoscope.operators.profiling import implausible
from meteoscope.operators.reshape import station_day_pivot, unpivot_columns
from meteoscope.plans.readings import station_year_coverage
from meteoscope.sources.readers import read_table

HOT, WET = 300, 10  # tenths of °C and of mm


def _plausible_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_day_pivot(read_table(spark, data_dir, "observations").where(implausible().isNull()))


def station_breaks(spark: SparkSession, data_dir: str, least: int = 30) -> DataFrame:
    """The likeliest break in each station's maximum temperature, such as a move,
    with at least ``least`` days on either side."""
    return records.likeliest_breaks(calendar.temperature_anomalies(_plausible_days(spark, data_dir)), least)


def station_seasonal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, swing and warmest day of each station's yearly temperature curve."""
    values = unpivot_columns(_plausible_days(spark, data_dir), ["station", "date"],
                             {"tmax": ("TMAX",), "tmin": ("TMIN",)}, ["element"], "value")
    return records.seasonal_curves(values, ["station", "element"])


def coverage_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days reported and possible for countries, stations, elements and years, with
    totals at every level."""
    return records.coverage_totals(station_year_coverage(spark, data_dir))


def city_weather_spells(spark: SparkSession, data_dir: str, hot: float = HOT, wet: float = WET,
                        least: int = 5) -> DataFrame:
    """Each city's runs of at least ``least`` hot, dry or wet days. A city's day has
    the largest values of its lines; days without a value end a spell."""
    by = ["city", "country"]
    days = read_table(spark, data_dir, "daily_readings").where(F.col("date").isNotNull()).groupBy(*by, "date").agg(
        F.max("tmax").alias("tmax"), F.max("prcp").alias("prcp"))
    return records.spells(days, by, {"hot": F.col("tmax") >= hot, "dry": F.col("prcp") < wet,
                                     "wet": F.col("prcp") >= wet}, least)
