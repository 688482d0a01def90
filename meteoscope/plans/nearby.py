"""Repairs from nearby stations: gaps in daily readings filled from the nearest
station that reports, better stations for cities whose own is silent, and stations
whose climate is alike."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.operators.distance import EARTH_KM, neighbours, valid_positions
from meteoscope.operators.reshape import unpivot_columns
from meteoscope.operators.similar import most_similar
from meteoscope.plans.cities import cities_without_readings
from meteoscope.plans.readings import missing_station_days, station_day_pivot
from meteoscope.plans.summary import station_climate_summary
from meteoscope.session import output_dir, staged
from meteoscope.sources.readers import read_table


def neighbour_filled_readings(spark: SparkSession, data_dir: str, max_km: float = 250.0) -> DataFrame:
    """Each gap of the station-day table with the value, id and distance of the
    nearest other station that has a value for that day and element.

    Stations at one position form a site, and the search is one of sites: of a
    site's values only that of the smallest station id can win. The search radius
    starts small and grows fourfold for the gaps still open. So most gaps meet few
    rows, however dense the stations are. Every step is a table in a fresh folder
    of this job."""
    out = output_dir(spark, "neighbour_filled_readings", data_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    key = ["site", "date", "element"]
    position = Window.partitionBy("lat", "lon")
    places = stored(valid_positions(read_table(spark, data_dir, "stations")).select(
        "*", F.min("station").over(position).alias("site"), F.count("station").over(position).alias("n")), "places")
    long = stored(unpivot_columns(
        station_day_pivot(spark, data_dir), ["station", "date"],
        {"tmax": ("TMAX",), "tmin": ("TMIN",), "prcp": ("PRCP",)}, ["element"], "value").join(
            places.select("station", "site"), "station", "left"), "readings")
    values = stored(long.where("value IS NOT NULL AND site IS NOT NULL").groupBy(*key).agg(
        F.min(F.struct(F.col("station").alias("donor"), F.col("value").cast("int").alias("filled_value"))).alias("first"))
        .select(*key, "first.*"), "values")
    gaps = long.where(F.col("value").isNull()).select("station", *key)
    sites = places.where(F.col("station") == F.col("site")).select("station", "lat", "lon", "n")
    reporting = stored(sites.join(values.select(F.col("site").alias("station")).distinct(), "station", "left_semi"), "reporting")

    open_gaps = stored(gaps.where(F.col("site").isNotNull()).select(*key).distinct(), "open")
    filled = values.limit(0).select(*key, F.lit(0.0).alias("distance_km"), "donor", "filled_value")
    tried, radius = -1.0, max_km / 64
    while tried < max_km:
        searching = sites.join(open_gaps.select(F.col("site").alias("station")).distinct(), "station", "left_semi")
        near = neighbours(searching, reporting, radius).where(F.col("distance_km") > tried)
        if tried < 0:  # a site's other stations are its nearest
            near = near.unionByName(reporting.where("n > 1").select(
                "station", F.col("station").alias("other"), F.lit(0.0).alias("distance_km")))
        near = stored(near.withColumnRenamed("station", "site"), f"near-{radius}")
        if not near.isEmpty():
            found = stored(open_gaps.join(near, "site").join(
                values.withColumnRenamed("site", "other"), ["other", "date", "element"])
                .groupBy(*key).agg(F.min(F.struct("distance_km", "donor", "filled_value")).alias("best"))
                .select(*key, "best.*"), f"found-{radius}")
            filled = filled.unionByName(found)
            if radius < max_km:
                open_gaps = stored(open_gaps.join(found, key, "left_anti"), f"open-{radius}")
        tried, radius = radius, min(radius * 4, max_km)
    return gaps.join(filled, key, "left").select(
        "station", "date", "element", "filled_value", "donor", "distance_km")


def station_reassignment_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city whose station has no usable readings, the nearest station
    of the same country code with a complete climate summary; of equally near
    ones the one that reports on more days. The search radius grows until every
    station has met a candidate or the whole earth has been searched."""
    out = output_dir(spark, "station_reassignment_suggestions", data_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    country = F.substring("station", 1, 2)
    places = valid_positions(read_table(spark, data_dir, "stations")).withColumn("country_code", country)
    complete = station_climate_summary(spark, data_dir).dropna().select("station")
    candidates = stored(places.join(complete, "station", "left_semi"), "candidates")
    days = missing_station_days(spark, data_dir).select(F.col("station").alias("other"), "reported_days")
    cities = stored(cities_without_readings(spark, data_dir), "cities")
    silent = (places.join(cities.select("station").distinct(), "station", "left_semi")
              .join(candidates.select("country_code").distinct(), "country_code", "left_semi"))
    found, radius = None, 100.0
    while radius < 4 * math.pi * EARTH_KM:
        best = stored(neighbours(silent, candidates, radius, ["country_code"]).join(days, "other", "left")
                      .groupBy("station").agg(F.min(F.struct(
                          "distance_km", (-F.coalesce("reported_days", F.lit(0))).alias("few"), "other")).alias("best"))
                      .select("station", F.col("best.other").alias("suggested_station"), "best.distance_km",
                              (-F.col("best.few")).cast("long").alias("n_days")), f"within-{radius:.0f}")
        found = best if found is None else found.unionByName(best)
        silent = silent.join(best, "station", "left_anti")
        if silent.isEmpty():
            break
        radius *= 4
    return cities.join(found, "station", "left").select(
        "city", "country", "station", "suggested_station", "distance_km", "n_days")


def similar_weather_stations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stations with the most similar monthly climate, and the mean visitors of
    the cities of both. A station's profile has its mean maximum, minimum and
    precipitation of each calendar month, divided by their deviation over all
    stations; stations lacking any are left out."""
    daily = read_table(spark, data_dir, "daily_readings")
    months = daily.where(F.col("date").isNotNull()).groupBy("station", F.month("date").alias("month")).agg(
        *[F.avg(m).alias(m) for m in ("tmax", "tmin", "prcp")]).dropna()
    profiles = staged(months.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct("month", F.array("tmax", "tmin", "prcp").alias("means")))).alias("m"))
        .where(F.size("m") == 12).select(F.col("station").alias("id"), F.flatten("m.means").alias("profile")), "climates")
    spread = profiles.select(F.posexplode("profile").alias("at", "v")).groupBy("at").agg(F.stddev_pop("v").alias("s"))
    scale = F.array(*[F.lit(r.s or 1.0) for r in spread.orderBy("at").collect()])
    scaled = profiles.withColumn("profile", F.zip_with("profile", scale, lambda v, s: v / s))
    visitors = daily.select("station", "city", "country", "num_visitors").distinct().groupBy("station").agg(
        F.avg("num_visitors").alias("visitors"))
    return (most_similar(scaled, k).withColumnRenamed("id", "station").join(visitors, "station")
            .join(visitors.select(F.col("station").alias("twin"), F.col("visitors").alias("twin_visitors")), "twin")
            .select("station", "rank", "twin", "distance", "visitors", "twin_visitors"))
