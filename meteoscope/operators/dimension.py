"""The city list as a dimension, and joins against it.

The city list is hand-made and small, but it still grows with the data, so a
broadcast happens only after its row count is checked against a bound; past
the bound the join falls back to a shuffle join, where adaptive execution
splits skewed station partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions.text import known_station, strip_outer_space
from meteoscope.schemas import CITY_KEYS

# Rows above which a dimension is not broadcast (about 100 bytes a row).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` has at most ``max_rows`` rows,
    else ``(df, False)``. The count is one cheap job on a small table; it is
    the proven size bound the broadcast relies on."""
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def listed_cities(cities: DataFrame) -> DataFrame:
    """City lines that name a usable station (neither NULL nor ``'NULL'``),
    with the columns the daily rows carry."""
    return cities.where(known_station("station")).select(*CITY_KEYS)


def city_dimension(cities: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """The listed city lines, broadcast when their count is within the bound."""
    return broadcast_if_small(listed_cities(cities), max_rows)


def join_cities(readings: DataFrame, cities: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                dim: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Inner join of station-keyed rows to every listed city line on exact
    station text. A station shared by two cities, or a repeated city line,
    repeats the row; unlisted stations drop out. ``dim`` reuses a size
    decision already made by ``city_dimension``."""
    table, _ = dim or city_dimension(cities, max_rows)
    return readings.join(table, "station", "inner")


def keep_listed_stations(readings: DataFrame, cities: DataFrame,
                         max_rows: int = MAX_BROADCAST_ROWS,
                         dim: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Semi-join on station before an aggregation, so unlisted stations never
    reach the shuffle. Only done when the city list can be broadcast;
    otherwise the later inner join does the filtering."""
    table, small = dim or city_dimension(cities, max_rows)
    if not small:
        return readings
    return readings.join(F.broadcast(table.select("station").distinct()), "station", "left_semi")


def clean_city_list(cities: DataFrame) -> DataFrame:
    """One row per distinct city line (all five columns compared exactly),
    station made NULL when NULL, empty or ``'NULL'``, ``country_clean`` with
    outer white space (U+00A0 included) removed, and ``has_station``."""
    station = F.when(known_station("station") & (F.col("station") != ""), F.col("station"))
    return (cities.select("city", "country", "num_visitors", "station", "station_2")
            .distinct()
            .select("city", "country",
                    strip_outer_space("country").alias("country_clean"),
                    "num_visitors",
                    station.alias("station"),
                    "station_2",
                    station.isNotNull().alias("has_station")))
