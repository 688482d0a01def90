"""Great-circle neighbours of stations, without comparing all pairs.

Positions are points on a sphere in three dimensions, sorted into cubes whose
side is the search radius: whatever lies within the radius is in the same or a
touching cube. Neither the poles nor the 180° meridian need a rule of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def valid_positions(stations: DataFrame) -> DataFrame:
    """Stations with a latitude in [-90, 90] and a longitude in [-180, 180]."""
    return stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "station", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))


def _cubes(points: DataFrame, side_km: float, touching: bool) -> DataFrame:
    """Points with the cube they lie in, or with all 27 cubes touching it."""
    axes = [F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")]
    out = points
    for name, axis in zip("xyz", axes):
        cell = F.floor(axis * (EARTH_KM / side_km)).cast("int")
        steps = F.explode(F.array(cell - 1, cell, cell + 1)) if touching else cell
        out = out.withColumn(f"cube_{name}", steps)
    return out


def _distance_km(a: str, b: str) -> Column:
    """Haversine distance of two points in radians, rounded to metres."""
    lat, lon = F.col(f"{a}.lat") - F.col(f"{b}.lat"), F.col(f"{a}.lon") - F.col(f"{b}.lon")
    h = F.sin(lat / 2) ** 2 + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * F.sin(lon / 2) ** 2
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h))), 3)


def neighbours(points: DataFrame, others: DataFrame, max_km: float, by: Sequence[str] = ()) -> DataFrame:
    """Every pair of a station of ``points`` and another of ``others`` at most
    ``max_km`` apart that agree in the columns ``by``: station, other, distance_km."""
    side = max_km + 0.001  # distances are rounded to metres
    a, b = _cubes(points, side, True).alias("a"), _cubes(others, side, False).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("cube_x", "cube_y", "cube_z", *by)]
    return (a.join(b, [*same, F.col("a.station") != F.col("b.station")])
            .select(F.col("a.station").alias("station"), F.col("b.station").alias("other"),
                    _distance_km("a", "b").alias("distance_km"))
            .where(F.col("distance_km") <= max_km))
