"""City correlations, joint regression, climate groups and repairs from nearby
stations against direct computations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from comparing import sf_dir
from meteoscope.operators.distance import neighbours, valid_positions
from meteoscope.plans import cities, nearby, readings, summary

FOLDERS = ["sf0.001", "odd"]


def km(a, b):
    p, q = ([math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) *
             math.sin(math.radians(lon)), math.sin(math.radians(lat))] for lat, lon in (a, b))
    return round(2 * 6371.0 * math.asin(min(1.0, math.dist(p, q) / 2)), 3)


def places(spark, folder):
    rows = spark.read.parquet(f"{folder}/stations.parquet").collect()
    return {r.station: (r.latitude, r.longitude) for r in rows if r.latitude is not None and r.longitude is not None
            and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}


def test_neighbours_cross_the_meridian_and_the_poles(spark):
    spots = {"a": (0.0, 179.5), "b": (0.0, -179.5), "c": (89.5, 0.0), "d": (89.5, 180.0), "e": (0.0, 10.0), "f": (95.0, 10.0)}
    table = valid_positions(spark.createDataFrame(
        [(s, *p) for s, p in spots.items()], "station string, latitude double, longitude double"))
    got = {(r.station, r.other): r.distance_km for r in neighbours(table, table, 250.0).collect()}
    assert set(got) == {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
    assert all(math.isclose(d, 111.195, abs_tol=0.001) for d in got.values())


@pytest.mark.parametrize("folder,max_km", [("sf0.001", 250.0), ("odd", 3000.0)])
def test_gaps_take_the_nearest_value_of_the_day(spark, folder, max_km):
    where, values, gaps = places(spark, sf_dir(folder)), defaultdict(dict), set()
    for r in readings.station_day_pivot(spark, sf_dir(folder)).collect():
        for e in ("TMAX", "TMIN", "PRCP"):
            v = r[e.lower()]
            if v is None:
                gaps.add((r.station, r.date, e))
            elif r.station in where:
                values[r.date, e][r.station] = v
    out = nearby.neighbour_filled_readings(spark, sf_dir(folder), max_km).collect()
    assert len(out) == len(gaps) and {(r.station, r.date, r.element) for r in out} == gaps
    near = {(a, b): km(where[a], where[b]) for a in where for b in where if a != b}
    for r in out:
        best = min(((near[r.station, s], s, v) for s, v in values[r.date, r.element].items()
                    if r.station in where and s != r.station and near[r.station, s] <= max_km), default=(None,) * 3)
        assert (r.donor, r.filled_value) == best[1:] and (r.distance_km is None or abs(r.distance_km - best[0]) < 0.0011)


def test_stations_at_one_position_are_searched_as_one(spark, scratch, monkeypatch):
    """Made-up readings of 40 stations at one position, half of them with a gap that only the far station fills."""
    spark.createDataFrame([(f"USW{i:08d}", 0.0, 1.0 if i == 40 else 0.0) for i in range(41)],
                          "station string, latitude double, longitude double").write.parquet(f"{scratch}/stations.parquet")
    lines = [(f"USW{i:08d}", "TMAX", i) for i in range(41)] + [(f"USW{i:08d}", "TMIN", i) for i in range(20, 40)]
    lines.append((f"USW{40:08d}", "PRCP", 7))
    spark.createDataFrame([(s, "20160101", e, v, None) for s, e, v in lines],
                          "station string, date string, observation string, value int, qflag string"
                          ).write.parquet(f"{scratch}/observations.parquet")
    pairs = []

    def counted(*args):
        found = neighbours(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(nearby, "neighbours", counted)
    got = {(int(r.station[3:]), r.element): (int(r.donor[3:]), r.filled_value, r.distance_km)
           for r in nearby.neighbour_filled_readings(spark, scratch).collect()}
    assert got == {**{(i, "TMIN"): (20, 20, 0.0) for i in range(20)}, (40, "TMIN"): (20, 20, 111.195),
                   **{(i, "PRCP"): (40, 7, 111.195) for i in range(40)}}
    assert sum(pairs) <= 2


def test_silent_stations_get_the_nearest_complete_one(spark):
    d = sf_dir("sf0.01")
    where = places(spark, d)
    full = [r.station for r in summary.station_climate_summary(spark, d).dropna().collect() if r.station in where]
    out = nearby.station_reassignment_suggestions(spark, d).collect()
    assert len(out) == cities.cities_without_readings(spark, d).count()
    for r in out:
        best = min((km(where[r.station], where[s]) for s in full if s[:2] == r.station[:2]), default=None) \
            if r.station in where else None
        assert (r.distance_km is None) == (best is None) and (best is None or abs(best - r.distance_km) < 0.0011)
