"""Intervals against direct resampling, and breaks planted in made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from comparing import duck, sf_dir
from meteoscope.operators import records
from meteoscope.operators.resampling import regression_intervals
from meteoscope.operators.similar import most_similar
from meteoscope.plans import hypothesis, nearby


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intervals_hold_the_stated_share_of_resamples(spark, folder):
    got = {(r.element, r.year, r.statistic): r
           for r in hypothesis.report_confidence_intervals(spark, sf_dir(folder)).collect()}
    again = hypothesis.report_confidence_intervals(spark, sf_dir(folder)).collect()
    assert len(got) == 18 and set(again) == set(got.values())
    series = {}
    for p in hypothesis.city_series(spark, sf_dir(folder)).collect():
        series.setdefault((p.element, p.year), []).append((p.x, p.y))
    rng = np.random.default_rng(3)
    for key, points in series.items():
        x, y = np.array(points, float).T
        draws = rng.integers(0, len(x), (20_000, len(x)))
        dx, dy = (v[draws] - v[draws].mean(axis=1, keepdims=True) for v in (x, y))
        ok = (np.ptp(x[draws], axis=1) > 0) & (np.ptp(y[draws], axis=1) > 0)
        dx, dy, draws = dx[ok], dy[ok], draws[ok]
        slope = (dx * dy).sum(axis=1) / (dx * dx).sum(axis=1)
        values = {"slope": slope, "intercept": y[draws].mean(axis=1) - slope * x[draws].mean(axis=1),
                  "r_value": (dx * dy).sum(axis=1) / np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))}
        for name, v in values.items():
            r = got[(*key, name)]
            assert r.n == len(x) and r.low <= r.high
            assert (v < r.low).mean() <= 0.04 and (v <= r.low).mean() >= 0.01
            assert (v > r.high).mean() <= 0.04 and (v >= r.high).mean() >= 0.01
        report = np.polyfit(x, y, 1)
        assert math.isclose(got[(*key, "slope")].estimate, report[0], rel_tol=1e-6)


def test_drawn_points_never_become_rows(spark):
    rng = np.random.default_rng(8)
    points = [("TMAX", 2016, float(x), float(3 * x + rng.normal(0, 2))) for x in rng.normal(0, 1, 400)]
    df = spark.createDataFrame(points, "element string, year int, x double, y double")
    made = {block: {r.statistic: r for r in regression_intervals(df, repeats=2000, block=block).collect()}
            for block in (50, 5000)}
    for name, r in made[50].items():
        other, width = made[5000][name], r.high - r.low
        assert r.n == 400 and math.isclose(r.estimate, other.estimate)
        assert abs(r.low - other.low) < 0.15 * width and abs(r.high - other.high) < 0.15 * width
    plan = regression_intervals(df, repeats=2000)._jdf.queryExecution().executedPlan().toString()
    assert "sequence(1, 2000" not in plan


def test_planted_break_is_found(spark):
    rng = np.random.default_rng(5)
    first = dt.date(2015, 1, 1)
    rows = [(s, first + dt.timedelta(i), float(rng.normal(20 if i >= at else 0, 10)))
            for s, at in (("early", 40), ("late", 350)) for i in range(400) if i % 7]
    rows += [("equal", first + dt.timedelta(i), 1.0) for i in range(90)]
    rows += [("short", first + dt.timedelta(i), float(i)) for i in range(59)]
    got = {r.station: r for r in records.likeliest_breaks(
        spark.createDataFrame(rows, "station string, date date, anomaly double")).collect()}
    assert set(got) == {"early", "late"}
    for s, at in (("early", 40), ("late", 350)):
        assert abs((got[s].break_date - first).days - at) <= 3 and 15 < got[s].shift < 25


def _closest(ids, x, k=5):
    out = {}
    for i, name in enumerate(ids):
        far = np.round(np.sqrt(((x - x[i]) ** 2).sum(axis=1)), 6)
        out[name] = sorted((d, other) for d, other in zip(far, ids) if other != name)[:k]
    return out


@pytest.mark.parametrize("block", [50, 2000])
def test_similar_rows_are_nearly_always_the_closest(spark, block):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((1200, 4)) @ rng.standard_normal((4, 36)) + 0.3 * rng.standard_normal((1200, 36))
    x[600:700] = x[600]  # equal rows
    ids = [f"s{i:04d}" for i in range(1200)]
    expected, got = _closest(ids, x), {}
    for r in most_similar(spark.createDataFrame(list(zip(ids, x.tolist())), "id string, profile array<double>"),
                          block=block).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.distance, r.twin))
    assert set(got) == set(ids) and all(len({t for _, t in rows}) == 5 for rows in got.values())
    assert all(rows == sorted(rows) for rows in got.values())
    assert sum(d <= expected[i][-1][0] for i, rows in got.items() for d, _ in rows) >= 0.95 * 5 * 1200


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_stations_match_all_pairs(spark, folder):
    _, means = duck("""SELECT station, month(date) AS m, avg(tmax), avg(tmin), avg(prcp) FROM daily_readings
                       WHERE date IS NOT NULL GROUP BY ALL ORDER BY ALL""", sf_dir(folder))
    profiles = {}
    for station, _, *values in means:
        profiles.setdefault(station, []).extend(values)
    profiles = {s: v for s, v in profiles.items() if len(v) == 36 and None not in v}
    x = np.array(list(profiles.values()), float)
    spread = x.std(axis=0)
    expected = _closest(list(profiles), x / np.where(spread > 0, spread, 1))
    _, visitors = duck("""SELECT station, avg(num_visitors) FROM (SELECT DISTINCT station, city, country, num_visitors
                          FROM daily_readings) GROUP BY station""", sf_dir(folder))
    visitors, n = dict(visitors), 0
    for r in nearby.similar_weather_stations(spark, sf_dir(folder)).collect():
        distance, twin = expected[r.station][r.rank - 1]
        assert abs(r.distance - distance) < 2e-6 and r.twin == twin
        assert (r.visitors, r.twin_visitors) == (visitors[r.station], visitors[r.twin])
        n += 1
    assert n == sum(map(len, expected.values())) > 0
