"""Statistics operators against published vectors and direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from comparing import rows_equal, sf_dir
from meteoscope.functions.stats import student_t_two_sided_p
from meteoscope.operators import lowess, stats
from meteoscope.operators.ranks import with_position
from meteoscope.plans import hypothesis


def _points(spark, xs, ys, element="TMAX", year=2016):
    rows = [(element, year, f"S{i:03d}", f"c{i}", "k", float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "element string, year int, station string, city string, country string, x double, y double")


@pytest.mark.parametrize("t,df,p", [
    (109954.6031025596 / 70012.20834536824, 71, 0.12074358613494897),
    (-233977.0122621373 / 857596.9129781764, 71, 0.785776897075697),
    (-11.391290917706657, 144, 7.801251894537794e-22),
])
def test_student_t_tail_matches_recorded_values(spark, t, df, p):
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(float(df)))).first()[0]
    assert math.isclose(got, p, rel_tol=1e-9)


def test_regression_and_ttest_small_vector(spark):
    pts = _points(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5])
    r = stats.linear_regression(pts).first()
    assert r.n == 5
    assert math.isclose(r.slope, 0.6, rel_tol=1e-12)
    assert math.isclose(r.intercept, 2.2, rel_tol=1e-12)
    assert math.isclose(r.r_value, 0.774596669, rel_tol=1e-8)
    assert math.isclose(r.std_err, 0.282842712, rel_tol=1e-8)
    assert math.isclose(r.p_value, 0.124027063, rel_tol=1e-7)
    t = stats.two_sample_ttest(pts).first()
    assert math.isclose(t.t_stat, -1.118033989, rel_tol=1e-8)
    assert math.isclose(t.t_p, 0.295999305, rel_tol=1e-7)


def test_normality_vector(spark):
    xs = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    out = stats.normality_test(_points(spark, xs, xs)).first()
    assert math.isclose(out.normal_p, 0.001477902, rel_tol=1e-6)
    g1, b2, p = brute.normaltest(xs)
    assert math.isclose(out.g1, g1, rel_tol=1e-9) and math.isclose(out.b2, b2, rel_tol=1e-9)


def test_degenerate_groups_give_null(spark):
    constant = _points(spark, [3, 3, 3, 3], [1, 2, 3, 4], "TMIN")
    small = _points(spark, [1, 2], [1, 2], "PRCP")
    r = {row.element: row for row in stats.linear_regression(constant.unionByName(small)).collect()}
    assert r["TMIN"].slope is None and r["TMIN"].p_value is None
    assert r["PRCP"].slope is None and r["PRCP"].std_err is None
    n = stats.normality_test(constant).first()
    assert n.g1 is None and n.normal_p is None


LOWESS_X = [1, 2, 3, 4, 5] + [6] * 10 + [8, 10, 12, 14, 50]
LOWESS_Y = [18, 2, 15, 6, 10, 4, 16, 11, 7, 3, 14, 17, 20, 12, 9, 13, 1, 8, 5, 19]
# Expected fits (frac 0.25 plain, frac 0.25 with 2 passes, frac 2/3 with 3 passes).
LOWESS_EXPECTED = {
    1: (13.659, 14.811, 14.625), 2: (11.145, 12.115, 12.387), 3: (8.701, 8.984, 9.869),
    4: (9.722, 9.676, 9.715), 5: (10.000, 10.000, 9.076), 6: (11.300, 11.346, 11.346),
    8: (13.000, 13.000, 9.311), 10: (6.440, 6.734, 6.656), 12: (5.596, 5.744, 5.712),
    14: (5.456, 5.415, 5.450), 50: (18.998, 18.998, 18.996),
}


@pytest.mark.parametrize("col,frac,iters", [(0, 0.25, 0), (1, 0.25, 2), (2, 2.0 / 3.0, 3)])
def test_lowess_vectors(spark, col, frac, iters):
    pts = _points(spark, LOWESS_X, LOWESS_Y)
    got = lowess.lowess(pts, ["element", "year"], frac=frac, iterations=iters).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.fitted - LOWESS_EXPECTED[int(r.x)][col]) < 1.5e-3, (r.x, r.fitted)


def test_lowess_reproduces_a_line(spark):
    xs = [0.5 * i for i in range(30)]
    got = lowess.lowess(_points(spark, xs, [3 * x - 1 for x in xs]), ["element", "year"]).collect()
    for r in got:
        assert math.isclose(r.fitted, 3 * r.x - 1, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hypothesis_report_matches_direct_computation(spark, folder):
    pts = hypothesis.city_series(spark, sf_dir(folder)).collect()
    report = {(r.element, r.year): r for r in hypothesis.hypothesis_report(spark, sf_dir(folder)).collect()}
    series = {}
    for p in pts:
        series.setdefault((p.element, p.year), []).append(p)
    assert set(series) == set(report)
    for key, ps in series.items():
        xs = [p.x for p in ps]
        ys = [p.y for p in ps]
        r = report[key]
        slope, intercept, rv, pv, se = brute.linregress(xs, ys)
        assert r.n == len(xs)
        assert math.isclose(r.slope, slope, rel_tol=1e-9)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-9)
        assert math.isclose(r.r_value, rv, rel_tol=1e-9)
        assert math.isclose(r.p_value, pv, rel_tol=1e-7)
        assert math.isclose(r.std_err, se, rel_tol=1e-9)
        t, tp = brute.ttest_pooled(xs, ys)
        assert math.isclose(r.t_stat, t, rel_tol=1e-9)
        assert math.isclose(r.t_p, tp, rel_tol=1e-6)
        sample = [math.log(x) if key[0] == "PRCP" else x for x in xs] if min(xs) > 0 or key[0] != "PRCP" else None
        if sample is None or len(sample) < 8:
            assert r.normal_p is None
        else:
            assert math.isclose(r.normal_p, brute.normaltest(sample)[2], rel_tol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lowess_smooth_matches_direct_computation(spark, folder):
    got = hypothesis.lowess_smooth(spark, sf_dir(folder)).collect()
    approx = {(r.element, r.year, r.station, r.city, r.country, r.y): r.fitted_est
              for r in hypothesis.approx_lowess(spark, sf_dir(folder)).collect()}
    series = {}
    for r in got:
        series.setdefault((r.element, r.year), []).append(r)
    for key, rows in series.items():
        expected = brute.lowess([r.x for r in rows], [r.y for r in rows])
        span = max(r.y for r in rows) - min(r.y for r in rows)
        for r, e in zip(rows, expected):
            assert math.isclose(r.fitted, e, rel_tol=1e-9, abs_tol=1e-6)
            est = approx[(r.element, r.year, r.station, r.city, r.country, r.y)]
            assert abs(est - e) <= 0.01 * span + 1e-9


def test_lowess_tiny_series(spark):
    one = _points(spark, [3.0], [7.0], "TMAX")
    two = _points(spark, [1.0, 2.0], [5.0, 9.0], "TMIN")
    for fn in (lowess.lowess, lowess.lowess_approx):
        got = {(r.element, r.x): r.fitted for r in fn(one.unionByName(two), ["element", "year"]).collect()}
        assert got[("TMAX", 3.0)] == 7.0
        assert got[("TMIN", 1.0)] == 5.0 and got[("TMIN", 2.0)] == 9.0


def _hard_series(n=700):
    """Smooth, far-spread, rounded, mostly equal and two-cluster x, with heavy-tailed y."""
    rng = np.random.default_rng(1)
    xs = {"smooth": rng.uniform(0, 30, n), "far": np.r_[rng.uniform(0, 1, n - 9), 10 ** rng.uniform(1, 5, 9)],
          "rounded": np.round(rng.exponential(2, n)), "equal": np.where(rng.random(n) < .75, 3, rng.uniform(0, 9, n)),
          "clusters": np.r_[rng.normal(0, 1, n // 2), rng.normal(50, 1, n - n // 2)]}
    return {name: (x, np.sin(x / 3) * 1e5 + rng.standard_t(2, n) * 2e4) for name, x in xs.items()}


@pytest.mark.parametrize("error,block", [(0, 40), (0.01, 250), (0.01, 5000)])
def test_lowess_over_blocks_matches_direct_computation(spark, error, block):
    data = _hard_series()
    points = spark.createDataFrame([(k, i, float(a), float(b)) for k, (x, y) in data.items()
                                    for i, (a, b) in enumerate(zip(x, y))], "name string, i int, x double, y double")
    if error:
        got = lowess.lowess_approx(points, ["name"], error, least_block=block).collect()
    else:
        got = lowess.lowess(points, ["name"], least_block=block).collect()
    fitted = {(r.name, r.i): r.fitted for r in got}
    assert len(got) == len(fitted) == points.count()
    for name, (x, y) in data.items():
        miss = max(abs(fitted[name, i] - e) for i, e in enumerate(brute.lowess(x, y)))
        assert miss <= max(error, 1e-9) * (y.max() - y.min()), name


def test_lowess_leaves_unusable_points_unfitted(spark):
    points = spark.createDataFrame([(None, 1.0, 5.0), (None, 2.0, 5.0), (None, None, 1.0), (None, float("nan"), 1.0),
                                    (None, 1.0, float("inf"))], "name string, x double, y double")
    assert sorted(lowess.lowess(points, ["name"]).toPandas().fitted.dropna()) == [5.0, 5.0]
    assert lowess.lowess(points.where("x = 7"), ["name"]).count() == 0


def test_rank_correlation_matches_direct_ranks(spark):
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 40, 500).astype(float), rng.integers(0, 9, 500).astype(float)
    y += x / 10
    got = stats.rank_correlation(_points(spark, x, y).unionByName(_points(spark, [1, 1], [2, 3], "TMIN"))).collect()
    ranks = [np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v]) for v in (x, y)]
    by_element = {r.element: r for r in got}
    assert by_element["TMAX"].n == 500 and by_element["TMIN"].spearman_rho is None
    assert math.isclose(by_element["TMAX"].spearman_rho, np.corrcoef(*ranks)[0, 1], rel_tol=1e-9)


def test_positions_count_within_groups(spark):
    rows = [(g, v) for g, n in (("a", 300), ("b", 1), (None, 20)) for v in [None, *range(n), 7, 7]]
    got = with_position(spark.createDataFrame(rows, "g string, v int").repartition(5), ["g"], ["v"]).collect()
    for g in ("a", "b", None):
        mine = sorted((r.position, r.v) for r in got if r.g == g)
        assert [p for p, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted((v for k, v in rows if k == g), key=lambda v: -1 if v is None else v)


def test_chart_has_three_layers_per_city(spark):
    folder = sf_dir("sf0.01")
    layers = {}
    for r in hypothesis.chart_series(spark, folder).collect():
        layers.setdefault(r.layer, []).append((r.element, r.year, r.station, r.city, r.country, r.num_visitors, r.x, r.y))
    points = [(*r[:6], r.x, r.y) for r in hypothesis.city_series(spark, folder)
              .select("element", "year", "station", "city", "country", "num_visitors", "x", "y").collect()]
    curve = [(r.element, r.year, r.station, r.city, r.country, int(r.y), r.x, r.fitted)
             for r in hypothesis.lowess_smooth(spark, folder).collect()]
    line = [(r.element, r.year, r.station, r.city, r.country, int(r.y), r.x, r.fitted)
            for r in hypothesis.regression_fitted_line(spark, folder).collect()]
    for name, expected in (("points", points), ("line", line), ("smooth", curve)):
        rows_equal(layers.pop(name), expected)
    assert not layers
