"""Approximate queries within their stated error, and the visitor model's
invariants (row counts, label range, disjoint splits, least squares)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from comparing import duck, sf_dir
from meteoscope.plans import readings, visitors

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_stations_per_day_within_five_percent(spark, folder):
    got = {r.date: r.n_stations_est for r in readings.approx_distinct_stations_per_day(spark, sf_dir(folder)).collect()}
    _, exact = duck("""SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE), count(DISTINCT station) FROM observations
                       WHERE qflag IS NULL AND station IS NOT NULL AND observation IN ('TMAX','TMIN','PRCP')
                         AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
                       GROUP BY 1""", sf_dir(folder))
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_quantiles_rank_error(spark, folder):
    got = {r.station: r for r in readings.approx_station_tmax_quantiles(spark, sf_dir(folder)).collect()}
    _, values = duck("""SELECT station, list(value ORDER BY value) FROM observations
                        WHERE qflag IS NULL AND station IS NOT NULL AND value IS NOT NULL AND observation = 'TMAX'
                          AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
                        GROUP BY station""", sf_dir(folder))
    assert set(got) == {s for s, _ in values}
    for s, vs in values:
        n = len(vs)
        r = got[s]
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


COMPLETE = """WITH m AS (SELECT station, avg(tmax) a, avg(tmin) b, avg(prcp) c FROM daily_readings GROUP BY station)
SELECT year(d.date), count(*), min(d.num_visitors), max(d.num_visitors)
FROM daily_readings d LEFT JOIN m ON m.station = d.station
WHERE d.station IS NOT NULL AND d.city IS NOT NULL AND d.country IS NOT NULL AND d.num_visitors IS NOT NULL
  AND d.date IS NOT NULL AND coalesce(d.tmax, m.a) IS NOT NULL AND coalesce(d.tmin, m.b) IS NOT NULL
  AND coalesce(d.prcp, m.c) IS NOT NULL AND year(d.date) IN (2016, 2017)
GROUP BY 1"""


def test_forest_predictions_cover_complete_rows_within_label_range(spark):
    d = sf_dir("sf0.01")
    _, counts = duck(COMPLETE, d)
    by_year = {y: (n, lo, hi) for y, n, lo, hi in counts}
    preds = visitors.visitor_predictions(spark, d)
    assert preds.count() == by_year[2017][0]
    split = visitors.holdout_split(spark, d)
    train = split.where("NOT is_test").agg({"num_visitors": "min"}).first()[0], \
        split.where("NOT is_test").agg({"num_visitors": "max"}).first()[0]
    lo, hi = preds.agg({"prediction": "min"}).first()[0], preds.agg({"prediction": "max"}).first()[0]
    assert train[0] - 1e-6 <= lo <= hi <= train[1] + 1e-6
    r2 = visitors.visitor_model_holdout_r2(spark, d).first()
    assert r2.n_train + r2.n_test == by_year[2016][0]
    assert r2.r2 is None or r2.r2 <= 1.0
    csv = visitors.visitor_predictions(spark, d)
    key = lambda r: (r.station, r.date, r.city, round(r.prediction, 6), round(r.tmax, 6))
    assert sorted(map(key, csv.collect())) == sorted(map(key, preds.collect()))
    errors = visitors.visitor_prediction_errors_by_city(spark, d).collect()
    assert sum(e.n_rows for e in errors) == preds.count()
    assert all(train[0] - 1e-6 <= e.mean_prediction <= train[1] + 1e-6 for e in errors)


def test_city_holdout_keeps_cities_apart(spark):
    d = sf_dir("sf0.01")
    rows = visitors.split_rows(spark, d, by_city=True).where("split != 'score'")
    both = rows.groupBy("city").agg({"is_test": "max"}).join(
        rows.groupBy("city").agg({"is_test": "min"}), "city").where("`max(is_test)` != `min(is_test)`")
    assert both.count() == 0
    out = visitors.visitor_city_holdout_r2(spark, d).first()
    assert out.n_test == rows.where("is_test").count()
    assert out.n_test_cities == rows.where("is_test").select("city").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_linear_baseline_matches_least_squares(spark, folder):
    d = sf_dir(folder)
    rows = visitors.split_rows(spark, d).where("split != 'score'").collect()
    train = [r for r in rows if not r.is_test]
    test = [r for r in rows if r.is_test]
    x = np.array([[1.0, r.tmax_filled, r.tmin_filled, r.prcp_filled] for r in train])
    y = np.array([float(r.num_visitors) for r in train])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    got = visitors.visitor_linear_baseline(spark, d).first()
    assert got.n_train == len(train) and got.n_test == len(test)
    for a, b in zip([got.b0, got.b_tmax, got.b_tmin, got.b_prcp], coef):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    xt = np.array([[1.0, r.tmax_filled, r.tmin_filled, r.prcp_filled] for r in test])
    yt = np.array([float(r.num_visitors) for r in test])
    r2 = 1 - ((yt - xt @ coef) ** 2).sum() / ((yt - yt.mean()) ** 2).sum()
    assert math.isclose(got.r2_test, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_forest_is_the_same_on_any_partitioning(spark):
    from meteoscope.operators import model
    rows = spark.range(400).selectExpr("id % 17 AS num_visitors", "sin(id) AS tmax_filled", "cos(id) AS tmin_filled",
                                       "id % 5 + 0.5D AS prcp_filled")
    made = [model.fit_forest(rows.repartition(n), num_trees=5, max_depth=4, seed=1).transform(rows)
            .select("prediction").collect() for n in (2, 7)]
    assert made[0] == made[1]


def test_stored_forest_scores_as_fitted_and_follows_its_rows(spark, scratch):
    from meteoscope.operators import model
    rows = spark.range(300).selectExpr("id % 17 AS num_visitors", "sin(id) AS tmax_filled", "7D AS tmin_filled",
                                       "id % 5 + 0.5D AS prcp_filled")
    size = {"num_trees": 4, "max_depth": 4, "seed": 1}
    scores = lambda fitted: [r[0] for r in model.predict(fitted, rows).orderBy("tmax_filled").select("prediction").collect()]
    fitted = scores(model.fit_forest(rows, **size))
    assert scores(model.stored_forest(rows, scratch, **size)) == fitted
    assert scores(model.stored_forest(rows.repartition(5), scratch, **size)) == fitted
    assert spark.read.parquet(f"{scratch}/list").count() == 1
    assert scores(model.stored_forest(rows.withColumn("num_visitors", rows.num_visitors + 100), scratch, **size)) != fitted
    assert spark.read.parquet(f"{scratch}/list").count() == 2
    assert model.stored_forest(rows.limit(0), scratch, **size) is None
    assert scores(None) == [None] * 300
