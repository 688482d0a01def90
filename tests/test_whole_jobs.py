"""Rows of the jobs that end in files or models, against direct computations."""

from __future__ import annotations

import math

import pytest

from comparing import duck, rows_equal, sf_dir, spark_rows
from meteoscope.plans import extract, hypothesis, readings, steps, summary, visitors

FOLDER = "sf0.001"


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_every_code_has_its_column(spark, folder):
    wide = readings.element_pivot_all_codes(spark, sf_dir(folder))
    _, values = duck("""SELECT observation, station, CAST(try_strptime(date, '%Y%m%d') AS DATE), min(value)
                        FROM observations WHERE qflag IS NULL AND station IS NOT NULL AND observation IS NOT NULL
                          AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
                        GROUP BY ALL""", sf_dir(folder))
    well_formed = lambda c: len(c) == 4 and c.isascii() and c.isalnum() and c == c.upper()
    column = {c: c.lower() if well_formed(c) else "code_" + c.encode().hex() for c, *_ in values}
    assert sorted(wide.columns) == sorted(["station", "date", *column.values()])
    got = {(r.station, r.date): r for r in wide.collect()}
    assert set(got) == {(s, d) for _, s, d, _ in values}
    assert all(got[s, d][column[c]] == v for c, s, d, v in values)


def test_report_text_states_every_statistic(spark):
    results = {(r.element, r.year): r for r in hypothesis.hypothesis_report(spark, sf_dir("sf0.01")).collect()}
    blocks = sorted(hypothesis.hypothesis_report_text(spark, sf_dir("sf0.01")).collect())
    assert [(r.element, r.year) for r in blocks] == [(e, y) for e in ("TMAX", "TMIN", "PRCP") for y in (2016, 2017)]
    for i, r in enumerate(blocks, 1):
        heading, *lines = r.text.rstrip("\n").split("\n")
        stated = results[r.element, r.year]
        assert r.block == i and heading == f"{i}. {r.element} {r.year}, {stated.n} cities"
        for line, value in zip(lines, stated[3:], strict=True):
            assert math.isclose(float(line.split()[-1]), value) if value is not None else line.endswith(" -")
    written = [r.value for r in steps.sink_text_report(spark, sf_dir("sf0.01")).collect()]
    assert sorted(written) == sorted(line for r in blocks for line in [*r.text.split("\n")])


def test_cached_readings_are_the_filtered_lines_and_can_be_released(spark):
    kept = steps.cache_observations(spark, sf_dir(FOLDER))
    _, expected = duck("""SELECT station, date, observation, value FROM observations
                          WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')""", sf_dir(FOLDER))
    rows_equal(spark_rows(kept), expected)
    assert kept.is_cached and not kept.unpersist().is_cached


def test_summary_read_back_equals_the_summary(spark):
    written = steps.scan_summary_json(spark, sf_dir(FOLDER))
    rows_equal(spark_rows(written), spark_rows(summary.city_climate_summary(spark, sf_dir(FOLDER)).select(*written.columns)))


def test_new_readings_are_scored_by_their_measures_alone(spark):
    d = sf_dir(FOLDER)
    rows = visitors.score_new_readings(spark, d).collect()
    later = extract.extract_daily_all_years(spark, d).where("date >= '2018-01-01'")
    assert 0 < len(rows) <= later.count() and min(r.date.year for r in rows) >= 2018
    labels = visitors.split_rows(spark, d).where("split = 'train'").selectExpr("min(num_visitors)", "max(num_visitors)").first()
    by_measures = {}
    for r in rows:
        assert labels[0] - 1e-6 <= r.prediction <= labels[1] + 1e-6
        by_measures.setdefault((r.tmax, r.tmin, r.prcp), set()).add(r.prediction)
    assert all(len(p) == 1 for p in by_measures.values())


def test_forest_facts(spark):
    d = sf_dir(FOLDER)
    fitted = visitors.visitor_forest_fit(spark, d).collect()
    assert {r.feature for r in fitted} == {"tmax_filled", "tmin_filled", "prcp_filled"}
    assert math.isclose(sum(r.importance for r in fitted), 1) and {(r.n_trees, r.max_depth <= 15) for r in fitted} == {(100, True)}
    _, years = duck("SELECT DISTINCT year(date) FROM daily_readings WHERE date IS NOT NULL", sf_dir(FOLDER))
    importance = visitors.forest_feature_importance_by_year(spark, d).collect()
    assert {r.year for r in importance} <= {y for y, in years}
    for y in {r.year for r in importance}:
        mine = [r for r in importance if r.year == y]
        assert {r.feature for r in mine} == {"tmax", "tmin", "prcp"} and min(r.importance for r in mine) >= 0
        assert round(sum(r.importance for r in mine), 9) in (0, 1)


def test_tuning_chooses_the_best_depth(spark):
    rows = visitors.visitor_model_tuning(spark, sf_dir(FOLDER), depths=(2, 4)).collect()
    n = visitors.split_rows(spark, sf_dir(FOLDER)).where("split != 'score'").count()
    assert [r.max_depth for r in rows] == [2, 4] and {r.n_rows for r in rows} == {n}
    chosen, = [r for r in rows if r.chosen]
    assert all(r.r2 <= 1 and r.r2 <= chosen.r2 for r in rows)
