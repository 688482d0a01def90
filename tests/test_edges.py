"""Edge cases on small rows built here (made up for the tests): absent
elements, NULL keys, NULL city fields, zero precipitation, empty inputs."""

from __future__ import annotations

import datetime as dt

from meteoscope.operators import imputation, stats, summary
from meteoscope.operators.deliveries import latest_readings
from meteoscope.operators.reshape import pivot_elements
from meteoscope.plans.hypothesis import report_from_points
from meteoscope.schemas import DAILY_SCHEMA
from meteoscope.streaming.sinks import use_rocksdb_state

D16, D17 = dt.date(2016, 5, 1), dt.date(2017, 5, 1)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_absent_element_gets_null_column(spark):
    lines = spark.createDataFrame([("S1", "20160101", "TMAX", 10)],
                                  "station string, date string, observation string, value int")
    out = pivot_elements(lines, elements={"TMAX": "tmax", "WSFG": "wsfg"}).collect()
    assert len(out) == 1 and out[0].tmax == 10 and out[0].wsfg is None


def test_null_station_is_not_filled(spark):
    df = _daily(spark, [(None, None, 1.0, None, D16, "c", "k", 1, None),
                        (None, None, 3.0, None, D16, "c", "k", 1, None),
                        (None, None, None, None, D16, "c", "k", 1, None),
                        ("S1", None, 5.0, None, D16, "d", "k", 2, None),
                        ("S1", None, None, None, D16, "d", "k", 2, None)])
    rows = imputation.gap_fill(df).collect()
    assert len(rows) == 5
    for r in rows:
        if r.station is None and r.tmax is None:
            assert r.tmax_filled is None
        if r.station == "S1" and r.tmax is None:
            assert r.tmax_filled == 5.0


def test_null_city_fields_never_reach_the_summary(spark):
    rows = []
    for city, country, visitors in (("a", "k", 1), ("b", None, 2), ("c", "k", None)):
        rows += [("S1", 1.0, 2.0, 3.0, D16, city, country, visitors, None),
                 ("S1", 1.0, 2.0, 3.0, D17, city, country, visitors, None)]
    out = summary.city_climate_summary(_daily(spark, rows)).collect()
    assert [r.city for r in out] == ["a"]


def test_zero_precipitation_mean_nulls_the_log_normality(spark):
    rows = []
    for i in range(10):
        prcp = 0.0 if i == 0 else float(i)
        rows += [(f"S{i}", prcp, 100.0 + i * i, 10.0 + i, D16, f"c{i}", "k", 1000 + i * 7, None),
                 (f"S{i}", prcp, 100.0 + i, 10.0 + i * i, D17, f"c{i}", "k", 1000 + i * 7, None)]
    pts = stats.series_points(summary.city_climate_summary(_daily(spark, rows)))
    report = {(r.element, r.year): r for r in report_from_points(pts).collect()}
    assert report[("PRCP", 2016)].normal_p is None
    assert report[("TMAX", 2016)].normal_p is not None
    assert report[("PRCP", 2016)].slope is not None


def test_empty_inputs_give_empty_results_with_schema(spark):
    empty = _daily(spark, [])
    s = summary.city_climate_summary(empty)
    assert s.count() == 0 and len(s.columns) == 10
    r = report_from_points(stats.series_points(s))
    assert r.count() == 0 and "t_p" in r.columns


def test_corrections_break_arrival_ties_by_smaller_value(spark):
    from meteoscope.operators import deliveries
    t1, t2 = dt.datetime(2016, 1, 2, 3, 0), dt.datetime(2016, 1, 5, 0, 0)
    lines = spark.createDataFrame(
        [("S1", "20160101", "TMAX", 30, t1), ("S1", "20160101", "TMAX", -40, t1),
         ("S1", "20160101", "TMAX", 50, t2), ("S1", "20160101", "TMAX", -60, t2),
         ("S2", "20160101", "TMIN", 7, t1), ("S2", "20160101", "TMIN", 7, t2)],
        "station string, date string, observation string, value int, received_at timestamp")
    got = {r.station: r for r in deliveries.reading_corrections(lines).collect()}
    assert set(got) == {"S1"}
    r = got["S1"]
    assert (r.n_lines, r.n_values, r.first_value, r.last_value) == (4, 4, -40, -60)
    assert (r.first_received, r.last_received) == (t1, t2)


def test_latest_delivery_keeps_missing_values_and_empty_flags(spark):
    """Made-up lines: the latest delivery of each day has a NULL value, a zero, or an empty flag."""
    rows = [("a", 5, None, 1), ("a", None, "X", 2), ("b", 5, "X", 1), ("b", 0, None, 2), ("c", 5, None, 1), ("c", 3, "", 2)]
    lines = spark.createDataFrame(rows, "date string, value int, qflag string, second int").selectExpr(
        "'USW00000001' AS station", "date", "'TMAX' AS observation", "value", "qflag", "timestamp_seconds(second) AS received_at")
    got = latest_readings(lines).selectExpr("date", "value", "qflag", "unix_seconds(received_at)", "n_deliveries").collect()
    assert sorted(map(tuple, got)) == [("a", None, "X", 2, 2), ("b", 0, None, 2, 2), ("c", 3, "", 2, 2)]


def test_stream_state_takes_one_lookup_per_write(spark):
    use_rocksdb_state(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
