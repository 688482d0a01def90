"""Physical plans: filters and columns reach the scan, the city list is
broadcast, the summary scans its input once, no Python runs per row."""

from __future__ import annotations

import pytest

from comparing import sf_dir
from meteoscope.operators import summary
from meteoscope.plans import extract, hypothesis


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_extract_pushes_filters_prunes_columns_and_broadcasts(spark):
    d = sf_dir()
    p = plan(extract.build_daily(spark.read.parquet(f"{d}/observations.parquet"),
                                 spark.read.parquet(f"{d}/city_stations.parquet")))
    assert "IsNull(qflag)" in p and "In(observation" in p and "GreaterThanOrEqual(date,20160101)" in p
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "mflag" not in p and "received_at" not in p


def test_summary_scans_daily_rows_once(spark):
    p = plan(summary.city_climate_summary(spark.read.parquet(f"{sf_dir()}/daily_readings.parquet")))
    assert p.count("FileScan parquet") == 1
    assert "Join" not in p


def test_report_takes_all_sums_in_one_aggregate(spark):
    points = spark.createDataFrame([("TMAX", 2016, 1.0, 2.0, None)],
                                   "element string, year int, x double, y double, log_x double")
    p = plan(hypothesis.report_from_points(points))
    assert "Join" not in p and p.count("Exchange") == 1
