"""Properties on generated daily tables (made up for the tests): the fused
summary equals filling then averaging, gap filling keeps rows and station
means, results do not depend on partitioning, and the split is disjoint
and complete."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoscope.operators import imputation, model, summary
from meteoscope.schemas import DAILY_SCHEMA

measure = st.one_of(st.none(), st.integers(-300, 400).map(float))
row = st.tuples(
    st.sampled_from(["S1", "S2", "S3"]),
    measure, measure, measure,
    st.one_of(st.none(), st.dates(dt.date(2015, 12, 30), dt.date(2018, 1, 2))),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([" k", " l", None]),
    st.one_of(st.none(), st.sampled_from([100, 200])),
)
tables = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], DAILY_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _step_by_step(rows):
    """Fill every row with its station mean, then average per station and year."""
    pdf = pd.DataFrame(rows, columns=["station", "prcp", "tmax", "tmin", "date", "city", "country", "num_visitors"])
    out = {}
    for m in ("tmax", "tmin", "prcp"):
        means = pdf.groupby("station")[m].mean()
        pdf[m + "_f"] = pdf[m].fillna(pdf["station"].map(means))
    pdf["year"] = pdf["date"].map(lambda d: d.year if d is not None else None)
    for (s, y), g in pdf[pdf["year"].isin([2016, 2017])].groupby(["station", "year"]):
        out[(s, int(y))] = {m: (None if g[m + "_f"].isna().all() else g[m + "_f"].mean()) for m in ("tmax", "tmin", "prcp")}
    return pdf, out


@SETTINGS
@given(tables)
def test_fused_summary_equals_fill_then_average(spark, rows):
    got = summary.city_climate_summary(_df(spark, rows)).collect()
    pdf, expected = _step_by_step(rows)
    keys = pdf.dropna(subset=["station", "city", "country", "num_visitors", "year"])
    lines = keys.groupby(["station", "city", "country", "num_visitors"])["year"].agg(set)
    want = {k for k, ys in lines.items() if {2016, 2017} <= ys}
    assert {(r.station, r.city, r.country, r.num_visitors) for r in got} == want
    for r in got:
        for y in (2016, 2017):
            for m in ("tmax", "tmin", "prcp"):
                assert _close(getattr(r, f"avg_{m}_{y}"), expected[(r.station, y)][m])


@SETTINGS
@given(tables)
def test_gap_fill_keeps_rows_and_station_means(spark, rows):
    filled = imputation.gap_fill(_df(spark, rows)).toPandas()
    assert len(filled) == len(rows)
    for m in ("tmax", "tmin", "prcp"):
        by = filled.groupby("station")
        for s, g in by:
            if g[m].notna().any():
                assert math.isclose(g[m + "_filled"].mean(), g[m].astype("float64").mean(), rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert g[m + "_filled"].isna().all()


@SETTINGS
@given(tables, st.integers(1, 7))
def test_summary_does_not_depend_on_partitioning(spark, rows, parts):
    df = _df(spark, rows)
    key = lambda r: (r.station, r.city, r.country, r.num_visitors)
    a = {key(r): r for r in summary.city_climate_summary(df.coalesce(1)).collect()}
    b = {key(r): r for r in summary.city_climate_summary(df.repartition(parts, "date")).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all(_close(x, y) for x, y in zip(a[k][4:], b[k][4:]))


@SETTINGS
@given(tables)
def test_split_is_disjoint_complete_and_stable(spark, rows):
    df = _df(spark, [r for r in rows if r[4] is not None])
    marked = df.withColumn("t", model.row_holdout())
    once = sorted(map(tuple, marked.select("station", "city", "date", "t").collect()), key=str)
    again = sorted(map(tuple, marked.repartition(3).select("station", "city", "date", "t").collect()), key=str)
    assert once == again
    assert marked.where(F.col("t")).count() + marked.where(~F.col("t")).count() == df.count()
