"""File-based jobs: the hand-worked extract and summary through the CSV and
JSON readers, round trips, partition overwrite, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comparing import sf_dir
from meteoscope.plans import cities, extract, readings, summary
from meteoscope.sources.readers import read_daily_json
from meteoscope.sources.writers import write_partitioned_by_year

# Invented rows: cities and readings made up for this test.
STATIONS_CSV = """Alpha,Aland,1000,ST1,ST9
Beta,Bland,2000,ST2,
Gamma,Bland,3000,ST2,
Delta,Dland,4000,,
Echo,Eland,5000,NULL,
Foxtrot,Fland,6000,ST3,
"""
OBSERVATIONS_CSV = """ST1,20151231,TMAX,999,,,S,
ST1,20160101,TMAX,100,,,S,
ST1,20160101,TMAX,999,,,S,
ST1,20160101,TMIN,10,,,S,
ST1,20160101,PRCP,0,,,S,
ST1,20160102,TMAX,999,,X,S,
ST1,20160102,TMIN,30,,,S,
ST1,20160103,SNOW,999,,,S,
ST1,20171231,TMAX,300,,,S,
ST1,20171231,PRCP,40,,,S,
ST1,20180101,TMAX,999,,,S,
ST2,20160601,TMAX,250,,,S,
ST2,20160601,TMIN,150,,,S,
ST2,20170601,TMAX,270,,,S,
ST3,20160601,TMAX,200,,,S,
ST9,20160601,TMAX,999,,,S,
NULL,20160601,TMAX,999,,,S,
ST1,20160231,TMIN,5,,,S,
ST1,20160104,TMAX,notanumber,,,S,
ST1,20160105
"""


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_hand_worked_extract_and_summary(spark, scratch):
    stations = _write(os.path.join(scratch, "stations.csv"), STATIONS_CSV)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    _write(os.path.join(raw, "part-0.csv"), OBSERVATIONS_CSV)
    daily_dir = os.path.join(scratch, "daily")
    extract.run_extract(spark, raw, stations, daily_dir)
    daily = read_daily_json(spark, daily_dir)
    rows = daily.collect()
    assert all(r.tmax != 999 for r in rows)
    # The unreadable value leaves an all-NULL day for 20160104; the short
    # line has no element and is dropped.
    assert len([r for r in rows if r.date is not None]) == 9
    # 20160231 is no calendar day: its row stays, with a NULL date.
    assert len([r for r in rows if r.date is None]) == 1
    out = summary.run_city_summary(spark, daily_dir, os.path.join(scratch, "summary"))
    got = {r.city: r for r in out.collect()}
    assert set(got) == {"Alpha", "Beta", "Gamma"}
    for name in ("Beta", "Gamma"):
        r = got[name]
        assert (r.avg_tmax_2016, r.avg_tmin_2016, r.avg_prcp_2016) == (250.0, 150.0, None)
        assert (r.avg_tmax_2017, r.avg_tmin_2017, r.avg_prcp_2017) == (270.0, 150.0, None)


def test_hand_worked_summary_without_bad_lines(spark, scratch):
    stations = _write(os.path.join(scratch, "stations.csv"), STATIONS_CSV)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    _write(os.path.join(raw, "part-0.csv"), "\n".join(OBSERVATIONS_CSV.splitlines()[:17]) + "\n")
    daily_dir = os.path.join(scratch, "daily")
    extract.run_extract(spark, raw, stations, daily_dir)
    assert read_daily_json(spark, daily_dir).count() == 8
    got = {r.city: r for r in summary.run_city_summary(spark, daily_dir, os.path.join(scratch, "s")).collect()}
    a = got["Alpha"]
    assert (a.avg_tmax_2016, a.avg_tmin_2016, a.avg_prcp_2016) == (150.0, 20.0, 10.0)
    assert (a.avg_tmax_2017, a.avg_tmin_2017, a.avg_prcp_2017) == (300.0, 20.0, 40.0)


def test_empty_input_keeps_schema(spark):
    obs = spark.read.parquet(f"{sf_dir()}/observations.parquet").limit(0)
    cty = spark.read.parquet(f"{sf_dir()}/city_stations.parquet")
    daily = extract.build_daily(obs, cty)
    assert daily.count() == 0
    assert daily.columns == extract.DAILY_COLUMNS


def test_year_partitions_are_replaced_one_by_one(spark, scratch):
    daily = extract.daily_all_years(spark, sf_dir())
    path = os.path.join(scratch, "by_year")
    extract.write_daily_by_year(daily, path)
    before = spark.read.parquet(path).groupBy("year").count().collect()
    changed = daily.where(F.col("year") == 2016).withColumn("tmax", F.lit(-1))
    extract.write_daily_by_year(changed, path)
    after = spark.read.parquet(path)
    assert sorted(map(tuple, after.groupBy("year").count().collect())) == sorted(map(tuple, before))
    assert after.where(F.col("year") == 2016).agg(F.max("tmax")).first()[0] == -1
    assert after.where(F.col("year") == 2017).agg(F.max("tmax")).first()[0] != -1


def test_small_years_get_one_file_each(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "2010 + id % 8 AS year").repartition(16)
    write_partitioned_by_year(rows, scratch)
    files = [f for _, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert len(files) == 8 and spark.read.parquet(scratch).count() == 4000


def test_ingest_rerun_leaves_same_table(spark, scratch):
    raw = spark.read.parquet(f"{sf_dir('odd')}/observations.parquet")
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    readings.run_ingest(raw, clean, quarantine)
    first = sorted(map(str, spark.read.parquet(clean).collect()))
    readings.run_ingest(raw, clean, quarantine)
    assert sorted(map(str, spark.read.parquet(clean).collect())) == first
    assert spark.read.parquet(quarantine).count() == readings.observation_rejects(spark, sf_dir("odd")).count()
    assert len(first) == readings.ingest_observations(spark, sf_dir("odd")).count()


def test_deliveries_merge_idempotently(spark, scratch):
    raw = spark.read.parquet(f"{sf_dir()}/observations.parquet")
    t = F.unix_micros("received_at")
    cut = raw.select(F.percentile_approx(t, 0.5)).first()[0]
    table = os.path.join(scratch, "current")
    readings.apply_delivery(spark, table, raw.where(t <= cut))
    readings.apply_delivery(spark, table, raw.where(t > cut))
    again = readings.apply_delivery(spark, table, raw.where(t > cut))
    expected = readings.latest_readings(spark, sf_dir())
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, again.collect())) == sorted(map(key, expected.collect()))


def test_city_list_csv_job(spark, scratch):
    stations = _write(os.path.join(scratch, "stations.csv"), STATIONS_CSV + STATIONS_CSV.splitlines()[0] + "\n")
    out = cities.run_load_city_list(spark, stations, os.path.join(scratch, "cities"))
    rows = out.collect()
    assert len(rows) == 6
    by_city = {r.city: r for r in rows}
    assert by_city["Delta"].station is None and by_city["Echo"].station is None
    assert by_city["Alpha"].has_station and not by_city["Echo"].has_station


def test_json_roundtrip_keeps_text_and_nulls(spark):
    d = sf_dir("odd")
    back = summary.daily_json_roundtrip(spark, d)
    src = spark.read.parquet(f"{d}/daily_readings.parquet")
    assert back.count() == src.count()
    assert back.exceptAll(src.select(*back.columns)).count() == 0
    assert back.where(F.col("country").startswith(" ")).count() == src.where(
        F.col("country").startswith(" ")).count()
    assert back.where(F.col("date") == dt.date(2016, 1, 1)).count() == src.where(
        F.col("date") == dt.date(2016, 1, 1)).count()


def test_csv_keeps_quotes_and_commas(spark, scratch):
    from meteoscope.sources import readers, writers
    rows = [('A "B", C', "X", 5, "QXH00000001", None), ("plain", "Y", None, None, None)]
    cities = spark.createDataFrame(rows, "city string, country string, num_visitors int, station string, station_2 string")
    writers.write_csv(cities, f"{scratch}/cities")
    assert sorted(readers.read_city_list_csv(spark, f"{scratch}/cities").collect()) == sorted(cities.collect())


def test_summary_keeps_a_measure_without_values(spark, scratch):
    from meteoscope.plans import hypothesis
    with open(f"{scratch}/summary.json", "w", encoding="utf-8") as out:
        for i in range(9):
            out.write(f'{{"station":"s{i}","city":"c{i}","country":"x","num_visitors":{i * i},'
                      f'"avg_tmax_2016":{i}.5,"avg_tmin_2016":{i},"avg_tmax_2017":{i},"avg_tmin_2017":1.{i}}}\n')
    rows = hypothesis.run_hypothesis_report(spark, f"{scratch}/summary.json", f"{scratch}/report").collect()
    assert all(r.element != "PRCP" or not r.n for r in rows)


def test_ids_with_a_line_break_are_rejected(spark):
    from pyspark.sql import functions as F
    from meteoscope.functions.text import is_element_code, is_station_id
    row = spark.range(1).select(*[f(F.lit(t)) for f, t in (
        (is_station_id, "QXH00000001"), (is_station_id, "QXH00000001\n"),
        (is_element_code, "TMAX"), (is_element_code, "TMAX\n"))]).first()
    assert list(row) == [True, False, True, False]


def test_a_delivery_is_known_by_its_lines(spark, scratch):
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/observations.parquet").limit(300)
    first = readings.apply_delivery(spark, f"{scratch}/t", raw)
    again = readings.apply_delivery(spark, f"{scratch}/t", raw.repartition(5))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    more = raw.withColumn("observation", F.lit("ZZZZ"))
    assert readings.apply_delivery(spark, f"{scratch}/t", more).count() > first.count()
