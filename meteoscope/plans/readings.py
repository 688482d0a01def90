"""Queries over the raw readings: the station-day table and its calendar
views, validation, re-deliveries, and profiles of skew and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions.dates import utc_date
from meteoscope.operators import calendar, deliveries, profiling, validation
from meteoscope.operators.filters import usable_readings
from meteoscope.operators.reshape import pivot_all_element_codes
from meteoscope.operators.reshape import station_day_pivot as pivot_days
from meteoscope.session import output_dir
from meteoscope.sources.readers import read_if_written, read_table
from meteoscope.sources.writers import write_partitioned_by_year


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def station_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-passed readings of every year as one row per station and day."""
    return pivot_days(_obs(spark, data_dir)).select("station", "date", "tmax", "tmin", "prcp")


def element_pivot_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day rows with a column for every element code that occurs."""
    return pivot_all_element_codes(_obs(spark, data_dir))


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day maximum temperature against the station's monthly normal."""
    return calendar.temperature_anomalies(pivot_days(_obs(spark, data_dir)))


def rolling_week_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean of daily maximum temperature."""
    return calendar.rolling_mean_tmax(pivot_days(_obs(spark, data_dir)), 7)


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreported days of 2016-2017 per reporting station, and the longest gap."""
    return calendar.missing_days(pivot_days(_obs(spark, data_dir)))


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature means and precipitation totals per station."""
    return calendar.monthly_climate(pivot_days(_obs(spark, data_dir)))


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's days with a usable reading, per station and element."""
    lines = usable_readings(_obs(spark, data_dir).select(
        "station", "date", "observation", "value", "qflag")).where(F.col("value").isNotNull())
    return calendar.year_coverage(lines).select(
        "station", "year", "element", "days_reported", "days_in_year", "coverage")


def temperature_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose minimum temperature exceeds the maximum."""
    return calendar.temperature_inconsistencies(pivot_days(_obs(spark, data_dir)))


def station_element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and amount of quality-passed data per station and element code."""
    return profiling.element_inventory(_obs(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-passed lines with a sentinel or physically implausible value."""
    return profiling.out_of_range_readings(_obs(spark, data_dir))


def quality_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per element and quality flag, with their share of the element."""
    return profiling.quality_flag_profile(_obs(spark, data_dir))


def station_line_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stations with the most raw lines."""
    return profiling.station_line_skew(_obs(spark, data_dir), 20)


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least one percent of all raw lines."""
    return profiling.heavy_stations(_obs(spark, data_dir), 0.01)


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per day."""
    lines = usable_readings(_obs(spark, data_dir).select("station", "date", "observation", "qflag"))
    return profiling.distinct_stations_per_day(lines)


def approx_station_tmax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maximum per station."""
    lines = usable_readings(_obs(spark, data_dir).select(
        "station", "date", "observation", "value", "qflag"), ["TMAX"])
    return profiling.station_quantiles(lines.where(F.col("value").isNotNull()))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-passed keys delivered more than once, with their spread."""
    return deliveries.duplicate_readings(_obs(spark, data_dir))


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose value changed between deliveries."""
    return deliveries.reading_corrections(_obs(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery per station, day and element, computed directly."""
    return deliveries.latest_readings(_obs(spark, data_dir))


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table after merging the ``observations`` table in two
    deliveries: lines up to the mean arrival time start the table, later ones
    are merged into it, and the later ones once more, which changes nothing."""
    table, lines = output_dir(spark, "upsert_latest_readings", data_dir), _obs(spark, data_dir)
    arrived = F.unix_micros("received_at")
    middle = lines.agg(F.avg(arrived).cast("long")).first()[0] or 0
    later = lines.where(arrived > middle)
    apply_delivery(spark, table, lines.where(arrived <= middle))
    apply_delivery(spark, table, later)
    return apply_delivery(spark, table, later).select(
        *deliveries.KEY, "value", "qflag", "received_at", "n_deliveries")


def _ingested(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    out = output_dir(spark, "ingest", data_dir)
    run_ingest(_obs(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return f"{out}/clean", f"{out}/quarantine"


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid raw lines, typed: ingested into a clean table
    partitioned by year, in a fresh output folder of this job, and read back."""
    clean, _ = _ingested(spark, data_dir)
    return spark.read.parquet(clean).select(*validation.RAW_COLUMNS)


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid raw line with the first rule it breaks, as quarantined
    beside the clean table."""
    _, quarantine = _ingested(spark, data_dir)
    return spark.read.parquet(quarantine).select(*validation.RAW_COLUMNS, "reason")


def run_ingest(raw: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Batch ingestion: valid lines to a table partitioned by year of date,
    invalid lines to a quarantine folder beside it. Reruns on the same input
    replace the same partitions with the same rows."""
    clean = validation.valid_lines(raw).withColumn("year", F.year("date"))
    write_partitioned_by_year(clean, clean_dir, "year")
    rejects = validation.rejected_lines(raw).withColumn("arrival_day", utc_date("received_at"))
    (rejects.write.mode("overwrite").partitionBy("reason").parquet(quarantine_dir))


def read_current_readings(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current latest-readings table: the newest version the log names."""
    log = read_if_written(spark, f"{table_dir}/_log")
    if log is None:
        return None
    version = log.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_dir}/v={version:08d}")


def delivery_id(lines: DataFrame) -> str:
    """What a delivery holds, whatever its name and order: its line count and
    two sums over hashes of its lines."""
    columns = sorted(lines.columns)
    return "-".join(str(x) for x in lines.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")),
        F.sum(F.xxhash64(F.lit(1), *columns).cast("decimal(20,0)"))).first())


def apply_delivery(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge a delivery of raw lines into the current latest-readings table:
    changed keys take the better winner and add their deliveries, new keys
    are inserted. Each merge writes a new version folder and then records
    its version and the delivery's content in the table's log; a delivery
    with the same lines as one in the log is not applied again, and a merge
    interrupted before its log entry is simply redone."""
    log, content = read_if_written(spark, f"{table_dir}/_log"), delivery_id(lines)
    if log is not None and not log.where(F.col("delivery_id") == content).isEmpty():
        return read_current_readings(spark, table_dir)
    current = read_current_readings(spark, table_dir)
    merged = (deliveries.latest_readings(lines) if current is None
              else deliveries.merge_latest(current, lines))
    version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={version:08d}")
    (spark.createDataFrame([(version, content)], "version int, delivery_id string")
     .write.mode("append").parquet(f"{table_dir}/_log"))
    return read_current_readings(spark, table_dir)
