"""Streaming jobs over arriving raw readings.

Each ``start_*`` function takes the stream of raw lines and a job folder,
starts the query (or queries) writing under ``<job>/out`` with checkpoints
under ``<job>/checkpoint``, and returns them. ``availableNow`` drains what
has landed and stops; a later start with the same folder resumes after the
last committed batch. Each ``read_*`` function returns the job's current
result from its sink.

Keyed aggregates run in update mode: the state store holds one running
aggregate per key and every micro-batch emits only the keys it changed,
which ``upsert_log`` merges by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from meteoscope.functions.dates import parse_compact_date, utc_date
from meteoscope.functions.text import is_station_id
from meteoscope.operators import deliveries, validation
from meteoscope.operators.dimension import broadcast_if_small, listed_cities
from meteoscope.operators.reshape import pivot_elements
from meteoscope.operators.summary import city_climate_summary
from meteoscope.sources.readers import read_if_written
from meteoscope.streaming.sinks import read_upserted, upsert_batch_writer, use_rocksdb_state

HOUR_MICROS = 3_600_000_000
LATE_MICROS, VERY_LATE_MICROS = 72 * HOUR_MICROS, 30 * 24 * HOUR_MICROS
EXTRACT_ELEMENTS = ("TMAX", "TMIN", "PRCP")


def _start(df: DataFrame, name: str, job: str, mode: str, writer=None, fmt: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{job}/checkpoint/{name}")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    if writer is not None:
        return w.foreachBatch(writer).start()
    return w.format(fmt).start(f"{job}/out/{name}")


# -- valid lines and quarantine ------------------------------------------------

def start_valid_readings(stream: DataFrame, job: str, available_now: bool = True) -> list[StreamingQuery]:
    """Distinct valid lines to a clean table, invalid lines with their reason
    to a quarantine sink, in whatever order lines arrive.

    Each micro-batch writes its own folder, so a replayed batch overwrites
    itself. It leaves out lines that other batches wrote; as exact repeats
    share their arrival time, only the arrival months in the batch are read. A
    month has one file per batch, or a few if it is large: with a folder per day,
    opening files takes longer than reading them.
    """
    path = f"{job}/out/valid"
    valid = stream.where(validation.reject_reason().isNull()).withColumn(
        "date", parse_compact_date("date")).withColumn(
        "arrival_month", F.trunc(utc_date("received_at"), "month"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.distinct()
        schema = StructType([*batch.schema.fields, StructField("batch_id", LongType())])
        written = read_if_written(batch.sparkSession, path, schema)
        if written is not None:
            months = [r[0] for r in batch.select("arrival_month").distinct().collect()]
            lines = lines.subtract(written.where(
                (F.col("batch_id") != batch_id) & F.col("arrival_month").isin(months)).drop("batch_id"))
        lines.hint("rebalance", "arrival_month").write.mode("overwrite").partitionBy("arrival_month").parquet(f"{path}/batch_id={batch_id:012d}")

    rejects = validation.rejected_lines(stream)
    return [_start(valid, "valid", job, "append", writer=write, available_now=available_now),
            _start(rejects, "quarantine", job, "append", fmt="parquet", available_now=available_now)]


def read_valid_readings(spark: SparkSession, job: str) -> DataFrame:
    return spark.read.parquet(f"{job}/out/valid").select(*validation.RAW_COLUMNS)


def read_quarantine(spark: SparkSession, job: str) -> DataFrame:
    return spark.read.parquet(f"{job}/out/quarantine")


# -- latest delivery per key -------------------------------------------------------

def start_latest_readings(stream: DataFrame, job: str, available_now: bool = True) -> StreamingQuery:
    """Current table of the latest delivery per station, date text and
    element: the state keeps the running winner and delivery count per
    key; a line older than the current winner never replaces it."""
    use_rocksdb_state(stream.sparkSession)
    latest = deliveries.latest_readings(stream)
    return _start(latest, "latest", job, "update",
                  writer=upsert_batch_writer(f"{job}/out/latest"), available_now=available_now)


def read_latest_readings(spark: SparkSession, job: str) -> DataFrame:
    return read_upserted(spark, f"{job}/out/latest", deliveries.KEY).select(
        *deliveries.KEY, "value", "qflag", "received_at", "n_deliveries")


# -- daily extract kept current --------------------------------------------------

def _listed_days(stream: DataFrame, dim: DataFrame, start: str, end: str) -> DataFrame:
    """Station-days of listed stations, a running minimum per element."""
    use_rocksdb_state(stream.sparkSession)
    lines = (stream.select("station", "date", "observation", "value", "qflag")
             .join(dim.select("station").distinct(), "station", "left_semi")
             .where(F.col("qflag").isNull() & F.col("observation").isin(*EXTRACT_ELEMENTS)
                    & (F.col("date") >= start) & (F.col("date") < end)))
    return pivot_elements(lines, keys=("station", "date")).withColumnRenamed("date", "date_text")


def start_extract_daily(stream: DataFrame, cities: DataFrame, job: str, start: str = "20160101",
                        end: str = "20180101", available_now: bool = True) -> StreamingQuery:
    """The wide daily extract kept current: station-day minima per element
    are running aggregates; each batch re-joins the station-days it revised
    to the (broadcast, size-checked) city list and upserts their rows."""
    dim, _ = broadcast_if_small(listed_cities(cities))
    days = _listed_days(stream, dim, start, end)

    def to_daily(batch: DataFrame) -> DataFrame:
        return (batch.join(dim, "station")
                .select("station", "date_text", "prcp", "tmax", "tmin",
                        parse_compact_date("date_text").alias("date"),
                        "city", "country", "num_visitors"))

    return _start(days, "daily", job, "update",
                  writer=upsert_batch_writer(f"{job}/out/daily", to_daily), available_now=available_now)


def read_extract_daily(spark: SparkSession, job: str) -> DataFrame:
    return read_upserted(spark, f"{job}/out/daily", ["station", "date_text"]).select(
        "station", "prcp", "tmax", "tmin", "date", "city", "country", "num_visitors")


# -- city summary kept current ------------------------------------------------------

def start_city_summary(stream: DataFrame, cities: DataFrame, job: str, start: str = "20160101",
                       end: str = "20180101", buckets: int = 64, available_now: bool = True) -> StreamingQuery:
    """The six-mean city summary kept current from new lines alone.

    The state holds each station-day's smallest value per element. A batch stores
    the days it revised, reads the stored days of the stations among them, one row
    a day, and stores the summary rows of these stations anew. Days lie in
    ``buckets`` of stations, one file each, so a batch with few stations opens few
    files. A batch replayed after a restart overwrites what it stored.
    """
    dim, _ = broadcast_if_small(listed_cities(cities))
    revised = _listed_days(stream, dim, start, end).withColumn(
        "bucket", F.pmod(F.xxhash64("station"), F.lit(buckets)).cast("int"))
    path, schema = f"{job}/out/summary_days", revised.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id:012d}"
        batch.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        spark = batch.sparkSession
        touched = spark.read.schema(schema).parquet(folder).select("station", "bucket").distinct()
        opened = [r.bucket for r in touched.select("bucket").distinct().collect()]
        if not opened:
            return
        days = read_upserted(
            spark, path, ["station", "date_text"], StructType([*schema.fields, StructField("batch_id", LongType())]),
            lambda log: log.where(F.col("bucket").isin(opened)).join(touched, ["station", "bucket"], "left_semi"))
        daily = days.withColumn("date", parse_compact_date("date_text")).join(dim, "station")
        city_climate_summary(daily).write.mode("overwrite").parquet(f"{job}/out/summary/batch_id={batch_id:012d}")

    return _start(revised, "summary", job, "update", writer=write, available_now=available_now)


def read_city_summary(spark: SparkSession, job: str) -> DataFrame:
    """The current summary; none of its rows ever vanishes."""
    return read_upserted(spark, f"{job}/out/summary", ["station"])


# -- stations that fall silent ------------------------------------------------------

def merged_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Join a station's spans that lie no more than ``gap`` apart. ``resumed`` is the
    start of the station's next span."""
    station = Window.partitionBy("station")
    by_start = station.orderBy("first", "last")
    before = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select("*", before.alias("before"), F.max("last").over(station).alias("end")).where(
        F.col("before").isNull() | (F.col("first") - F.col("before") > gap))
    return starts.select("station", "first", F.coalesce(F.lead("before").over(by_start), "end").alias("last"),
                         F.lead("first").over(by_start).alias("resumed"))


def start_silent_stations(stream: DataFrame, job: str, days: int = 30, available_now: bool = True) -> StreamingQuery:
    """An alarm for each station that sends no line for more than ``days`` days.

    The table of spans in which stations reported without such a gap is also the
    state. A batch reduces its lines to one span per station and ``days`` days, in
    which no gap fits, and merges these with the stored ones. The alarm is raised as
    soon as the lines of other stations show that the time has passed. Each batch
    stores all spans of the stations that changed, so a silence has one row, before
    and after it ends. Lines may come in any order, and a batch replayed after a
    restart overwrites what it stored. Station ids have 11 characters of A-Z and 0-9.
    """
    path, gap = f"{job}/out/silent", days * 24 * HOUR_MICROS
    schema = "station string, first long, last long, resumed long, silent boolean, batch_id long"
    # The lines of all other senders count as one more station: they move the clock too.
    lines = stream.select(F.when(is_station_id("station"), F.col("station")).alias("station"),
                          F.unix_micros("received_at").alias("at")).where("at IS NOT NULL")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("station", (F.col("at") - F.pmod("at", F.lit(gap))).alias("part")).agg(
            F.min("at").alias("first"), F.max("at").alias("last")).drop("part").persist()
        spans, stored = new, read_if_written(spark, path, schema)
        if stored is not None:
            stored = read_upserted(spark, path, ["station"], schema, before=batch_id)
            spans = stored.select(*new.columns).unionByName(new)
        now = spans.agg(F.max("last")).first()[0]
        if now is not None:
            silent = F.col("resumed").isNotNull() | (F.col("last") + gap < now)
            if stored is not None:
                overdue = stored.where(~F.col("silent") & (F.col("last") + gap < now)).select("station")
                changed = new.select("station").unionByName(overdue).distinct().withColumnRenamed("station", "other")
                spans = spans.join(changed, F.col("station").eqNullSafe(F.col("other")), "left_semi")
            merged_spans(spans, gap).withColumn("silent", silent).write.mode("overwrite").parquet(
                f"{path}/batch_id={batch_id:012d}")
        new.unpersist()

    return _start(lines, "silent", job, "append", writer=write, available_now=available_now)


def read_silent_stations(spark: SparkSession, job: str, days: int = 30) -> DataFrame:
    """One row per silence; ``resumed_at`` is NULL while it lasts."""
    rows = read_upserted(spark, f"{job}/out/silent", ["station"]).where("silent AND station IS NOT NULL")
    return rows.select("station", F.timestamp_micros("last").alias("last_received"),
                       F.timestamp_micros(F.col("last") + days * 24 * HOUR_MICROS).alias("alarm_at"),
                       F.timestamp_micros("resumed").alias("resumed_at"))


# -- monitors --------------------------------------------------------------------------

def start_late_arrivals(stream: DataFrame, job: str, available_now: bool = True) -> StreamingQuery:
    """Per UTC arrival day: lines, undated lines, and lines arriving more than
    72 hours or 30 days after their observation day; counts are emitted as
    they change and no line is dropped for lateness."""
    day = parse_compact_date("date")
    lateness = F.unix_micros("received_at") - F.unix_date(day).cast("long") * (24 * HOUR_MICROS)
    counts = (stream.select(utc_date("received_at").alias("arrival_day"),
                            day.isNotNull().alias("dated"), lateness.alias("late_by"))
              .groupBy("arrival_day")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count(F.when(~F.col("dated"), 1)).alias("n_undated"),
                   F.count(F.when(F.col("dated") & (F.col("late_by") > LATE_MICROS), 1)).alias("n_late"),
                   F.count(F.when(F.col("dated") & (F.col("late_by") > VERY_LATE_MICROS), 1)).alias("n_very_late")))
    return _start(counts, "late", job, "update",
                  writer=upsert_batch_writer(f"{job}/out/late"), available_now=available_now)


def read_late_arrivals(spark: SparkSession, job: str) -> DataFrame:
    return read_upserted(spark, f"{job}/out/late", ["arrival_day"]).select(
        "arrival_day", "n_lines", "n_undated", "n_late", "n_very_late")


def start_hourly_arrivals(stream: DataFrame, job: str, available_now: bool = True) -> StreamingQuery:
    """Hourly tumbling windows of arrival time. Each micro-batch writes its own
    counts per hour and station, which are added up on read: no state is kept
    and no line is too late to count."""
    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "station").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count("qflag").alias("n_flagged"))

    return _start(stream.select("received_at", "station", "qflag"), "hourly", job, "append",
                  writer=upsert_batch_writer(f"{job}/out/hourly", count), available_now=available_now)


def read_hourly_arrivals(spark: SparkSession, job: str) -> DataFrame:
    """Lines, distinct stations and flagged lines per hour."""
    stations = (spark.read.parquet(f"{job}/out/hourly").groupBy("window_start", "station")
                .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_flagged").alias("n_flagged")))
    return stations.groupBy("window_start").agg(
        F.sum("n_lines").alias("n_lines"), F.count("station").alias("n_stations"),
        F.sum("n_flagged").alias("n_flagged"))


def start_station_element_means(stream: DataFrame, job: str, available_now: bool = True) -> StreamingQuery:
    """Running count, mean, minimum and maximum of quality-passed values per
    station and element code."""
    lines = (stream.where(F.col("qflag").isNull() & F.col("station").isNotNull()
                          & F.col("observation").isNotNull() & F.col("value").isNotNull()
                          & parse_compact_date("date").isNotNull()))
    agg = lines.groupBy("station", "observation").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return _start(agg, "means", job, "update",
                  writer=upsert_batch_writer(f"{job}/out/means"), available_now=available_now)


def read_station_element_means(spark: SparkSession, job: str) -> DataFrame:
    return read_upserted(spark, f"{job}/out/means", ["station", "observation"]).select(
        "station", "observation", "n_values", "mean_value", "min_value", "max_value")


def start_rejects_by_reason(stream: DataFrame, job: str, available_now: bool = True) -> StreamingQuery:
    """Running count of invalid lines per UTC arrival day and first rule broken."""
    rejects = validation.rejected_lines(stream)
    agg = (rejects.groupBy(utc_date("received_at").alias("arrival_day"), "reason")
           .agg(F.count(F.lit(1)).alias("n_lines")))
    return _start(agg, "rejects", job, "update",
                  writer=upsert_batch_writer(f"{job}/out/rejects"), available_now=available_now)


def read_rejects_by_reason(spark: SparkSession, job: str) -> DataFrame:
    return read_upserted(spark, f"{job}/out/rejects", ["arrival_day", "reason"]).select(
        "arrival_day", "reason", "n_lines")
