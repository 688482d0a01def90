"""Re-delivered readings: duplicates, corrections and the latest delivery.

The same station, day and element may arrive many times. Every aggregate
here is keyed by (station, date text, element) and uses only functions with
map-side partial aggregation (counts, distinct counts, minima and maxima of
packed keys or of a struct ordering), so a hot key re-delivered
thousands of times is collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["station", "date", "observation"]


def _key_present(df: DataFrame) -> DataFrame:
    return df.where(F.col("station").isNotNull() & F.col("date").isNotNull()
                    & F.col("observation").isNotNull())


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Quality-passed keys carried by more than one line, with the number of
    lines, of distinct values and the value range."""
    kept = _key_present(raw.select(*KEY, "value", "qflag").where(F.col("qflag").isNull()))
    return (kept.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("value").alias("n_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .where(F.col("n_lines") > 1))


# Packing (arrival time, value) into one exact decimal orders it like the
# pair: value + 2^31 fills the low 32 bits, arrival microseconds the rest.
_SHIFT = 2 ** 32
_OFFSET = 2 ** 31


def _packed(t: Column, v: Column) -> Column:
    shift = F.lit(_SHIFT).cast("decimal(38,0)")
    return t.cast("decimal(38,0)") * shift + v.cast("decimal(38,0)")


def _unpacked_value(key: Column) -> Column:
    return F.pmod(key, F.lit(_SHIFT).cast("decimal(38,0)")).cast("long")


def reading_corrections(raw: DataFrame) -> DataFrame:
    """Keys whose lines hold at least two distinct values, with the first and
    last delivered values (ties on arrival time: the smaller value).

    The first value is the minimum of (arrival, value) and the last the
    maximum of (arrival, -value), each packed into one decimal, so the
    aggregation keeps fixed-width buffers and runs hash-based with map-side
    partial aggregation."""
    kept = _key_present(raw.select(*KEY, "value", "received_at")).where(F.col("value").isNotNull())
    t = F.unix_micros("received_at")
    v = F.col("value").cast("long") + _OFFSET
    first_key = _packed(t, v)
    last_key = _packed(t, F.lit(_SHIFT - 1) - v)
    agg = (kept.groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.countDistinct("value").alias("n_values"),
                F.min(first_key).alias("_first"),
                F.max(last_key).alias("_last"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"))
           .where(F.col("n_values") >= 2))
    return agg.select(
        *KEY, "n_lines", "n_values",
        (_unpacked_value(F.col("_first")) - _OFFSET).cast("int").alias("first_value"),
        (F.lit(_SHIFT - 1) - _unpacked_value(F.col("_last")) - _OFFSET).cast("int").alias("last_value"),
        "first_received", "last_received")


def delivery_rank() -> Column:
    """Ordering of the lines of one key, smallest wins: latest arrival, then
    the smallest value with NULL last, then the smallest quality flag with
    NULL first."""
    return F.struct(
        (-F.unix_micros("received_at")).alias("t"),
        F.col("value").isNull().alias("value_missing"),
        F.coalesce(F.col("value"), F.lit(0)).alias("value"),
        F.col("qflag").isNotNull().alias("flag_set"),
        F.coalesce(F.col("qflag"), F.lit("")).alias("qflag"))


def _winner() -> list[Column]:
    """The winning line's value, quality flag and arrival time, read back from its
    smallest rank ``w``, so that aggregation buffers and state hold them once."""
    return [F.when(~F.col("w.value_missing"), F.col("w.value")).alias("value"),
            F.when(F.col("w.flag_set"), F.col("w.qflag")).alias("qflag"),
            F.timestamp_micros(-F.col("w.t")).alias("received_at")]


def latest_readings(raw: DataFrame) -> DataFrame:
    """One row per key: the winning line's value, quality flag and arrival
    time, and the number of lines (deliveries) of the key. The winner is
    kept even when its value is NULL or its flag is set: a later delivery
    may withdraw a reading."""
    kept = _key_present(raw.select(*KEY, "value", "qflag", "received_at"))
    return (kept.groupBy(*KEY)
            .agg(F.min(delivery_rank()).alias("w"), F.count(F.lit(1)).alias("n_deliveries"))
            .select(*KEY, *_winner(), "n_deliveries"))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a batch of raw lines into a current latest-readings table:
    changed keys take the better winner and add their deliveries, new keys
    are inserted. Both sides are reduced to one row per key first."""
    batch = latest_readings(incoming)
    both = current.select(*KEY, "value", "qflag", "received_at", "n_deliveries") \
        .unionByName(batch)
    return (both.groupBy(*KEY)
            .agg(F.min(delivery_rank()).alias("w"), F.sum("n_deliveries").alias("n_deliveries"))
            .select(*KEY, *_winner(), "n_deliveries"))
