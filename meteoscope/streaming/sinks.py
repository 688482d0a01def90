"""Streaming sources and sinks.

``upsert_log`` keeps a keyed result current without a table format: each
micro-batch writes the rows it changed into its own ``batch_id=<n>`` folder,
overwriting that folder, so a batch replayed after a restart rewrites the
same rows and nothing is counted twice. Readers take, per key, the rows of
the highest batch that touched it. ``compact_upsert_log`` writes the current
table as a base snapshot so that readers scan only the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoscope.schemas import LANDED_OBSERVATION_SCHEMA
from meteoscope.sources.readers import read_if_written


def read_landing(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Raw reading files (parquet, with arrival time) as a stream, oldest
    files first, a bounded number per micro-batch."""
    return (spark.readStream.schema(LANDED_OBSERVATION_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_glob))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (spills to local disk) with
    changelog checkpointing, so each batch uploads only the keys it changed,
    unless the session already chose a provider. Keys aren't counted, as that
    takes another lookup per write."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def upsert_batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's changed rows to
    ``<path>/batch_id=<id>``; replays overwrite the same folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id:012d}")
    return write


def _latest_base(spark: SparkSession, path: str) -> int | None:
    log = read_if_written(spark, f"{path}/_base_log")
    return None if log is None else log.agg(F.max("upto")).first()[0]


def _log_rows(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame:
    """Rows of the newest base snapshot (as batch ``upto``) and of every
    batch after it; older batch folders are skipped by partition pruning,
    and so are those from batch ``before`` on."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    upto = _latest_base(spark, path)
    log = reader.parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if upto is None:
        return log
    base = spark.read.parquet(f"{path}/_base/upto={upto:012d}").withColumn("batch_id", F.lit(upto))
    return base.unionByName(log.where(F.col("batch_id") > upto))


def read_upserted(spark: SparkSession, path: str, key: Sequence[str], schema=None,
                  some: Callable[[DataFrame], DataFrame] = lambda log: log, before: int | None = None) -> DataFrame:
    """The current table of an upsert log: per key, the rows written by the
    latest batch that touched the key (several rows when one key fans out,
    as a station-day does to its cities). ``some`` picks keys in the log, so
    that the others aren't read. A batch that reads its own log names itself in
    ``before``, so that a replay doesn't read the folder that it overwrites."""
    log = some(_log_rows(spark, path, schema, before))
    w = Window.partitionBy(*key)
    latest = log.withColumn("_last", F.max("batch_id").over(w))
    return latest.where(F.col("batch_id") == F.col("_last")).drop("batch_id", "_last")


def compact_upsert_log(spark: SparkSession, path: str, key: Sequence[str]) -> int:
    """Write the current table of an upsert log as a base snapshot covering
    every batch so far, then record it; later reads start from the snapshot
    and scan only newer batches. Safe while the stream keeps writing: a
    batch committed during compaction has a higher id and is read on top.
    Returns the batch id the snapshot covers."""
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    snapshot = _log_rows(spark, path).where(F.col("batch_id") <= upto)
    w = Window.partitionBy(*key)
    current = (snapshot.withColumn("_last", F.max("batch_id").over(w))
               .where(F.col("batch_id") == F.col("_last")).drop("batch_id", "_last"))
    current.write.mode("overwrite").parquet(f"{path}/_base/upto={upto:012d}")
    spark.createDataFrame([(int(upto),)], "upto long").write.mode("append").parquet(f"{path}/_base_log")
    return int(upto)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop;
    raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
