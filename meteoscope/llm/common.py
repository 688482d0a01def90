"""Shared pieces: staged tables, Arrow mapping over texts, hot-safe cells and
connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoscope.session import staged

# A word is a run of characters other than ASCII white space; ``bytes.split``
# without arguments cuts UTF-8 text at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def join_facts(docs: DataFrame, facts: DataFrame, how: str, broadcast_bytes: int = 1 << 24) -> DataFrame:
    """Join ``facts``, a staged table with one row per document, to the texts by
    ``doc_id``: broadcast up to ``broadcast_bytes``, beyond that by a shuffle of
    both. Lists count by their length."""
    lists = [F.coalesce(F.size(f.name), F.lit(0)) for f in facts.schema if isinstance(f.dataType, T.ArrayType)]
    width = sum((8 * size for size in lists), F.lit(16 + 8 * len(facts.columns)))
    size = facts.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0]
    return docs.join(F.broadcast(facts) if size <= broadcast_bytes else facts, "doc_id", how)


ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}


def extended(schema: T.StructType, ddl: str) -> T.StructType:
    """``schema`` with more columns, written as in ``CREATE TABLE``."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(ddl).fields])


def map_texts(docs: DataFrame, row: Callable[[bytes], tuple], made: dict[str, str],
              keep: Iterable[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Apply ``row`` to the UTF-8 bytes of each text (NULL reads as empty).

    The result has the ``keep`` columns, unchanged, and the columns ``made``
    (name to type), one value of the returned tuple each.
    """
    keep, arrow = list(keep), [ARROW[t] for t in made.values()]
    source = docs.select(*keep, F.col(text).cast("binary").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(t or b"") for t in batch.column(len(keep)).to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(made)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *map(pa.array, columns, arrow)], [*keep, *made])

    return source.mapInArrow(run, extended(
        docs.select(*keep).schema, ", ".join(f"{name} {kind}" for name, kind in made.items())))


def finite(vector: str) -> Column:
    """Whether an array of numbers is not NULL and holds only finite ones."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def in_cells(df: DataFrame, sizes: DataFrame, key: str, member: Column, block: int) -> DataFrame:
    """Deal the rows of each key to cells of at most about ``2 * block`` rows.

    ``sizes`` has the keys to keep with their row count ``n``. A key of up to
    ``block`` rows is one cell. A larger one is cut into blocks by a hash of
    ``member`` and each block, and each pair of blocks, is a cell: any two rows
    of a key meet, while no task holds a whole hot key. Adds ``cell``, ``own``
    (the row's block) and ``cross`` (the cell pairs two blocks).

    The join is a merge join: Spark takes rows made by ``explode`` for far fewer
    than they are and would otherwise broadcast them, through the driver's memory.
    """
    blocks = F.ceil(F.col("n") / block).cast("long")
    return (df.join(sizes.hint("merge"), key)
            .withColumn("own", F.pmod(F.xxhash64(member), blocks))
            .withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("own", "__other"),
                                           F.greatest("own", "__other")))
            .withColumn("cross", F.col("own") != F.col("__other"))
            .drop("__other", "n"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no value of it is
    spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.count_nonzero(keys != keys[-1]))
        if held and not cut and held[-1].column(0)[0].as_py() == keys[0]:
            held.append(batch)
            continue
        if whole := [*held, *[batch.slice(0, cut)] * bool(cut)]:
            yield pa.Table.from_batches(whole)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes of ``u -> v`` links with several roots, or with a root while they
    are one themselves."""
    ends = edges.selectExpr("u AS node", "1L AS up", "0L AS down").union(
        edges.selectExpr("v", "0L", "1L"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 OR up = 1 AND down = 1")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns. Rounds of large-star and small-star steps
    (every neighbour is re-linked to the smallest one seen) go on until each
    node is linked to one root only and no root is linked on. Only joins and
    aggregates over links are used, and each round is written to the work
    folder. Returns ``node`` and ``root``, one row per node; a node that is its
    own root has no row.
    """
    a, b = links.columns
    edges = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                   "links")
    while not _unsettled(edges).isEmpty():
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(large.join(low, "u")
                       .select(F.when(F.col("v") == F.col("m"), F.col("u"))
                               .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                       .distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
