"""Nearest neighbours by inner product, over an index of pivot permutations.

A few of the vectors are pivots. Every vector is represented by the order in which
the pivots lie around it, and is posted in the lists of its nearest pivots. A query
visits the lists of its own nearest pivots, ranks their vectors by the footrule
distance of the two orders, and compares those within a bound by their real inner
products. How many lists are visited and the bound are fitted on a sample, so that
the wanted share of true neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.llm.common import finite, staged, whole_groups


class PivotOrders:
    """Ranks pivots around vectors.

    Stored vectors get one more entry that brings them all to the length
    ``longest``, and queries a zero. That leaves inner products as they are and
    makes the largest one the smallest angle, whatever the lengths.
    """

    def __init__(self, sample: np.ndarray, pivots: int, longest: float):
        self.longest = longest
        self.pivots = self.stored(sample[:pivots])

    def stored(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))])

    def asked(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])

    def ranks(self, placed: np.ndarray) -> np.ndarray:
        """Per vector and pivot, how many pivots are nearer."""
        order = np.argsort(-(placed @ self.pivots.T), axis=1, kind="stable")
        out = np.empty(order.shape, np.int16)
        np.put_along_axis(out, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
        return out


def inner_products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products that don't depend on a row's place among the others."""
    return (x * query).sum(axis=1)


def fitted_search(sample: np.ndarray, orders: PivotOrders, near: int, recall: float,
                  queries: int = 500) -> tuple[int, int]:
    """The number of nearest pivots to post and visit, and the largest footrule
    distance, with which ``queries`` rows of the sample each find ``recall`` of
    their ``near`` nearest other rows."""
    stored, asked = orders.ranks(orders.stored(sample)), orders.ranks(orders.asked(sample[:queries]))
    visits, distances = [], []
    for i, ranks in enumerate(asked):
        score = inner_products(sample, sample[i])
        score[i] = -np.inf
        best = np.argsort(-score, kind="stable")[:near]
        visits.append(np.maximum(stored[best], ranks).min(axis=1))
        distances.append(np.abs(stored[best] - ranks).sum(axis=1, dtype=np.int64))
    return (int(np.quantile(np.concatenate(visits), recall, method="higher")) + 1,
            int(np.quantile(np.concatenate(distances), recall, method="higher")))


def _found(orders: PivotOrders, bound: float, size: int, k: int):
    """The task that answers all queries of a list within that part of the list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            cells = table.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(cells, prepend=~cells[0], append=~cells[-1]))
            out = []
            for s, e in zip(cuts[:-1], cuts[1:]):
                asks, ids = (table.column(c).slice(s, e - s).to_numpy() for c in (1, 2))
                x = table.column(3).slice(s, e - s).combine_chunks().flatten().to_numpy().astype(float)
                x = x.reshape(-1, size)
                points, names = x[~asks], ids[~asks]
                posted = orders.ranks(orders.stored(points)).T.copy()  # one row per pivot
                for query, name, ranks in zip(x[asks], ids[asks], orders.ranks(orders.asked(x[asks]))):
                    near = np.flatnonzero(np.abs(posted - ranks[:, None]).sum(axis=0, dtype=np.int32) <= bound)
                    score = inner_products(points[near], query)
                    best = np.lexsort((names[near], -score))[:k + 1]
                    out.append((np.full(len(best), name), names[near][best], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query", "id", "score"])
    return run


def _search(points: DataFrame, queries: DataFrame, orders: PivotOrders, visited: int, bound: float,
            size: int, k: int) -> DataFrame:
    """For each query the ``k`` + 1 best points of each part of a list that it
    visits. With ``visited`` 0 all points are in one list, cut like any other."""
    def listed(asked: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(1).flatten().to_numpy().astype(float).reshape(-1, size)
                lists = np.zeros((len(x), 1), np.int64)
                if visited:
                    lists = np.nonzero(orders.ranks((orders.asked if asked else orders.stored)(x)) < visited)[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(lists.reshape(len(x), -1)), pa.list_(pa.int64()))],
                    ["id", "x", "lists"])
        return run

    rows = [df.select("id", "x").mapInArrow(listed(asked), f"id long, x {df.schema['x'].dataType.simpleString()}, "
                                            "lists array<long>").withColumn("asks", F.lit(asked))
            for df, asked in ((points, False), (queries, True))]
    posts = rows[0].union(rows[1]).select("asks", "id", "x", F.explode("lists").alias("list"))
    parts = posts.groupBy("list").agg(*[
        F.greatest(F.ceil(F.count_if(side) * size / 2_000_000), F.lit(1)).alias(name)
        for name, side in (("points", ~F.col("asks")), ("queries", F.col("asks")))])
    own, other = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b))
                  for a, b in (("queries", "points"), ("points", "queries")))
    cells = (posts.join(F.broadcast(parts), "list")  # a row per pivot
             .withColumn("mine", F.pmod(F.xxhash64("id"), own))
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
             .select(F.xxhash64("list", F.when(F.col("asks"), F.col("met")).otherwise(F.col("mine")),
                                F.when(F.col("asks"), F.col("mine")).otherwise(F.col("met"))).alias("cell"),
                     "asks", "id", "x"))
    return staged(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _found(orders, bound, size, k), "query long, id long, score double"), "found")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, pivots: int = 64,
                       recall: float = 0.98, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``vec_id`` ``every`` divides.

    ``vectors`` needs ``vec_id``, unique, and ``embedding``; other columns are not
    read. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``. NULL,
    empty and zero vectors, those with NULL or non-finite entries, and those whose
    length differs from the most common one take no part. A query for which the
    index finds fewer than ``k`` rows is compared with all of them.

    All rows are indexed, equal vectors once. Pivots and bounds are fitted on
    ``sample_rows`` rows, picked by a hash; ``recall`` is asked of the lists visited
    and of the footrule bound, each. Long lists are cut, so that no task holds more
    than about two million numbers of one, and queries visit all parts.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda c: c != 0)).select(
        "vec_id", F.col("embedding").alias("x"))
    common = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common.size
    usable = usable.where(F.size("x") == size)
    # Of equal vectors, no query needs more than the k + 1 first.
    place = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    classes = staged(usable.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("x").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "x"),
        "vector-classes")
    asking = staged(usable.where(F.col("vec_id") % every == 0).join(classes, "x").select(
        F.col("vec_id").alias("query_id"), F.col("id").alias("query")), "queries")
    queries = classes.join(asking.select(F.col("query").alias("id")).distinct(), "id", "left_semi")

    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c))
    rows, longest = classes.agg(F.count("*"), F.max(length)).first()
    sample = np.array([r.x for r in classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
                       .select("x").collect()], float)
    orders = PivotOrders(sample, pivots, longest)
    # The k nearest of all rows are as near as this many within the sample.
    visited, bound = fitted_search(sample, orders, -(-k * len(sample) // rows), recall)
    found = _search(classes, queries, orders, visited, bound, size, k)
    copies = classes.select("id", F.size("ids").alias("copies"))
    served = found.distinct().join(copies, "id").groupBy(F.col("query").alias("id")).agg(
        F.sum("copies").alias("n")).where(F.col("n") > k)
    short = staged(queries.join(served, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        found = found.union(_search(classes, short, orders, 0, np.inf, size, k))

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    near = (found.distinct().withColumn("place", best).where(F.col("place") <= k + 1)
            .join(classes.select("id", "ids"), "id")
            .select("query", F.explode("ids").alias("vec_id"), (-F.col("score")).alias("less"))
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("less", "vec_id"))).alias("near")))
    return (asking.join(near, "query")
            .select("query_id", F.posexplode(F.slice(F.filter(
                "near", lambda r: r.vec_id != F.col("query_id")), 1, k)).alias("at", "row"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", (-F.col("row.less")).alias("score")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored vector."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
