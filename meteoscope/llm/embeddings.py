"""Near-duplicate vectors by collision counting over sorted projections.

Vectors are projected on many random lines. Two vectors collide on a line if
one lies in a window around the other there; close vectors collide on most
lines. Pairs with enough collisions are verified by their cosine. The number
asked for follows from the recall wanted at the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import connected_components, in_cells, staged, whole_groups


def least_collisions(threshold: float, lines: int, window: float, recall: float) -> int:
    """The largest count that pairs at ``threshold`` reach with ``recall``.

    The positions of two unit vectors at cosine c on a random Gaussian line
    differ by a normal variable of deviation sqrt(2 - 2c), so the number of
    collisions is binomial.
    """
    p = erf(window / sqrt(2 - 2 * threshold) / sqrt(2)) if threshold < 1 else 1.0
    reached = 0.0
    for k in range(lines, 0, -1):
        reached += comb(lines, k) * p ** k * (1 - p) ** (lines - k)
        if reached >= recall:
            return k
    return 0


def grouping(rows: Column, block: int, threshold: float, recall: float) -> tuple[Column, Column]:
    """How many lines part a label of ``rows`` vectors into groups of about
    ``block``, and in how many rounds a pair at ``threshold`` meets with ``recall``.

    A line parts two vectors with the share that their angle has of a half-turn.
    Where so many rounds cost more than all pairs do, there is one group.
    """
    lines = F.ceil(F.log2(F.greatest(rows / block, F.lit(1.0))))
    together = F.pow(F.lit(1 - acos(min(threshold, 1.0)) / pi), lines)
    rounds = F.greatest(F.lit(1), F.ceil(log(1 - recall) / F.log(1 - together)))
    worth = (lines > 0) & (rounds < F.pow(F.lit(2), lines))
    return (F.when(worth, lines).otherwise(0).cast("int"), F.when(worth, rounds).otherwise(1).cast("int"))


@lru_cache(64)
def _planes(size: int, lines: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, lines))


def _grouped(seed: int, names: list[str]):
    """Add the group of each vector in every round; see ``grouping``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = []
            for x, lines, rounds in zip(*(batch.column(c) for c in ("embedding", "lines", "rounds"))):
                x, lines, rounds = x.values.to_numpy().astype(float), lines.as_py(), rounds.as_py()
                side = x / np.abs(x).max() @ _planes(len(x), lines * rounds, seed) > 0
                groups.append(side.reshape(rounds, lines) @ (1 << np.arange(lines)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(groups, pa.list_(pa.int64()))], [*names, "groups"])
    return run


def collisions(queries: np.ndarray, points: np.ndarray, window: float) -> np.ndarray:
    """For each query and point, on how many lines (columns) the point lies in
    the window centred on the query."""
    count = np.zeros((len(queries), len(points)), np.uint8)
    for q, p in zip(queries.T, points.T):
        order = np.argsort(p, kind="stable")
        rank = np.empty(len(p), np.uint32)
        rank[order] = np.arange(len(p), dtype=np.uint32)
        low = np.searchsorted(p, q - window, "left", sorter=order).astype(np.uint32)
        high = np.searchsorted(p, q + window, "right", sorter=order).astype(np.uint32)
        count += (rank - low[:, None]) < (high - low)[:, None]  # wraps below the window
    return count


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` nodes that each one reaches over the links ``a, b``."""
    root = np.arange(n)
    while (root[a] != root[b]).any() or (root[root] != root).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    return root


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, lines: int = 32,
                           window: float = 0.5, recall: float = 0.999, block: int = 2048,
                           seed: int = 42) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are not read. Returns one row per row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable,
    itself included) and ``kept`` (it is that one). A NULL label, a NULL, empty
    or zero vector and one with NULL or non-finite components link with
    nothing, nor do vectors of unequal length. Equal vectors are compared once
    and counted by their number.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("__usable"))
    good = rows.where("__usable")
    classes = staged(good.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("label", F.size("embedding"))), "vector-classes")
    lines_apart, rounds = grouping(F.count("*"), block, threshold, recall)
    labels = classes.groupBy("key").agg(lines_apart.alias("lines"), rounds.alias("rounds"))
    names = ["key", "id", "copies", "embedding"]
    grouped = classes.select(*names).join(labels, "key").mapInArrow(
        _grouped(seed + 1, names), f"key long, id long, copies long, "
                                   f"embedding {classes.schema['embedding'].dataType.simpleString()}, groups array<long>")
    grouped = staged(grouped, "vector-groups").select("*", F.posexplode("groups").alias("round", "group")).withColumn(
        "key", F.xxhash64("key", "round", "group"))
    sizes = grouped.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    cells = in_cells(grouped, sizes, "key", F.col("id"), block).select(
        "cell", "id", "copies", "own", "cross", "embedding", "groups", "round")
    need = least_collisions(threshold, lines, window, recall)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            cell = table.column(0).to_numpy()
            bounds = np.flatnonzero(np.diff(cell, prepend=~cell[0], append=~cell[-1]))
            for s, e in zip(bounds[:-1], bounds[1:]):
                ids, copies, own, cross = (c.to_numpy() for c in table.slice(s, e - s).columns[1:5])
                x, groups = (c.combine_chunks().flatten().to_numpy().reshape(e - s, -1)
                             for c in table.slice(s, e - s).columns[5:7])
                x, done = x.astype(float), table.column(7)[s].as_py()
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                at = x @ np.random.default_rng(seed).standard_normal((x.shape[1], lines))
                left = np.flatnonzero(own == own.min())
                right = np.flatnonzero(own != own.min()) if cross[0] else left
                i, j = np.nonzero(collisions(at[left], at[right], window) >= need)
                i, j = left[i], right[j]
                if not cross[0]:
                    i, j = i[i < j], j[i < j]
                close = np.concatenate([np.empty(0, bool), *(
                    (x[i[k:k + 65536]] * x[j[k:k + 65536]]).sum(axis=1) >= threshold
                    for k in range(0, len(i), 65536))])
                i, j = i[close], j[close]
                new = (groups[i, :done] != groups[j, :done]).all(axis=1)  # did not meet before
                i, j = i[new], j[new]
                links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids)))
                root, linked = _roots(i, j, len(ids)), links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[linked], ids[root][linked],
                                           links[linked].astype(np.int64))], ["id", "near", "links"])

    found = staged(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, "id long, near long, links long"), "vector-links")
    roots = connected_components(found.select("id", "near"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counts, "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "embedding", F.coalesce("root", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT __usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored vectors."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
