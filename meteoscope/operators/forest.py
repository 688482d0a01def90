"""A random forest regressor for any number of rows.

Features are cut into a few dozen bins, so all rows fall into a bounded grid of
cells, and a tree needs only the weight and the sum of labels of each cell. One
pass over the rows brings them together; the trees then grow side by side, one
group of cells each, whose size doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.session import staged


def rounded(feature: str) -> Column:
    """A feature to 9 decimals, as a mean's last digits depend on the order of summing."""
    return F.round(F.col(feature).cast("double"), 9)


def moments(rows: DataFrame, features: Sequence[str]) -> list[tuple[float | None, float]]:
    """Mean and population deviation (1 when that is 0) of each feature, from one
    aggregate; the mean is None without rows."""
    row = rows.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    return [(mean, deviation or 1.0) for mean, deviation in zip(row[::2], row[1::2])]


def cuts(rows: DataFrame, features: Sequence[str], max_bins: int) -> list[list[float]]:
    """Where each feature is cut into at most ``max_bins`` bins: at each of its
    values if they are that few, else at quantiles of all rows."""
    at = [i / max_bins for i in range(1, max_bins)]
    quantiles = rows.agg(*[F.percentile(c, at) for c in features]).first()
    out = []
    for c, found in zip(features, quantiles):
        values = [r[0] for r in rows.select(c).distinct().limit(max_bins + 1).collect()]
        out.append(sorted(values)[1:] if len(values) <= max_bins else sorted(set(found)))
    return out


def grow(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, max_depth: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Grow one regression tree over all cells of a grid, level by level.

    ``bins`` has a row of bin numbers per feature, ``weight`` and ``total`` the
    rows and the sum of labels in each cell. A node is split where that lowers
    the squared error most. Returns the tree's depth, its number of nodes, how
    much the error fell by each feature, and the prediction in each cell.
    """
    width, values, fell = int(bins.max()) + 1, np.zeros(len(weight)), np.zeros(len(bins))
    cells, node, n, nodes, depth = np.arange(len(weight)), np.zeros(len(weight), np.int64), 1, 1, 0
    while True:
        w, s = np.bincount(node, weight[cells], n), np.bincount(node, total[cells], n)
        values[cells] = (s / w)[node]
        if depth == max_depth:
            break
        gains = []
        for b in bins:
            at = node * width + b[cells]
            left, sums = (np.bincount(at, x[cells], n * width).reshape(n, width).cumsum(1) for x in (weight, total))
            right, both = w[:, None] - left, (left > 0) & (left < w[:, None])
            gains.append(np.where(both, sums ** 2 / np.where(both, left, 1)
                                  + (s[:, None] - sums) ** 2 / np.where(both, right, 1) - (s ** 2 / w)[:, None], 0))
        gains = np.concatenate(gains, axis=1)
        best = gains.argmax(axis=1)
        gain = gains[np.arange(n), best]
        split = gain > 1e-12 * s ** 2 / w  # less is rounding
        if not split.any():
            break
        fell += np.bincount(best[split] // width, gain[split], len(bins))
        going = split[node]
        cells, node = cells[going], node[going]
        beyond = bins[best[node] // width, cells] > best[node] % width
        node, n = 2 * (np.cumsum(split) - 1)[node] + beyond, 2 * int(split.sum())
        nodes, depth = nodes + n, depth + 1
    return depth, nodes, fell, values


class Forest:
    """Scaling and trees as one model of unscaled features.

    ``scaling`` has one row per feature: its name, mean, deviation and the cuts of
    the scaled feature. ``trees`` has one row per tree: its depth, number of nodes,
    share of each feature in the fall of the error, and prediction in each cell.
    """

    def __init__(self, scaling: DataFrame, trees: DataFrame):
        self.scaling, self.trees = scaling, trees

    @cached_property
    def _features(self) -> list:
        return self.scaling.orderBy("place").collect()

    @cached_property
    def _predictions(self) -> DataFrame:
        """The trees' mean in each cell; trees are added in their order."""
        trees = [np.array(r[0]) for r in self.trees.orderBy("tree").select("predictions").toLocalIterator()]
        mean = sum(trees) / len(trees)
        return self.trees.sparkSession.createDataFrame(
            list(enumerate(mean.tolist())), "__cell int, prediction double")

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``, NULL where a feature is."""
        return rows.withColumn("__cell", cell(self._features)).join(
            F.broadcast(self._predictions), "__cell", "left").drop("__cell")

    def importances(self) -> list[float]:
        """Each feature's share, averaged over the trees that split and scaled to sum
        to 1; all 0 if none does."""
        mean = np.array([r[0] for r in self.trees.orderBy("tree").select("shares").collect()]).mean(axis=0)
        return (mean / (mean.sum() or 1.0)).tolist()

    def save(self, path: str) -> None:
        self.scaling.write.parquet(f"{path}/scaling")
        self.trees.write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        return cls(spark.read.parquet(f"{path}/scaling"), spark.read.parquet(f"{path}/trees"))


def cell(features: Sequence) -> Column:
    """The number of a row's cell: its bins as digits, the last feature's lowest."""
    out = F.lit(0)
    for f in features:
        z = (rounded(f.feature) - f.mean) / f.deviation
        out = out * (len(f.cuts) + 1) + sum(((z >= c).cast("int") for c in f.cuts), F.when(z.isNotNull(), 0))
    return out


def fit(train: DataFrame, features: Sequence[str], label: str, num_trees: int = 100, max_depth: int = 15,
        seed: int = 42, max_bins: int = 32) -> Forest:
    """Fit scaling and trees on ``train``, every feature tried at each split.

    Each tree sees each row as often as a Poisson law of mean 1 says (a bootstrap
    sample), or once if its sample would be empty. Rows of one cell and label count
    together: the sum of their draws is one draw for their number. The seed and the rows alone decide the draws, so the same rows
    give the same forest however they are spread.
    """
    spark = train.sparkSession
    rows = train.select(*[rounded(c).alias(c) for c in features], F.col(label).cast("double").alias("label"))
    scaling = staged(spark.createDataFrame(
        [(i, c, mean, deviation, [(x - mean) / deviation for x in at]) for i, (c, (mean, deviation), at) in
         enumerate(zip(features, moments(rows, features), cuts(rows, features, max_bins)))],
        "place int, feature string, mean double, deviation double, cuts array<double>").coalesce(1), "scaling")
    known = scaling.orderBy("place").collect()
    shape = tuple(len(f.cuts) + 1 for f in known)
    n, base = rows.agg(F.count("*"), F.min("label")).first()
    blocks = 1 + n // 50_000

    def draw(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["cell", "label"])
        rng = np.random.default_rng([seed, int(key[0])])
        cells, at = np.unique(found["cell"].to_numpy(), return_inverse=True)
        times, labels, out = found["n"].to_numpy(), found["label"].to_numpy() - base, []
        for tree in range(num_trees):
            drawn = rng.poisson(times)
            if blocks == 1 and not drawn.any():
                drawn = times
            w = np.bincount(at, drawn, len(cells))
            s = np.bincount(at, drawn * labels, len(cells))
            out.append(pd.DataFrame({"tree": tree, "cell": cells, "w": w, "s": s})[w > 0])
        return pd.concat(out)

    def tree(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        weight, total = np.zeros((2, prod(shape)))
        weight[found["cell"]], total[found["cell"]] = found["w"], found["s"]
        depth, nodes, fell, values = grow(np.indices(shape).reshape(len(shape), -1), weight, total, max_depth)
        return pd.DataFrame({"tree": [key[0]], "depth": [depth], "nodes": [nodes], "shares": [fell / (fell.sum() or 1.0)],
                             "predictions": [values + base]})

    samples = (rows.groupBy(cell(known).alias("cell"), "label").agg(F.count("*").alias("n"))
               .withColumn("block", F.pmod(F.xxhash64("cell"), F.lit(blocks))).repartition(blocks, "block")
               .groupBy("block").applyInPandas(draw, "tree int, cell int, w double, s double"))
    trees = samples.repartition(num_trees, "tree").groupBy("tree").applyInPandas(
        tree, "tree int, depth int, nodes int, shares array<double>, predictions array<double>")
    return Forest(scaling, staged(trees, "trees"))
