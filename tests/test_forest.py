"""The random forest: its splits against a direct search, and its cost."""

from __future__ import annotations

import numpy as np

from meteoscope.operators import forest


def slow_tree(rows, depth):
    """Predictions of the best tree on ``rows`` of bins and label, and its nodes."""
    y = np.array([r[-1] for r in rows], float)
    sse = lambda v: ((v - v.mean()) ** 2).sum() if len(v) else 0.0
    best = (1e-9, None)
    for f in range(len(rows[0]) - 1):
        for cut in sorted({r[f] for r in rows})[:-1]:
            left = np.array([r[f] <= cut for r in rows])
            best = max(best, (sse(y) - sse(y[left]) - sse(y[~left]), (f, cut)), key=lambda b: b[0])
    if depth == 0 or best[1] is None:
        return {r[:-1]: y.mean() for r in rows}, 1
    f, cut = best[1]
    (a, n), (b, m) = (slow_tree([r for r in rows if (r[f] <= cut) == side], depth - 1) for side in (True, False))
    return a | b, n + m + 1


def test_tree_takes_the_best_splits():
    rng = np.random.default_rng(5)
    rows = [(*map(int, rng.integers(0, 4, 3)), float(rng.normal())) for _ in range(60)]
    bins, (weight, total) = np.indices((4, 4, 4)).reshape(3, -1), np.zeros((2, 64))
    for a, b, c, y in rows:
        weight[a * 16 + b * 4 + c] += 1
        total[a * 16 + b * 4 + c] += y
    for depth in (0, 1, 3, 15):
        want, nodes = slow_tree(rows, depth)
        _, found, fell, values = forest.grow(bins, weight, total, depth)
        assert found == nodes and (fell > 0).any() == (depth > 0)
        assert all(np.isclose(values[a * 16 + b * 4 + c], v) for (a, b, c), v in want.items())


def test_deep_trees_take_no_more_jobs_than_shallow_ones(spark):
    rows = spark.range(3000).selectExpr("sin(id) AS a", "cos(7 * id) AS b", "id % 97 AS y")
    jobs = []
    for depth in (2, 12):
        spark.sparkContext.setJobGroup(f"depth-{depth}", "")
        made = forest.fit(rows, ["a", "b"], "y", num_trees=3, max_depth=depth)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}")))
        assert made.trees.agg({"depth": "max"}).first()[0] == depth
    spark.sparkContext.setJobGroup("", "")
    assert 0 < jobs[1] <= jobs[0]


def test_equal_labels_and_single_rows_make_no_split(spark):
    for rows in (spark.range(50).selectExpr("id AS a", "7 AS y"), spark.range(1).selectExpr("id AS a", "7 AS y")):
        made = forest.fit(rows, ["a"], "y", num_trees=4)
        assert made.importances() == [0] and made.trees.count() == 4
        assert {r.prediction for r in made.transform(rows).collect()} == {7}
    assert made.transform(spark.sql("SELECT CAST(NULL AS DOUBLE) AS a")).first().prediction is None
