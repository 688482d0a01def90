"""Nearest neighbours against the inner products with all rows."""

from __future__ import annotations

import numpy as np
import pytest

from meteoscope.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id long, x int, query string"


def found(spark, data, **settings):
    vectors = spark.createDataFrame([(i, v, 1, 1, "x") for i, v in enumerate(data)], SCHEMA).repartition(3)
    out = {}
    for r in sorted(nearest_neighbours(vectors, **settings).collect()):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def direct(data, query, k):
    score = {i: float((np.float64(v) * np.float64(data[query])).sum()) for i, v in enumerate(data)
             if i != query and v and len(v) == len(data[query]) and None not in v and np.isfinite(v).all() and any(v)}
    best = sorted(score, key=lambda i: (-score[i], i))[:k]
    return [(rank, i, score[i]) for rank, i in enumerate(best, 1)]


@pytest.mark.parametrize("lengths", [[1], [0.5, 1, 3]])
def test_recall_with_default_settings(spark, lengths):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 24))
    data = (centres[rng.integers(0, 40, 3000)] + 0.7 * rng.standard_normal((3000, 24)))
    data = (data / np.linalg.norm(data, axis=1, keepdims=True) * rng.choice(lengths, (3000, 1))).astype(np.float32).tolist()
    got = found(spark, data)
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, rows in got.items():
        expected = dict((i, s) for _, i, s in direct(data, query, 20))
        assert [r[0] for r in rows] == list(range(1, 21)) and [-r[2] for r in rows] == sorted(-r[2] for r in rows)
        hits += sum(i in expected for _, i, _ in rows)
        assert all(np.isclose(s, expected[i], rtol=1e-12) for _, i, s in rows if i in expected)
    assert hits >= 0.95 * 20 * len(got)


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    data = rng.integers(-3, 4, (60, 5)).astype(float).tolist() + [[1.0, 2.0, 0.0, 0.0, 1.0]] * 60
    data += [None, [], [0.0] * 5, [float("nan")] * 5, [None] * 5, [float("inf")] * 5, [1.0, 2.0]]
    got = found(spark, data, every=3, k=7, recall=1.0)
    for query in range(0, len(data), 3):
        usable = query < 120 and any(data[query])
        assert got.get(query) == (direct(data, query, 7) if usable else None), query


def test_few_rows(spark):
    assert found(spark, []) == {} == found(spark, [[1.0, 0.0]]) == found(spark, [None])
    assert [r[1] for r in found(spark, [[1.0, 0.0], [-1.0, 0.0], [0.5, 1.0]])[0]] == [2, 1]
