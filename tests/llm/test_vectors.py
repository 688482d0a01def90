"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from meteoscope.llm.embeddings import least_collisions, near_duplicate_vectors


def rows():
    rng = np.random.default_rng(4)
    out = []
    for k in range(60):
        base = rng.standard_normal(16)
        for _ in range(k % 5 + 1):
            noise = rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.4])
            out.append((len(out), k % 3, (base + noise).astype(np.float32).tolist()))
    copy = out[5]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    out += [(len(out) + i, copy[1], copy[2]) for i in range(8)]
    out += [(len(out) + i, 1, v) for i, v in enumerate(odd)]
    return out + [(len(out), None, copy[2])]


@pytest.mark.parametrize("block", [16, 2048])
def test_links_match_all_pairs(spark, block):
    data = rows()
    vectors = spark.createDataFrame([(*r, 1, "x") for r in data],
                                    "vec_id long, label int, embedding array<float>, n long, cell string")
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors, lines=64, recall=0.999999, block=block).collect()}
    assert len(got) == len(data)

    def linked(a, b):
        if a[0] == b[0] or a[1] is None or a[1] != b[1] or not a[2] or not b[2] or len(a[2]) != len(b[2]):
            return False
        x, y = np.array(a[2], float), np.array(b[2], float)
        with np.errstate(all="ignore"):
            return bool(x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93)

    root = {r[0]: r[0] for r in data}
    for _ in range(6):
        for a in data:
            for b in data:
                if linked(a, b):
                    root[a[0]] = root[b[0]] = min(root[a[0]], root[b[0]])
    for a in data:
        r = got[a[0]]
        assert (r.n_links, r.component_id) == (sum(linked(a, b) for b in data), root[a[0]]), a[0]
        assert r.kept == (r.vec_id == r.component_id)


def test_asked_count_follows_from_recall():
    assert least_collisions(0.93, 32, 0.5, 0.999) < least_collisions(0.93, 32, 0.5, 0.9) <= 32


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame(
        [], "vec_id long, label int, embedding array<float>")).count() == 0


def test_default_recall_over_several_groups(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((900, 64))
    x = np.concatenate([base + rng.standard_normal(base.shape) * s for s in (0, 0.15, 0.2, 0.25)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, 1, v) for i, v in enumerate(x.tolist())],
                                    "vec_id long, label int, embedding array<double>").repartition(4)
    for block in (100, 2048):  # 36 groups a round, and one
        got = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors, block=block).collect()}
        assert all(got[i] <= n for i, n in enumerate(links))
        assert sum(got.values()) >= 0.99 * links.sum() > 0
