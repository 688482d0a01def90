"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are only multiplied, never gathered. Each step sends one
direction v to every block of rows and adds up what comes back, X'(Xv). So the
driver holds only vectors of an embedding's length. A left vector u would have one
entry per row; it is kept as the direction w with u = Xw. The singular values and
vectors of the small bidiagonal matrix give the deviations and the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import finite, staged

SCALE, SHIFT = 64, 1_000_000  # an entry c is held as the whole number floor(64 c) + 1000000


def bidiagonal_components(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int,
                          seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``product`` maps v to X'Xv and the squared length of Xv. Both families of
    vectors are made orthogonal to all earlier ones in every step. When a step
    finds nothing new, a random direction outside the space seen so far goes on,
    so equal singular values and a rank below ``size`` are found too.
    """
    rng = np.random.default_rng(seed)
    right, left, images = np.zeros((3, size, size))  # rows: v, w and X'u = X'Xw
    bands = np.zeros((size, size))

    def outside(v: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            v = v - right[:k].T @ (right[:k] @ v)
        return v

    v, beta, scale = rng.standard_normal(size), 0.0, 0.0
    for k in range(size):
        right[k] = v / np.linalg.norm(v)
        w = right[k] - (beta * left[k - 1] if k else 0)
        image, square = product(w)
        overlap = left[:k] @ image  # of Xw with every earlier u
        w, image = w - left[:k].T @ overlap, image - images[:k].T @ overlap
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        scale = max(scale, alpha)
        if alpha > 1e-13 * scale * np.linalg.norm(w):  # else Xw is no more than rounding
            left[k], images[k], bands[k, k] = w / alpha, image / alpha, alpha
        if k + 1 < size:
            v = outside(images[k] - bands[k, k] * right[k], k + 1)
            beta = np.linalg.norm(v)
            if beta > 1e-12 * scale:
                bands[k, k + 1] = beta
            else:
                v, beta = outside(rng.standard_normal(size), k + 1), 0.0
    _, deviations, rows = np.linalg.svd(bands)
    return deviations, (rows @ right).T


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many vectors of whole numbers to one row of bytes, as narrow as they fit."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy() - SHIFT
            kind = next(t for t in ("i2", "i4", "i8") if t == "i8" or
                        max(x.max(), -x.min()) <= np.iinfo(t).max)
            yield pa.RecordBatch.from_pydict({"kind": [kind], "vectors": [x.astype(kind).tobytes()]})


def _sums(blocks: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray],
          kind: str = "double") -> np.ndarray:
    """Add up the vectors ``of_rows`` makes of each block of rows with ``size``
    entries; ``kind`` long keeps sums of whole numbers exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(np.frombuffer(vectors, width).reshape(-1, size))
                    for batch in batches for width, vectors in zip(*(c.to_pylist() for c in batch.columns)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             ["at", "part"])

    found = blocks.mapInArrow(run, f"at long, part {kind}").groupBy("at").agg(F.sum("part")).collect()
    return np.array([part for _, part in sorted(found)])


def whitened_vectors(vectors: DataFrame, components: int = 16, seed: int = 42) -> DataFrame:
    """Project vectors on their strongest components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not read.
    Entries are held as whole numbers x, so sums are exact. The fit counts equal
    vectors once. Returns one row per vector and component (numbered from 1 by
    falling variance, at most ``components``): ``n``, the vectors of the fit;
    ``deviation``, the squared distance of n x from the sum of the fit (NULL
    beyond the range of a long); ``whitened``; ``explained``, the component's
    share of the variance; and ``identity_error``, the largest entry by which the
    covariance of all whitened vectors of the fit differs from the identity.

    NULL vectors and those with NULL or non-finite entries are left out, as are
    vectors whose length differs from the most common one (the longer, if two are
    as common) and components without variance. So fewer than two different
    vectors give no rows.
    """
    spark = vectors.sparkSession
    end = F.lit(2.0 ** 62)
    whole = F.transform("embedding", lambda c: F.floor(
        F.greatest(-end, F.least(end, c.cast("double") * SCALE))) + SHIFT)
    rows = vectors.where(finite("embedding")).select("vec_id", whole.alias("x"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common.size if common else 0
    rows = rows.where(F.size("x") == size)
    made = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = ", ".join(map(" ".join, zip(made, ["long", "int", "long", "long", *["double"] * 3])))
    if not size:
        return spark.createDataFrame([], schema)
    blocks = staged(rows.select("x").distinct().mapInArrow(_pack, "kind string, vectors binary"),
                    "whitening-blocks")
    n, *total = _sums(blocks, size, lambda x: np.append(len(x), x.sum(axis=0)), "long").tolist()
    mean = np.array([s / n for s in total])

    def product(v: np.ndarray) -> tuple[np.ndarray, float]:
        def rows_product(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ v
            return np.append(u @ x, u @ u)
        found = _sums(blocks, size, rows_product)
        return found[:-1], found[-1]

    deviations, directions = bidiagonal_components(product, size, seed)
    variance = deviations ** 2 / n
    kept = min(components, int((deviations > 1e-9 * deviations[0]).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    explained = variance[:kept] / variance.sum()
    onto = directions[:, :kept] / np.sqrt(variance[:kept])

    def moments(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ onto
        return np.append(z.T @ z, z.sum(axis=0))

    found = _sums(blocks, size, moments) / n
    middle = found[kept * kept:]
    covariance = found[:kept * kept].reshape(kept, kept) - np.outer(middle, middle)
    identity_error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size) - SHIFT
            z = (x - mean) @ onto
            if n * max(abs(x - mean).max(initial=0), 1) * np.sqrt(size) < 2 ** 31:
                far = ((n * x - np.array(total)) ** 2).sum(axis=1).tolist()
            else:  # Python's whole numbers have no upper end
                far = [sum((n * a - s) ** 2 for a, s in zip(row, total)) for row in x.tolist()]
                far = [d if d < 2 ** 63 else None for d in far]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), kept)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(z.size, n)),
                pa.array([d for d in far for _ in range(kept)], pa.int64()),
                pa.array(z.ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(z.size, identity_error))], made)

    return rows.mapInArrow(project, schema)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all stored vectors."""
    return whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
