"""Quality classifier: nearest labelled neighbours in a latent-semantic space.

Texts are bags of hashed character trigrams and coarse shape terms. A singular
value decomposition of the labelled texts gives the latent space. The labelled
vectors are broadcast, every document takes its exact cosines with all of them
in blocks, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, extended, map_texts

TRIGRAMS, SHAPES = 4096, 10
TERMS = TRIGRAMS + 5 * SHAPES
SPACE, UPPER, LOWER, ALNUM = (np.isin(np.arange(256), list(x)) for x in (
    b" \t\n\v\f\r", range(65, 91), range(97, 123),
    [*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 256)]))


def terms(text: bytes) -> np.ndarray:
    """Term weights of a text: damped counts of its character trigrams, and
    for each share of its shape a term for the tenth it falls in."""
    out = np.zeros(TERMS, np.float32)
    raw = np.frombuffer(text, np.uint8)
    if len(raw) >= 3:
        for k in range(0, len(raw) - 2, 1 << 20):
            x = raw[k:k + (1 << 20) + 2].astype(np.uint32)
            gram = ((x[:-2] * 961 + x[1:-1]) * 961 + x[2:]) * np.uint32(2654435761)
            out[:TRIGRAMS] += np.bincount(gram >> np.uint32(20), minlength=TRIGRAMS)
        out[:TRIGRAMS] = np.log1p(out[:TRIGRAMS])
        out[:TRIGRAMS] /= np.linalg.norm(out[:TRIGRAMS])
    words, seen = text.split(), np.bincount(raw, minlength=256)
    n = max(len(words), 1)
    letters = max(seen[UPPER | LOWER].sum(), 1)
    for k, share in enumerate((
            seen[~(ALNUM | SPACE)].sum() / n, seen[UPPER].sum() / letters,
            len(set(words)) / n ** 0.8, len(text) / n / 20, text.count(b"\n") * 5 / n)):
        out[TRIGRAMS + k * SHAPES + min(int(share * SHAPES), SHAPES - 1)] = 0.3
    return out


class Model(NamedTuple):
    """Term weights and latent directions, and the labelled texts' vectors."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        x = (rows * self.weight) @ self.basis
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def score(self, rows: np.ndarray, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, by similarity."""
        near = self.latent(rows) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, 1), 1e-6) ** 8
        return (votes * self.labels[top]).sum(1) / votes.sum(1)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000, directions: int = 96) -> Model:
    """Fit on up to ``rows`` labelled documents, the smallest by a hash.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1, others are left out).
    Without any labelled document every text will score 0.5.
    """
    chosen = (labels.where("label IN (0, 1)").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    made = map_texts(texts, lambda t: (terms(t).astype(np.float16).tobytes(),), {"terms": "binary"},
                     keep=["doc_id", "label"]).toPandas().sort_values(["doc_id", "label", "terms"])
    if made.empty:
        return Model(np.ones(TERMS, np.float32), np.ones((TERMS, 1), np.float32),
                     np.ones((1, 1), np.float32), np.array([0.5]))
    x = np.frombuffer(b"".join(made["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    votes = made.pop("label").to_numpy(np.float64)
    del made
    weight = np.log((len(x) + 1) / (np.count_nonzero(x, axis=0) + 1)).astype(np.float32) + np.float32(0.1)
    x *= weight
    # Subspace iteration: the leading right singular directions, in little memory.
    basis = np.random.default_rng(0).standard_normal((TERMS, min(directions, TERMS)), np.float32)
    for _ in range(8):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    vectors = x @ basis
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return Model(weight, basis, vectors, votes)


def score_documents(docs: DataFrame, model: Model, neighbours: int = 15,
                    threshold: float = 0.3, keep: str = "doc_id") -> DataFrame:
    """Quality score of every document.

    ``docs`` needs ``keep`` and ``text``; nothing but the text enters the
    score. Returns one row per row of ``docs``: the column ``keep``, ``score``
    (0 to 1) and ``predicted`` (1 if the score reaches ``threshold``). NULL and empty
    texts are scored by their shape; equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [fitted.score(np.array([terms(t or b"") for t in texts[k:k + 256]]), neighbours)
                      for k in range(0, len(texts), 256)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]).clip(0, 1))],
                [keep, "score"])

    scored = docs.select(keep, F.col("text").cast("binary")).mapInArrow(
        run, extended(docs.select(keep).schema, "score double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """The model fitted to the quality labels of documents not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit(docs, labels.where(~held_out(F.col("doc_id"))).withColumnRenamed("quality", "label"))


def keep_good(docs: DataFrame, model: Model, **options) -> DataFrame:
    """The rows of ``docs`` that the model predicts to be of quality 1."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_documents(rows, model, keep="row", **options).where("predicted = 1").select("row.*")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, and which were held out."""
    docs = documents(spark, data_dir)
    return score_documents(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score", "predicted")
