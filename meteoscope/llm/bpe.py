"""Byte-level BPE of whole texts in overlapping chunks, and back to bytes.

Long texts are cut into chunks that overlap. Each chunk is split and encoded
on its own. Where a chunk and the next have a split at the same place, the
next one is right from there on, since a split depends only on the text after
it; the ids are stitched there. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, extended

# How the vocabulary's texts were split before byte pairs were merged.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@lru_cache(4)
def _encoding(ranks: str, pattern: str):
    """The encoder for a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks, "rb") as lines:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={})


def encode_pieces(text: str, ranks: str, pattern: str = PATTERN) -> tuple[list[int], list[list[int]]]:
    """Where each pre-token of ``text`` ends, and its ids."""
    import regex

    encode = _encoding(ranks, pattern).encode_ordinary
    pieces = regex.findall(pattern, text)
    return list(accumulate(map(len, pieces))), [encode(p) for p in pieces]


def stitch(chunks: list[tuple[list[int], list[list[int]]]], step: int) -> list[int] | None:
    """The ids of a text from those of its overlapping chunks.

    Chunk k starts at character ``k * step``. None if some chunk has no split
    in common with the next.
    """
    ids: list[int] = []
    start = 0  # first pre-token of the chunk that is known to be right
    for k, (ends, tokens) in enumerate(chunks):
        stop, ahead = len(ends), 0
        if k + 1 < len(chunks):
            # The last split may only be the chunk's own end.
            here = {end - step: i + 1 for i, end in enumerate(ends[:-1]) if i >= start and end > step}
            ahead, stop = next(((i + 1, here[end]) for i, end in enumerate(chunks[k + 1][0][:-1])
                                if end in here), (None, None))
            if stop is None:
                return None
        ids.extend(t for piece in tokens[start:stop] for t in piece)
        start = ahead
    return ids


def encode_documents(docs: DataFrame, ranks: str, pattern: str = PATTERN, step: int = 1 << 16,
                     overlap: int = 1 << 10) -> DataFrame:
    """Token ids of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per row of ``docs``: ``doc_id`` and ``ids``. NULL and empty texts
    have no ids. Texts over ``step`` characters are encoded in chunks by
    different tasks; one that has no split within some ``overlap`` characters
    is encoded whole. Repeated rows are encoded once and returned as often.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = docs.select("doc_id").schema

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks, pattern).encode_ordinary
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = [np.array(encode(t), np.int32) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ends, ids = encode_pieces(row.column("chunk")[0].as_py(), ranks, pattern)
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, pa.array([ends], pa.list_(pa.int32())),
                     pa.array([ids], pa.list_(pa.list_(pa.int32())))],
                    [*row.schema.names, "ends", "ids"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("k").sort_values("k")
        ids = stitch(list(zip(rows["ends"].map(list), rows["ids"])), step)
        if ids is None:
            text = "".join(c[:step] for c in rows["chunk"])
            ids = _encoding(ranks, pattern).encode_ordinary(text)
        return pd.DataFrame({"doc_id": rows["doc_id"][:1], "n": rows["n"][:1], "ids": [ids]})

    short = texts.where(F.length("text") <= step).mapInArrow(whole, extended(key, "ids array<int>"))
    starts = F.sequence(F.lit(0), F.ceil(F.length("text") / step).cast("int") - 1)
    chunks = (texts.where(F.length("text") > step).groupBy("doc_id", "text").agg(F.count("*").alias("n"))
              .select("doc_id", F.xxhash64("text").alias("text_id"), "n", F.posexplode(F.transform(
                  starts, lambda k: F.substring("text", k * step + 1, F.lit(step + overlap))))
                      .alias("k", "chunk"))
              .repartition("doc_id", "k"))
    encoded = chunks.mapInArrow(pieces, extended(
        chunks.schema, "ends array<int>, ids array<array<int>>"))
    long = encoded.groupBy("doc_id", "text_id").applyInPandas(
        join, extended(key, "n long, ids array<int>"))
    return short.unionByName(long.select("doc_id", F.explode(F.array_repeat("ids", F.col("n").cast("int")))
                                         .alias("ids")))


def decode_documents(encoded: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of its ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoding(ranks, pattern).decode_bytes
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                made = [decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, extended(encoded.schema, "decoded binary"))


def ranks_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' ids and of the bytes they decode to."""
    return decode_documents(encode_documents(documents(spark, data_dir), ranks_file()),
                            ranks_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
