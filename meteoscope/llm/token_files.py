"""Token-id files with direct access to any token.

Ids are split into bytes, lowest first. Each level holds one byte of every id
that reaches it, a bitmap of the ids that go on, and running counts of that
bitmap, so the place of an id in the next level is known without reading what
stands before it. A file row holds a run of documents in ascending order.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.llm.common import documents
from meteoscope.session import new_run_dir

RANK = 64  # bytes of bitmap between two running counts
LEVEL = struct.Struct("<QB")


def pack(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as directly addressable codes."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        last = not more.any()
        out += [LEVEL.pack(len(rest), last), (rest & 255).astype(np.uint8).tobytes()]
        if last:
            return b"".join(out)
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.append(bitmap, np.zeros(-len(bitmap) % RANK, np.uint8))
        ones = np.bitwise_count(bitmap).reshape(-1, RANK).sum(1, dtype=np.uint64)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u8")
        out += [bitmap.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8


class Codes:
    """Read access to packed ids: single ones by index, or any slice."""

    def __init__(self, data: bytes):
        self.levels, at, last = [], 0, False
        while not last:
            n, last = LEVEL.unpack_from(data, at)
            at += LEVEL.size
            chunk = np.frombuffer(data, np.uint8, n, at)
            at += n
            if last:
                self.levels.append((chunk, None, None))
                continue
            size = -(-n // (8 * RANK)) * RANK
            bitmap = np.frombuffer(data, np.uint8, size, at)
            ranks = np.frombuffer(data, "<u8", size // RANK, at + size)
            at += size + 8 * len(ranks)
            self.levels.append((chunk, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bitmap: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Ids before place ``i`` that go on to the next level."""
        if i >= 8 * len(bitmap):
            return int(ranks[-1]) + int(np.bitwise_count(bitmap[-RANK:]).sum())
        block, byte = i // (8 * RANK) * RANK, i // 8
        part = int(bitmap[byte]) & ((1 << i % 8) - 1)
        return int(ranks[block // RANK]) + int(
            np.bitwise_count(bitmap[block:byte]).sum()) + part.bit_count()

    def __getitem__(self, i: int) -> int:
        value = shift = 0
        for chunk, bitmap, ranks in self.levels:
            value |= int(chunk[i]) << shift
            if bitmap is None or not int(bitmap[i // 8]) >> i % 8 & 1:
                break
            i, shift = self._rank(bitmap, ranks, i), shift + 8
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` without reading any others."""
        out = np.zeros(stop - start, np.uint32)
        places, shift = np.arange(stop - start), 0
        for chunk, bitmap, ranks in self.levels:
            out[places] |= chunk[start:stop].astype(np.uint32) << np.uint32(shift)
            if bitmap is None or start == stop:
                break
            bits = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")
            more = bits[start % 8:start % 8 + stop - start].astype(bool)
            start = self._rank(bitmap, ranks, start)
            places, stop, shift = places[more], start + int(more.sum()), shift + 8
        return out


# What needs the tokenizer's own normalisation: characters on which it and Python
# differ over white space, the one letter whose lower case depends on its place, and
# letters with a case that came with Unicode 16.
SPECIAL = re.compile(
    "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u03a3"
    "\u1c89\ua7cb-\ua7dc\U00010d50-\U00010d65\U00016ea0-\U00016eb8]")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # those of them in ASCII
MARKS = ".,;:!?#$%&*|"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of up to ``limit`` words.

    For tokenizers that lower the case, drop white space and never join
    letters with punctuation, so a word is encoded as its letters and the marks
    behind them. Texts this cannot be said of are encoded whole.
    """

    def __init__(self, path: str, limit: int = 700_000):
        from tokenizers import Tokenizer, normalizers

        self.whole, self.word = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.whole.encode_special_tokens = self.word.encode_special_tokens = True
        self.word.normalizer = normalizers.Sequence([])
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        made = self.word.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(made.ids, np.uint32), np.array(made.word_ids, np.int64)
        start = 0
        for end in np.searchsorted(of, np.arange(len(words)), "right").tolist():
            yield ids[start:end].tobytes()
            start = end

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words not known yet."""
        halves = {w: (s, w[len(s):]) for w in words if (s := w.rstrip(MARKS)) != w and s.isalpha()}
        parts = {p for pair in halves.values() for p in pair} | (words - halves.keys())
        new = {p: self.known[p] for p in parts if p in self.known}
        if missing := list(parts - new.keys()):
            new.update(zip(missing, self._encode(missing)))
        new.update({w: new[s] + new[marks] for w, (s, marks) in halves.items()})
        if len(self.known) < self.limit:
            self.known.update(new)
        return new

    def __call__(self, text: str) -> np.ndarray:
        if any(c in text for c in SEPARATORS) if text.isascii() else (
                SPECIAL.search(text) or not is_normalized("NFC", text)):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        words = text.lower().split()
        ids = list(map(self.known.get, words))
        if None in ids:
            new = self._learn({w for w, known in zip(words, ids) if known is None})
            ids = [new[w] if known is None else known for w, known in zip(words, ids)]
        return np.frombuffer(b"".join(ids), np.uint32)


@lru_cache(2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2,
                      tokens_a_row: int = 1 << 18) -> None:
    """Encode all texts and write their ids to ``path`` by ascending ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Each
    document's ids are followed by ``end``; NULL and empty texts are ``end``
    alone. NULL ids come first, repeated rows one after the other. A file row
    holds whole documents of about ``tokens_a_row`` ids together: ``shard``
    and ``run`` give the order, ``doc_id`` and ``ends`` where each one stops.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, k = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([k], pa.int32()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([np.cumsum([len(p) for p in parts])], pa.list_(pa.int64())),
                pa.array([pack(tokens)], pa.binary())], ["shard", "run", "doc_id", "ends", "codes"])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                parts.append(np.append(encode(text or ""), np.uint32(end)))
                size += len(parts[-1])
                if size >= tokens_a_row:
                    yield row()
                    ids, parts, size, k = [], [], 0, k + 1
        if ids:
            yield row()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(
         run, "shard int, run int, doc_id array<long>, ends array<long>, codes binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, broadcast_rows: int = 200_000) -> DataFrame:
    """One row per document of token files, in whatever order.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``. The places where file rows start are broadcast to them up to
    ``broadcast_rows`` rows and joined by shuffle beyond.
    """
    files = spark.read.schema(
        "shard int, run int, doc_id array<long>, ends array<long>, codes binary").parquet(path)
    sizes = files.select("shard", "run", F.element_at("ends", -1).alias("n"))
    before = (Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(
        F.sum("n").over(Window.orderBy("shard").rowsBetween(*before)), F.lit(0)).alias("__shard"))
    runs = sizes.withColumn("__run", F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("run").rowsBetween(*before)), F.lit(0)))
    starts = runs.join(shards, "shard").select(
        "shard", "run", (F.col("__shard") + F.col("__run")).alias("start"))
    if files.count() <= broadcast_rows:
        starts = F.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, ends, data in zip(*(c.to_pylist() for c in batch.columns)):
                codes, begins = Codes(data), [0, *ends[:-1]]
                for k in range(0, len(ids), 1000):
                    spans = list(zip(begins[k:k + 1000], ends[k:k + 1000]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[k:k + 1000], pa.int64()),
                        pa.array([start + b for b, _ in spans], pa.int64()),
                        pa.array([e - b for b, e in spans], pa.int64()),
                        pa.array([codes.slice(b, e).astype("<u4").tobytes() for b, e in spans],
                                 pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return files.join(starts, ["shard", "run"]).select("start", "doc_id", "ends", "codes").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each one's
    place, length and checksum."""
    path = new_run_dir(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(documents(spark, data_dir), path, os.path.join(folder, "word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
