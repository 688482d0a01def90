"""Remove long passages that an earlier document already has.

Recompression names the words of all texts in rounds: runs of one symbol and
chosen pairs of neighbours get a new symbol. Names are hashes of what they
stand for, so every task gives a phrase the same name without asking others,
and a repeated passage has the same symbols inside wherever it stands. Only
windows whose inner symbols all occur in several documents can be repeats;
those are compared word for word by a fingerprint of the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, join_facts, staged

ODD, OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
FAR = 1 << 60


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * ODD
    x = (x ^ (x >> np.uint64(31))) * OTHER
    return x ^ (x >> np.uint64(29))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word. Spark gives all its Python workers one hash seed."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class Symbols:
    """The symbols of several texts after some rounds of naming.

    ``low`` and ``high`` bound the words that decided a symbol: wherever these
    words stand, the symbol appears. At a text's edge they are out of reach.
    """

    def __init__(self, codes: np.ndarray, text: np.ndarray):
        self.name, self.text = codes, text
        self.low = np.arange(len(codes))
        self.high = self.low + 1

    def _next_to(self) -> tuple[np.ndarray, ...]:
        """Low and high of each symbol's neighbours before and after it."""
        apart = self.text[1:] != self.text[:-1]
        return (np.append(-FAR, np.where(apart, -FAR, self.low[:-1])),
                np.append(np.where(apart, FAR, self.high[1:]), FAR))

    def join_runs(self) -> None:
        """Name each run of one symbol by the symbol and the run's length."""
        before, after = self._next_to()
        first = np.flatnonzero(np.concatenate([[True], (self.name[1:] != self.name[:-1])
                                               | (self.text[1:] != self.text[:-1])]))
        last = np.append(first[1:], len(self.name)) - 1
        size, name = (last - first + 1).astype(np.uint64), self.name[first]
        self.name = np.where(size > 1, _mix(name + _mix(size)), name)
        self.low, self.high, self.text = before[first], after[last], self.text[first]

    def join_pairs(self, turn: int) -> None:
        """Name neighbours together if a hash calls the first left and the
        second right. Others stay, which the neighbour they faced decided."""
        right = (_mix(self.name ^ np.uint64(turn * 7919 + 1)) >> np.uint64(63)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & (self.text[1:] == self.text[:-1]), False)
        before, after = self._next_to()
        low, high = np.where(right, before, self.low), np.where(right, self.high, after)
        first = np.flatnonzero(pair)
        name = self.name.copy()
        name[first] = _mix(_mix(name[first]) + name[first + 1])
        low[first], high[first] = self.low[first], self.high[first + 1]
        stays = np.ones(len(name), bool)
        stays[first + 1] = False
        self.name, self.text, self.low, self.high = (x[stays] for x in (name, self.text, low, high))


def marks(codes: list[np.ndarray], window: int, rounds: int) -> Iterator[tuple[np.ndarray, ...]]:
    """What tells repeated windows apart, for texts of at least ``window`` words.

    Each mark is ``(text, place, name, first, last)``: a symbol decided by
    words within one window, and the windows that hold it but neither the mark
    before nor the one after. Windows without any mark come with a ``place``
    of -1.
    """
    sizes = np.array([len(c) for c in codes])
    start = np.cumsum(sizes) - sizes
    s = Symbols(np.concatenate(codes), np.repeat(np.arange(len(codes)), sizes))
    s.join_runs()
    for turn in range(rounds):
        s.join_pairs(turn)
    near = s.high - s.low <= window
    text, name, low, high = s.text[near], s.name[near], s.low[near], s.high[near]
    own = np.arange(len(text)) - np.searchsorted(text, text)
    edge = np.append(True, text[1:] != text[:-1]) if len(text) else np.empty(0, bool)
    first = np.where(edge, start[text], np.append(0, low[:-1] + 1)[:len(text)])
    end = (start + sizes - window)  # each text's last window
    last = np.where(np.append(edge[1:], True)[:len(text)], end[text],
                    np.append(high[1:] - window - 1, 0)[:len(text)])
    yield text, own, name, first - start[text], last - start[text]
    # Between a mark and the next, or a text's edge, no mark may fit a window.
    after = low + 1
    for t, a, b in ((text, after, last), (text[edge], first[edge], high[edge] - window - 1)):
        open_ = a <= b
        t = t[open_]
        yield t, np.full(len(t), -1), np.zeros(len(t), np.uint64), a[open_] - start[t], b[open_] - start[t]
    bare = np.setdiff1d(np.arange(len(codes)), text)
    yield bare, np.full(len(bare), -1), np.zeros(len(bare), np.uint64), np.zeros(len(bare), int), sizes[bare] - window


def open_spans(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The windows of a text that hold none but the given marks, as rows of
    first window and end."""
    order = np.lexsort((first, place))
    place, first, last = place[order], first[order], last[order]
    follows = np.append(False, (place[1:] <= place[:-1] + 1) & (place[1:] >= 0) & (place[:-1] >= 0))
    starts = np.flatnonzero(~follows)
    spans = np.stack([first[starts], last[np.append(starts[1:], len(place)) - 1] + 1], axis=1)
    return spans[spans[:, 0] < spans[:, 1]]


def in_spans(spans: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places the spans cover."""
    change = np.zeros(n + 1, int)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    return np.cumsum(change[:n]) > 0


def window_prints(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of the words in each window."""
    out = []
    for base in (ODD, OTHER):
        power = np.cumprod(np.append(np.uint64(1), np.full(len(codes), base)))
        back = np.cumprod(np.append(np.uint64(1), np.full(
            len(codes) - window, np.uint64(pow(int(base), -1, 1 << 64)))))
        total = np.append(np.uint64(0), np.cumsum(_mix(codes ^ base) * power[:-1]))
        out.append((total[window:] - total[:-window]) * back)
    return out[0], out[1]


def once_each(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[pa.Array]]:
    """Each combination of ``keys`` once, with lists of the values found there."""
    order = np.lexsort([values[0], *keys])
    keys, values = [k[order] for k in keys], [v[order] for v in values]
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[:len(order)]
    ends = pa.array(np.append(np.flatnonzero(new), len(order)), pa.int32())
    return [k[new] for k in keys], [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in values]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in a list to the first and last of each run without gaps."""
    for batch in batches:
        runs = []
        for places in batch.column(1):
            at = np.sort(places.values.to_numpy())
            gap = np.flatnonzero(np.diff(at) > 1)
            runs.append(np.stack([at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)]], axis=1).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(pa.int32()))],
                                         ["doc_id", "windows"])


def repeated_spans(docs: DataFrame, window: int = 50, rounds: int = 6,
                   broadcast_bytes: int = 1 << 24) -> DataFrame:
    """Where documents repeat a passage of a document with a smaller ``doc_id``.

    Returns ``doc_id`` and ``windows``: the first and the last window of every run
    of repeated windows, in ascending order, or -1 alone where the whole text is a
    copy. Documents without repeats, and rows without ``doc_id``, are left out.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = staged(digests.join(first.where("first < last"), "digest").where("doc_id > first")
                    .select("doc_id").distinct(), "copies")
    texts = join_facts(texts, copies, "left_anti", broadcast_bytes).select(
        "doc_id", F.col("text").cast("binary"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes, size = [], [], 0
            rows = zip(*(c.to_pylist() for c in batch.columns))
            for i, (doc_id, text) in enumerate(rows, 1):
                words = text.split()
                if len(words) >= window:
                    ids.append(doc_id)
                    codes.append(word_codes(words))
                    size += len(words)
                if codes and (size > 200_000 or i == batch.num_rows):
                    for text_no, place, name, a, b in marks(codes, window, rounds):
                        (text_no, name), lists = once_each([text_no, name], [place, a, b])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.array(ids)[text_no]),
                             pa.array(name.view(np.int64), mask=np.full(len(name), (place < 0).any())), *lists],
                            ["doc_id", "name", "place", "first", "last"])
                    ids, codes, size = [], [], 0

    marked = staged(texts.mapInArrow(
        mark, "doc_id long, name long, place array<int>, first array<int>, last array<int>"), "marks")
    named = marked.where("name IS NOT NULL")
    shared = named.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where(
        "a < b").select("name")
    facts = ["place", "first", "last"]
    possible = named.join(shared, "name").select("doc_id", *facts).unionByName(
        marked.where("name IS NULL").select("doc_id", *facts))
    possible = possible.groupBy("doc_id").agg(F.collect_list(F.struct(*facts)).alias("marks")).select(
        "doc_id", *(F.flatten(F.col("marks")[c]).alias(c) for c in facts))

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [open_spans(*(x.values.to_numpy() for x in row)).ravel()
                     for row in zip(*batch.columns[1:])]
            some = np.array([len(x) > 0 for x in spans], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(pa.int32()))], ["doc_id", "spans"]).filter(
                pa.array(some))

    possible = staged(possible.mapInArrow(span, "doc_id long, spans array<int>"), "possible")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                words = text.split()
                at = np.flatnonzero(in_spans(spans.values.to_numpy().reshape(-1, 2),
                                             len(words) - window + 1))
                a, b = window_prints(word_codes(words), window)
                (a, b), lists = once_each([a[at], b[at]], [at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.array(np.full(len(a), doc_id)), *lists], ["a", "b", "doc_id", "at"])

    windows = staged(join_facts(texts, possible, "inner", broadcast_bytes).mapInArrow(
        compare, "a long, b long, doc_id long, at array<int>"), "windows")
    known = windows.groupBy("a", "b").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias(
        "latest")).where("earliest < latest").select("a", "b", "earliest")
    repeats = windows.join(known, ["a", "b"]).where("doc_id > earliest").groupBy("doc_id").agg(
        F.flatten(F.collect_list("at"))).mapInArrow(_ranges, "doc_id long, windows array<int>")
    return repeats.unionByName(copies.select("doc_id", F.array(F.lit(-1)).alias("windows")))


def drop_repeated_passages(docs: DataFrame, window: int = 50, rounds: int = 6,
                           broadcast_bytes: int = 1 << 24) -> DataFrame:
    """Each document without the words that repeat an earlier document.

    A word goes if some ``window`` consecutive words around it also stand in a
    document with a smaller ``doc_id``, as the documents came in. ``docs``
    needs ``doc_id`` and ``text``; other columns are not read. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by one space. NULL and empty texts have no words.
    ``doc_id`` tells texts apart: rows that repeat it are treated alike, and
    rows without it stay whole.
    """
    spans = staged(repeated_spans(docs, window, rounds, broadcast_bytes), "spans")
    joined = join_facts(docs.select("doc_id", "text"), spans, "left", broadcast_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or b"").split()
                n = len(words)
                if starts.is_valid and n >= window:
                    at = starts.values.to_numpy()
                    gone = at.reshape(-1, 2) + [0, window] if at[0] >= 0 else np.array([[0, n]])
                    words = [words[i] for i in np.flatnonzero(~in_spans(gone, n))]
                rows.append((n, n - len(words), b" ".join(words)))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, (pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n_words", "n_removed", "kept"])

    return joined.select("doc_id", F.col("text").cast("binary"), "windows").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of those left."""
    return drop_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
