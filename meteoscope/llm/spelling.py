"""Spelling variants: words that differ by one letter, led to the most common one.

Near words are found by edit-distance tables over sorted lists of words. A word
is compared with the words behind it in the list; the table rows for the letters
that two neighbours of the list share are computed once, and as soon as a prefix
is two edits away, all words that share it are skipped. One edit leaves the first
or the second half of a word as it was, so the lists are cut by half words, of the
words and of the words read backwards. Spark counts words and forms these lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, in_cells, staged, whole_groups

# Letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")


def slipped(word: bytes, seed: int, every: int) -> bytes:
    """``word`` without one of its letters if ``every`` divides its checksum,
    which starts from ``seed``."""
    h = crc32(word, seed)
    if h % every:
        return word
    text = word.decode()
    at = h % len(text)
    return (text[:at] + text[at + 1:]).encode()


def word_counts(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """Count the words of whole texts, A-Z in lower case: ``word`` and ``n``.

    With ``slip_every``, about one in so many words of a document loses a letter,
    the same one wherever the document repeats the word: typing errors to try the
    grouping on. NULL texts have no words. Each task counts before the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[bytes] = Counter()
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = Counter(LETTERS.findall((text or b"").lower()))
                if slip_every:
                    seed = crc32(b"%s:" % str(key).encode())
                    for word in [w for w in found if crc32(w, seed) % slip_every == 0]:
                        n = found.pop(word)
                        total[slipped(word, seed, slip_every)] += n
                total.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.binary()).cast(pa.string()), pa.array(total.values(), pa.int64())],
                ["word", "n"])

    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _shared(codes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each row the letters it shares with the row before; -1 in a new cell."""
    same = codes[1:] == codes[:-1]
    shared = np.where(same.all(axis=1), codes.shape[1], same.argmin(axis=1))
    return np.concatenate([[-1], np.where(cells[1:] == cells[:-1], shared, -1), [-1]])


def one_edit_pairs(codes: np.ndarray, sizes: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell whose words are at most one edit apart.

    ``codes`` holds a word's ``sizes`` code points per row, padded with zeros and
    sorted within each cell. All words go through the list at once, each at its own
    pace: ``at`` is the row a word is compared with and ``deep`` the letters of it
    that are done. A table row has three numbers, the distances of these letters to
    the word's first ``deep`` - 1, ``deep`` and ``deep`` + 1.
    """
    n, width = codes.shape
    shared = _shared(codes, cells)
    # After a failed prefix of d letters, go on at the next row that shares fewer.
    after = np.empty((width + 1, n + 1), np.int32)
    for d in range(width + 1):
        ends = np.where(shared < d, np.arange(n + 1), n)
        after[d] = np.minimum.accumulate(ends[::-1])[::-1]
    padded = np.zeros((n, width + 3), codes.dtype)
    padded[:, 1:width + 1] = codes
    word, at = np.arange(n), np.arange(1, n + 1)
    deep = shared[at]
    table = np.full((n, width + 1, 3), 1, np.int8)
    table[:, :, 1] = 0  # the letters shared with the word itself
    left, right = [], []
    while True:
        going = deep >= 0
        word, at, deep = word[going], at[going], deep[going]
        if not len(word):
            return np.concatenate([*left, word]), np.concatenate([*right, word])
        done = deep == sizes[at]
        if done.any():
            w, c = word[done], at[done]
            gap = sizes[w] - sizes[c]
            near = (abs(gap) <= 1) & (table[w, deep[done], np.clip(gap, -1, 1) + 1] <= 1)
            left.append(w[near])
            right.append(c[near])
        w, c, d = word[~done], at[~done], deep[~done]
        row, letter = table[w, d], codes[c, d]
        new = np.minimum(row + (padded[w[:, None], d[:, None] + [0, 1, 2]] != letter[:, None]), 2)
        new[:, :2] = np.minimum(new[:, :2], row[:, 1:] + 1)
        new[:, 1] = np.minimum(new[:, 1], new[:, 0] + 1)
        new[:, 2] = np.minimum(new[:, 2], new[:, 1] + 1)
        table[w, d + 1] = new
        far = new.min(axis=1) > 1
        at[~done] = np.where(far, after[d + 1, np.minimum(c + 1, n)], c)
        at[done] += 1
        deep[~done] = np.where(far, shared[at[~done]], d + 1)
        deep[done] = shared[at[done]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of the near pairs in cells of words of ``least`` letters or
    one more; see ``near_words``."""
    for table in whole_groups(batches):
        least, cell = table.column("least").to_numpy(), table.column("cell").to_numpy()
        # Take whole cells of one width, about a million letters at once.
        starts = np.flatnonzero(np.diff(cell, prepend=~cell[0]))
        first = np.repeat(starts, np.diff(starts, append=len(cell)))
        share = first * (least + 1) // 1_000_000
        cuts = [0, *(np.flatnonzero(np.diff(least) | np.diff(share)) + 1), len(least)]
        for s, e in zip(cuts[:-1], cuts[1:]):
            part = table.slice(s, e - s)
            half, width = int(least[s]) // 2, int(least[s]) + 1
            cells, own, cross, backward = (part.column(c).to_numpy() for c in
                                           ("cell", "own", "cross", "backward"))
            texts = part.column("text").to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            codes = np.array(texts, f"<U{width}").view("<u4").reshape(-1, width)
            a, b = one_edit_pairs(codes, sizes, cells)
            ok = (np.minimum(sizes[a], sizes[b]) < width) & (~cross[a] | (own[a] != own[b]))
            # Pairs that share their first half too are found in the forward lists.
            tail = np.arange(1, half + 1)
            first = codes[a[:, None], sizes[a][:, None] - tail] == codes[b[:, None], sizes[b][:, None] - tail]
            ok &= ~(backward[a] & first.all(axis=1))
            a, b = np.concatenate([a[ok], b[ok]]), np.concatenate([b[ok], a[ok]])
            words, n = part.column("word").combine_chunks(), part.column("n").combine_chunks()
            yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)),
                                              n.take(pa.array(b))], ["word", "near", "near_n"])


def near_words(words: DataFrame, block: int = 20_000) -> DataFrame:
    """All pairs of ``words`` (``word``, distinct and of two or more code points,
    and ``n``) one edit apart, in both directions: ``word``, ``near``, ``near_n``.

    A list of more than ``block`` words that share a half is cut into blocks that
    meet pair by pair.
    """
    size = F.char_length("word")
    posts = words.select(
        "word", "n", F.explode(F.array(size, size - 1)).alias("least"),
    ).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).withColumn(
        "text", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))).withColumn(
        "key", F.xxhash64("backward", "least", F.expr("left(text, least div 2)"))).withColumnRenamed("n", "count")
    sizes = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    cells = in_cells(posts, sizes, "key", F.col("word"), block).select(
        "least", "cell", "text", "own", "cross", "backward", "word", F.col("count").alias("n"))
    return (cells.repartition("cell").sortWithinPartitions("least", "cell", "text")
            .mapInArrow(_links, "word string, near string, near_n long"))


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Lead each word to the usual spelling.

    ``words`` has ``word``, distinct, and ``n``. A word's ``form`` is its most
    common near word (ties: the first in code-point order) if that is at least
    ``ratio`` times as common. ``root`` is where the forms lead in the end, the word
    itself without one. ``n_near`` counts the near words, ``form_n`` is the form's n.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "spellings")
    # Each round follows twice as many forms; n grows along them, so they end.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the documents' words of 5 letters or more that occur
    three times or more, with one word in 97 mistyped."""
    counts = word_counts(documents(spark, data_dir), slip_every=97)
    return spelling_groups(staged(counts.where("n >= 3 AND char_length(word) >= 5"), "words"))
