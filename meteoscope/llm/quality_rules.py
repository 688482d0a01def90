"""Quality rules as a short-circuit cascade.

Base counts are taken of every text. Texts that pass the base limits go
through further rules, which stop at the first rejection. Each task times the
rules on its first texts, then runs them in the order of rejections per
second, so cheap rules that reject much come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from time import perf_counter
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, extended

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
START = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point
UPPER = np.isin(np.arange(256), range(65, 91))
LOWER = np.isin(np.arange(256), range(97, 123))
# Letters and the marks that belong to them, by code point; none but rare marks come later.
LETTER = np.array([category(chr(i))[0] in "LM" for i in range(0x33480)])


class Text(NamedTuple):
    """A text's words and base counts, which the rules judge."""

    raw: bytes
    words: list[bytes]
    seen: np.ndarray  # how often each byte value occurs
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside a window of ``width`` words that the text has twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for k in range(width):  # a polynomial of 64-bit word hashes
        window = window * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not twice.size:
        return 0
    starts = np.flatnonzero(np.isin(window, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts] += 1
    edge[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def measure(raw: bytes) -> Text:
    words = raw.split()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return Text(raw, words, seen, int(seen[START & ~SPACE].sum()), int(seen[SYMBOL].sum()),
                len(lines) - len(set(lines)), repeated_words(words))


def letters(t: Text) -> int:
    """Letters of any script, with the marks on them."""
    if not t.seen[128:].any():
        return int(t.seen[UPPER | LOWER].sum())
    codes = np.frombuffer(t.raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return int(np.count_nonzero(LETTER[codes[codes < LETTER.size]]))


def base_failed(t: Text) -> bool:
    """Under 20 words, or over 30% of them in repeated windows."""
    return len(t.words) < 20 or 100 * t.n_repeat_words > 30 * len(t.words)


#: Each rule says whether it rejects a text. A text is kept if none does.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols": lambda t: t.n_symbols > 0.1 * len(t.words),
    "word_length": lambda t: not 2 <= t.word_chars / len(t.words) <= 15,
    "repeated_lines": lambda t: t.n_dup_lines > 0.3 * (t.raw.count(b"\n") + 1),
    "capitals": lambda t: t.seen[UPPER].sum() > 0.5 * t.seen[UPPER | LOWER].sum(),
    "letters": lambda t: letters(t) < 0.6 * t.word_chars,
    "few_distinct_words": lambda t: len(set(t.words)) < 0.05 * min(len(t.words), 1000),
}


class Cascade:
    """Runs rules until one rejects, in the order of rejections per second.

    The first ``sample`` texts go through every rule to estimate both. The
    order changes only the time taken: the verdict is that of all rules.
    """

    def __init__(self, rules: dict[str, Callable[[Text], bool]], sample: int = 200):
        self.rules, self.left = list(rules.values()), sample
        self.spent = {r: 1e-9 for r in self.rules}
        self.rejected = {r: 0.5 for r in self.rules}

    def rejects(self, text: Text) -> bool:
        if self.left <= 0:
            return any(rule(text) for rule in self.rules)
        verdict = False
        for rule in self.rules:
            began = perf_counter()
            hit = bool(rule(text))
            self.spent[rule] += perf_counter() - began
            self.rejected[rule] += hit
            verdict |= hit
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda r: -self.rejected[r] / self.spent[r])
        return verdict


def judge(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES,
          sample: int = 200) -> DataFrame:
    """Base counts and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words``, ``base_failed`` and
    ``kept``. NULL and empty texts have no words and fail. Repeated rows are
    judged one by one.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample)
        for batch in batches:
            rows = []
            for raw in batch.column(1).to_pylist():
                t = measure(raw or b"")
                failed = base_failed(t)
                rows.append((len(t.words), *t[3:], failed, not failed and not cascade.rejects(t)))
            kinds = [pa.int64()] * len(counts) + [pa.bool_()] * 2
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", *counts, "base_failed", "kept"])

    schema = extended(docs.select("doc_id").schema, ", ".join(f"{c} long" for c in counts)
                      + ", base_failed boolean, kept boolean")
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule verdicts for all documents."""
    return judge(documents(spark, data_dir))
