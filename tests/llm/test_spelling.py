"""Spelling variants against all pairs of words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import pytest

from llm_rows import odd_texts, table
from meteoscope.llm.spelling import near_words, spelling_groups, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def words():
    rng = random.Random(3)
    out = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(400)}
    out |= {"x" * 3000 + "y", "x" * 3001, "x" * 2999, "zzzzz", "ÿzzzz"}
    return {w: rng.choice([3, 5, 9, 20, 50]) for w in sorted(out)}


@pytest.mark.parametrize("block", [7, 20_000])
def test_near_words_are_all_pairs(spark, block):
    data = words()
    got = near_words(spark.createDataFrame(list(data.items()), "word string, n long"), block).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b, data[b]) for a in data for b in data if one_edit(a, b)}


def test_forms_and_roots(spark):
    data = words()
    got = spelling_groups(spark.createDataFrame(list(data.items()), "word string, n long")).collect()
    near = {a: [b for b in data if one_edit(a, b)] for a in data}
    best = {a: min(near[a], key=lambda b: (-data[b], b), default=None) for a in data}
    form = {a: b if b and data[b] >= 2 * data[a] else None for a, b in best.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    assert {tuple(r) for r in got} == {
        (a, n, form[a], root(a), len(near[a]), data[form[a]] if form[a] else None) for a, n in data.items()}


def test_counts_and_slips(spark):
    texts = odd_texts() + ["Über ÜBER über×x naïve"]
    expected, slips = Counter(), 0
    for key, text in enumerate(texts):
        word = ""
        for c in (text or "") + " ":
            if c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                h = crc32(f"{key}:{word}".encode())
                if h % 7 == 0:
                    slips += 1
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                expected[word] += 1
                word = ""
    assert slips and dict(word_counts(table(spark, texts), slip_every=7).collect()) == expected


def test_no_words(spark):
    assert spelling_groups(word_counts(table(spark, []))).count() == 0
    assert [tuple(r) for r in spelling_groups(spark.createDataFrame([("alone", 3)], "word string, n long")).collect()
            ] == [("alone", 3, None, "alone", 0, None)]
