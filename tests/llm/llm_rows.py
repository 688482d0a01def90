"""Small tables for the tests. All texts and personal values are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n long, cell long, text_id string, size int"
VOCABULARY = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sa") for b in ("r", "st", "nd", "l", "")]


def prose(seed: int, words: int) -> str:
    """Invented prose with a few lines."""
    rng = random.Random(seed)
    out = [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(words)]
    return " ".join(w + (".\n" if i % 17 == 16 else "") for i, w in enumerate(out))


def table(spark, texts, sources=None):
    """Documents 0, 1, ... with columns whose names the operators use inside."""
    rows = [(i, t, sources[i] if sources else f"s{i % 3}", 7, 7, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, one word, no letters, repeated, very long, rare
    white space and special-token text."""
    a = prose(1, 300)
    return [a, None, "", " \n\t ", "one", "!!! ??? ...", a, "la " * 400, prose(2, 9000),
            "café noir 　 déjà  vu\x1fx", "<|endoftext|> it's   x\n\n y ", a + " more",
            "\U0001f600 é 你好 İΣ Σ", "x" * 5000]
