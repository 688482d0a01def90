"""The pipeline on a small corpus with junk, copies and boilerplate."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from llm_rows import odd_texts, prose
from meteoscope.llm import bpe


def test_stages_take_effect(spark, scratch):
    footer = "All rights reserved by nobody."
    good = [f"{prose(i, 90)}\n{footer}" for i in range(60)]
    texts = good + good[:10] + [" ".join(w + "%%%" for w in prose(i, 90).split()) for i in range(60, 100)]
    rows = [(i, t, "en", f"s{i % 2}", len(t), i) for i, t in enumerate(texts)]
    rows += [(200 + i, t, None, None, None, None) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 70), 0) for i in range(110)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    at, columns = spark.read.parquet(f"{scratch}/documents.parquet"), docs.columns
    seen = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        at = stage(spark, at, scratch)
        assert k == 4 or at.columns == columns, name
        at.write.parquet(f"{scratch}/{k}")
        at = spark.read.parquet(f"{scratch}/{k}")
        seen.append({r.doc_id: r for r in at.collect()})
    assert set(range(70)) <= set(seen[0]) and not set(range(70, 110)) & set(seen[0])
    assert not any(footer in seen[1][i].text for i in range(70))
    assert set(range(60)) <= set(seen[2]) and not set(range(60, 70)) & set(seen[2])
    assert set(seen[3]) <= set(seen[2])
    ids = bpe._encoding(bpe.ranks_file(), bpe.PATTERN).encode_ordinary
    assert all(r.ids == ids(seen[3][i].text or "") for i, r in seen[4].items())
    copies = Counter(r.doc_id for r in at.collect())
    assert set(copies.values()) <= {1, 2}
    assert corpus_pipeline.run(spark, scratch).count() == sum(copies.values())


def test_stages_accept_empty_tables(spark, scratch):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], kind).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
