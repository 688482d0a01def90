"""Mix sources to target weights by systematic sampling.

A source's documents stand in a line ordered by size, each as long as the
copies expected of it. Marks one copy apart, from one random offset per
source, decide how often each document is taken. Positions come from counts
per size, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.llm.common import WORD, documents, join_facts, staged


def word_count(text: Column) -> Column:
    """Words of a text; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    divide ``share`` times all words between them. No target exceeds ``most``
    times its source's size; what is over goes to the others by weight. In
    order of size per weight, a source is full if dividing what the fuller
    ones left would give it more than it can take.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    line = Window.orderBy("__fill", F.col("source").asc_nulls_last())
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("__weight", weight.cast("double"))
              .withColumn("__fill", limit / F.col("__weight"))
              .withColumn("__all", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("__weights", F.sum("__weight").over(everything)))
    level = ((F.col("__all") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.col("__weights") - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))))
    # The level rises up to the first source that it does not fill, then falls.
    return (ranked.withColumn("__level", level)
            .withColumn("__open", F.max(F.when(F.col("__level") < F.col("__fill"),
                                               F.col("__level"))).over(everything))
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("__weight") * F.col("__open"), limit))
                    .alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, seed: int = 42, slices: int = 256) -> DataFrame:
    """How often each document is taken so that sources meet their targets.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not
    read. Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words wanted of the source) and
    ``copies``, at most ``most`` rounded up. A source's taken words miss its
    target by no more than about its largest document. NULL sources form one
    source; empty texts have size 0; repeated rows are sampled one by one, and
    ties in size are ordered by a hash of ``doc_id``, so reruns agree.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("__slice")),
                   "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    # Rows before each size of a source, then before each slice of one size.
    by_slice = sized.groupBy("source", "size", "__slice").agg(F.count("*").alias("__n"))
    by_size = by_slice.groupBy("source", "size").agg(F.sum("__n").alias("__rows"))
    before = (Window.unboundedPreceding, -1)
    by_size = by_size.select(
        "source", "size", F.coalesce(F.sum("__rows").over(
            Window.partitionBy("source").orderBy("size").rowsBetween(*before)), F.lit(0))
        .alias("__smaller"))
    by_slice = by_slice.withColumn("__before", F.coalesce(F.sum("__n").over(
        Window.partitionBy("source", "size").orderBy("__slice").rowsBetween(*before)), F.lit(0)))
    s, k, z, t = (x.alias(n) for x, n in ((sized, "s"), (by_slice, "k"), (by_size, "z"),
                                          (sources, "t")))
    same = lambda a, b, *names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    within = F.row_number().over(
        Window.partitionBy("s.source", "s.size", "s.__slice").orderBy("s.doc_id"))
    placed = (s.join(k, same("s", "k", "source", "size", "__slice"))
              .withColumn("__within", within)
              .join(z, same("s", "z", "source", "size"))
              .join(t, same("s", "t", "source")))
    each = F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "s.source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("__smaller") + F.col("__before") + F.col("__within")
    marks = F.floor(place * each + offset) - F.floor((place - 1) * each + offset)
    return placed.select("s.doc_id", "s.source", "s.size", "t.source_size", "t.target",
                         F.least(marks, F.ceil(each)).cast("long").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row left out or repeated by its
    number of copies; ``options`` go to ``mix``. Rows that share a ``doc_id``
    all take the largest number drawn for it, rows without one stay as they are."""
    copies = staged(mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("__copies"))
                    .where("doc_id IS NOT NULL AND __copies <> 1"), "copies")
    times = F.array_repeat(F.lit(0), F.coalesce(F.col("__copies"), F.lit(1)).cast("int"))
    return join_facts(docs, copies, "left").withColumn("__turn", F.explode(times)).select(docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the production mix takes of every document."""
    return mix(documents(spark, data_dir)).withColumn("taken", F.col("copies") * F.col("size"))
