"""Drop lines that a site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, staged

HAS_WORD = r"[^\x20\x09-\x0D]"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def site_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.01,
                     least: int = 5) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages, and on ``least`` at least,
    or on every page of a site that has fewer pages (two or more).

    Returns ``site``, ``line`` (XXH64 of the line) and ``pages``. Pages of equal
    text count as one, so copies don't turn a page's own lines into boilerplate.
    Each page counts a line once; lines and pages without a word don't count. A
    site has at most (mean lines a page) / ``ratio`` such lines, whatever its size.
    """
    words = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: x.rlike(HAS_WORD)),
                                         lambda x: F.xxhash64(x)))
    pages = (docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), words.alias("lines"))
             .where(F.size("lines") > 0).dropDuplicates(["site", "page"]))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= min(least, 2))
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    return (counts.alias("c").join(totals.alias("t"),
                                   F.col("c.site").eqNullSafe(F.col("t.site")))
            .where((F.col("pages") > F.col("total") * F.lit(float(ratio)))
                   & (F.col("pages") >= F.least(F.lit(least), "total")))
            .select("c.site", "line", "pages"))


def drop_site_lines(docs: DataFrame, site: str = "source", ratio: float = 0.01, least: int = 5,
                    broadcast_lines: int = 200_000) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    ``docs`` needs ``text`` and the column named by ``site``; all its columns
    are returned as they are but ``text``, then ``lines_dropped``. The lines
    left keep their order and line breaks. A page made of nothing but
    repeated lines is a copy of a page, not boilerplate: it stays whole for
    document-level deduplication. NULL texts stay NULL; rows with a NULL site
    form one site; repeated rows count as one page.

    The list of boilerplate lines is broadcast up to ``broadcast_lines`` lines
    and joined by shuffle beyond.
    """
    found = staged(site_boilerplate(docs, site, ratio, least), "site-lines")
    by_site = found.groupBy(F.col("site").alias("__site")).agg(F.collect_set("line").alias("__bad"))
    if found.count() <= broadcast_lines:
        by_site = F.broadcast(by_site)
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda x: ~F.array_contains("__bad", F.xxhash64(x)))
    joined = docs.join(by_site, docs[site].eqNullSafe(F.col("__site")), "left").withColumn(
        "__kept", F.when(F.col("__bad").isNotNull() & F.col("text").isNotNull(), kept))
    cut = F.exists("__kept", lambda x: x.rlike(HAS_WORD))
    text = F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col("text"))
    dropped = F.when(cut, F.size(lines) - F.size("__kept")).otherwise(0)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns
                           if c != "lines_dropped"],
                         dropped.cast("long").alias("lines_dropped"))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines their source repeats."""
    return drop_site_lines(documents(spark, data_dir)).select("doc_id", "text", "lines_dropped")
