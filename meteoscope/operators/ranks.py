"""Places and ranks within groups of any size.

No group has to fit into one task: rows are sorted into ranges that may cut
through groups, and each range starts to count where the ones before it ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.session import staged


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each group ``by`` from 0 in the order of ``order``.

    Rows equal in both are spread over several ranges and numbered in any order.
    NULL counts as a value, the first one. The result is a written table, so the
    numbers stay the same however often it is read.
    """
    keys = [*by, *order, "__tie"]
    sorted_rows = staged(
        df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
        .sortWithinPartitions(*keys).drop("__tie").withColumn("__row", F.monotonically_increasing_id()),
        "sorted").withColumn("__range", F.shiftright("__row", 33)).withColumn("__group", F.struct(*by))
    ranges = sorted_rows.groupBy("__group", "__range").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__group").orderBy("__range")) - F.col("__n")
    starts = ranges.select("__group", "__range", (before - F.col("__first")).alias("__shift"))
    return sorted_rows.join(starts, ["__group", "__range"]).select(
        *df.columns, (F.col("__row") + F.col("__shift")).alias(name))


def with_average_rank(df: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Rank the rows of each group by ``column`` from 1; ties share the mean of
    their ranks. Rows without a value get no rank."""
    keys = [*by, column]
    placed = with_position(df.where(F.col(column).isNotNull()), by, [column], "__position")
    ranks = placed.groupBy(F.struct(*keys).alias("__value")).agg(
        (F.min("__position") + (F.count(F.lit(1)) + 1) / 2.0).alias(name))
    return placed.withColumn("__value", F.struct(*keys)).join(ranks, "__value").drop("__value", "__position")
