"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions.dates import parse_compact_date
from meteoscope.functions.text import is_element_code
from meteoscope.operators.filters import filter_quality_passed
from meteoscope.schemas import ELEMENTS


def pivot_elements(df: DataFrame, keys: Sequence[str] = ("station", "date"),
                   elements: Mapping[str, str] = ELEMENTS, element_col: str = "observation",
                   value_col: str = "value", order_col: str | None = None) -> DataFrame:
    """One row per key, one column per element, from long-form readings.

    When a reading is repeated, the smallest non-NULL value wins (NULL if
    none); with ``order_col`` the value of the row with the greatest order
    value wins instead. The element list is given, so there is no extra job
    to discover values, and each element is a conditional aggregate: one
    shuffle with map-side partial aggregation, where ``pivot`` takes two.
    An element absent from the input still gets its (all-NULL) column.
    Columns come out as the keys followed by the elements in name order.
    """
    e = F.col(element_col)
    aggs = []
    for code, name in sorted(elements.items(), key=lambda kv: kv[1]):
        v = F.when(e == F.lit(code), F.col(value_col))
        if order_col is None:
            aggs.append(F.min(v).alias(name))
        else:
            aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col(order_col))).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def station_day_pivot(observations: DataFrame, elements: Mapping[str, str] = ELEMENTS) -> DataFrame:
    """Quality-passed readings of every year as one row per station and valid
    day, a column per element holding the smallest non-NULL value of the day.

    Only lines of the listed elements create rows. The date text is parsed
    before grouping; lines are keyed on the parsed day, which equals keying
    on the text because only 8-digit texts parse.
    """
    kept = (observations
            .select("station", "date", "observation", "value", "qflag")
            .transform(filter_quality_passed)
            .where(F.col("station").isNotNull() & F.col("observation").isin(list(elements)))
            .withColumn("day", parse_compact_date("date"))
            .where(F.col("day").isNotNull()))
    wide = pivot_elements(kept, keys=("station", "day"), elements=elements)
    cols = [name for _, name in sorted(elements.items(), key=lambda kv: kv[1])]
    return wide.select("station", F.col("day").alias("date"), *cols)


def pivot_all_element_codes(observations: DataFrame) -> DataFrame:
    """Quality-passed readings as one row per station and valid day with a
    column for every element code that occurs.

    A code of 4 characters of A-Z and 0-9 names its column in lower case. Any
    other, such as ``' PRCP'`` or ``'prcp'``, gets ``code_`` and its UTF-8 bytes in
    hexadecimal, so names differ even when case is ignored. The distinct codes are
    found first; then every code becomes a conditional aggregate in one shuffle.
    """
    kept = (observations
            .select("station", "date", "observation", "value", "qflag")
            .transform(filter_quality_passed)
            .where(F.col("station").isNotNull() & F.col("observation").isNotNull())
            .withColumn("day", parse_compact_date("date"))
            .where(F.col("day").isNotNull()))
    name = F.when(is_element_code("observation"), F.lower("observation")).otherwise(
        F.concat(F.lit("code_"), F.lower(F.hex(F.encode("observation", "UTF-8")))))
    codes = kept.select("observation", name.alias("name")).distinct().collect()
    wide = pivot_elements(kept, keys=("station", "day"),
                          elements={r.observation: r.name for r in sorted(codes, key=lambda r: r.name)})
    return wide.withColumnRenamed("day", "date")


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Mapping[str, tuple],
                    label_names: Sequence[str], value_name: str) -> DataFrame:
    """Wide to long: one row per input row and entry of ``columns``, which maps
    a column name to the label values identifying it (for example
    ``{'avg_tmax_2016': ('TMAX', 2016)}`` with labels ``('element', 'year')``)."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for n, v in zip(label_names, labels)],
                 F.col(col).cast("double").alias(value_name))
        for col, labels in columns.items()
    ]
    return (df.select(*ids, F.explode(F.array(*structs)).alias("_u"))
            .select(*ids, *[F.col(f"_u.{n}").alias(n) for n in label_names],
                    F.col(f"_u.{value_name}").alias(value_name)))
