"""Writers. Every writer replaces what the target held before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV writer settings that keep text exactly: quotes escaped by doubling,
# and no trimming of leading or trailing white space (trimmed by default).
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json_gzip(df: DataFrame, path: str) -> None:
    """Overwrite a folder with gzip JSON Lines; NULL fields are omitted and
    read back as NULL by a schema-driven reader."""
    df.write.mode("overwrite").option("compression", "gzip").json(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Overwrite a folder with CSV part files, each with a header row. Text
    holding commas or quotes is quoted; NULL becomes an empty field while an
    empty string is written as ``""``; leading and trailing spaces are kept."""
    (df.write.mode("overwrite")
     .options(**CSV_TEXT_OPTIONS)
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with headerless CSV, keeping text exactly."""
    df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def write_partitioned_by_year(df: DataFrame, path: str, year_col: str = "year",
                              fmt: str = "parquet") -> None:
    """Write rows partitioned by year. Dynamic partition overwrite replaces
    only the years present in ``df`` and leaves every other year in place.
    Rows are gathered by year first, and adaptive execution splits large years
    over tasks, so the number of files follows the amount of data."""
    (df.hint("rebalance", year_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(year_col)
     .format(fmt)
     .save(path))


def write_text_lines(df: DataFrame, path: str, text_col: str = "value",
                     order_cols: list[str] | None = None) -> None:
    """Write one text column as a text folder, optionally in a global order
    (a range-partitioned sort, so the order holds across part files)."""
    out = df.select(*(order_cols or []), F.col(text_col).alias("value"))
    if order_cols:
        out = out.orderBy(*order_cols)
    out.select("value").write.mode("overwrite").text(path)
