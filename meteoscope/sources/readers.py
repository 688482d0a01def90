"""Readers with fixed schemas, so no job pays for schema inference."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meteoscope.schemas import CITY_LIST_SCHEMA, DAILY_SCHEMA, RAW_OBSERVATION_SCHEMA, SUMMARY_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table ``<data_dir>/<name>.parquet``. Column pruning and filter
    pushdown reach the scan through Catalyst."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless raw readings, eight columns. Unreadable fields become NULL,
    short lines are padded and extra fields ignored (PERMISSIVE mode)."""
    return (spark.read.schema(RAW_OBSERVATION_SCHEMA)
            .option("header", False).option("escape", '"').option("mode", "PERMISSIVE")
            .csv(path))


def read_city_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless UTF-8 city list, five columns; empty fields become NULL."""
    return (spark.read.schema(CITY_LIST_SCHEMA)
            .option("header", False).option("escape", '"').option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_daily_json(spark: SparkSession, path: str) -> DataFrame:
    """Daily wide rows from (gzip) JSON Lines with the fixed schema: absent
    keys become NULL and integer measures are read as floats."""
    return spark.read.schema(DAILY_SCHEMA).json(path)


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """The city summary from JSON Lines, one file or a folder of parts. A
    measure that is NULL for every city, and so in no line, stays a column."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A parquet table, or None if its path does not exist. Other errors pass."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
