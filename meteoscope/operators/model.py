"""The visitor model: gap-filled daily weather features predicting a city's
visitor count.

The split is a hash of the row's identity, so it does not depend on how the
data is partitioned. Scaling and forest are one model, saved to and loaded
from storage; nothing is collected to the driver except model
parameters and aggregates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.operators import forest
from meteoscope.operators.imputation import gap_fill
from meteoscope.sources.readers import read_if_written

FEATURES = ("tmax_filled", "tmin_filled", "prcp_filled")
LABEL = "num_visitors"
SPLIT_SEED = "42"
# A row is held out when the first 8 hex digits of its hash sort below this:
# 0.2 * 2^32, so about one row in five.
HOLDOUT_BOUND = "33333333"


def complete_rows(daily: DataFrame) -> DataFrame:
    """Gap-filled daily rows (station means over all rows) that have a
    station, city, country, visitor count, date and all three features."""
    filled = gap_fill(daily.select("station", "prcp", "tmax", "tmin", "date", "city",
                                   "country", "num_visitors"))
    needed = ["station", "city", "country", "num_visitors", "date", *FEATURES]
    return filled.dropna(how="any", subset=needed)


def hash_holdout(*parts: Column) -> Column:
    """True for held-out rows: MD5 of ``'42|' + parts joined by '|'``, first
    eight lower-case hex digits below ``33333333``."""
    text = F.concat_ws("|", F.lit(SPLIT_SEED), *parts)
    return F.substring(F.md5(text), 1, 8) < F.lit(HOLDOUT_BOUND)


def row_holdout() -> Column:
    """Held-out mark of a daily row, from station, city and ISO date."""
    return hash_holdout(F.col("station"), F.col("city"), F.date_format("date", "yyyy-MM-dd"))


def city_holdout() -> Column:
    """Held-out mark of a whole city, from its name alone."""
    return hash_holdout(F.col("city"))


def year_rows(rows: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar year, as a pushed-down date range."""
    return rows.where((F.col("date") >= F.lit(dt.date(year, 1, 1)))
                      & (F.col("date") < F.lit(dt.date(year + 1, 1, 1))))


def scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> SQLTransformer:
    """A pipeline stage that adds ``z_tmax``, ``z_tmin`` and ``z_prcp``: each
    feature centred by the mean of ``train`` and divided by its population
    deviation (by 1 when that is 0). One aggregate finds all six numbers, which
    become constants of the stage. Without training rows the columns are NULL."""
    scaled = [f"({c} - {mean!r}D) / {deviation!r}D" if mean is not None else "CAST(NULL AS DOUBLE)"
              for c, (mean, deviation) in zip(features, forest.moments(train, features))]
    return SQLTransformer(statement="SELECT *, " + ", ".join(
        f"{z} AS z_{c.removesuffix('_filled')}" for z, c in zip(scaled, features)) + " FROM __THIS__")


def fit_forest(train: DataFrame, **params) -> forest.Forest:
    """Fit scaling and forest together on rows with unscaled features, labelled
    by visitors. The model scores unscaled features."""
    return forest.fit(train, FEATURES, LABEL, **params)


def training_content(train: DataFrame) -> str:
    """What a model learns from, whatever the rows' order and origin: their
    number and the sum of their hashes."""
    return "-".join(str(v) for v in train.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64(*map(forest.rounded, FEATURES), LABEL).cast("decimal(20,0)"))).first())


def stored_forest(train: DataFrame, models_dir: str, **params) -> forest.Forest | None:
    """The forest for ``train``, loaded from ``models_dir``. It is fitted and
    saved there first unless a model of the same rows and parameters is stored.
    The list of models gains its entry only after the model is written whole.
    None without training rows."""
    spark = train.sparkSession
    name = f"{sorted(params.items())} {training_content(train)}"
    listed = read_if_written(spark, f"{models_dir}/list")
    known = listed.where(F.col("name") == name).first() if listed is not None else None
    if known:
        return forest.Forest.load(spark, known.path)
    if train.isEmpty():
        return None
    path = f"{models_dir}/{uuid.uuid4().hex}"
    fit_forest(train, **params).save(path)
    (spark.createDataFrame([(name, path)], "name string, path string")
     .write.mode("append").parquet(f"{models_dir}/list"))
    return forest.Forest.load(spark, path)


def predict(fitted: forest.Forest | None, rows: DataFrame) -> DataFrame:
    """``rows`` with their predicted visitors, NULL without a model."""
    if fitted is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    return fitted.transform(rows).select(*rows.columns, "prediction")


def r2_score(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: 1 - SSE / SST over ``scored``, SST around its own mean
    label; NULL when the labels are all equal."""
    y = F.col(label).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((y - F.col(prediction)) ** 2).alias("sse"),
                     F.var_pop(y).alias("vy"))
    return agg.select("n", F.when(F.col("vy") > 0,
                                  1 - F.try_divide(F.col("sse"), F.col("vy") * F.col("n"))).alias("r2"))


def least_squares(train: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> list[float] | None:
    """Ordinary least squares with an intercept, from one aggregate of the
    cross-products (the normal equations, (p+1)^2 numbers); the small system
    is solved on the driver. None when the design is singular."""
    cols = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    y = F.col(label).cast("double")
    p = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(cols[i] * y).alias(f"xy_{i}") for i in range(p)]
    row = train.agg(*aggs).first()
    if row is None or row["xx_0_0"] is None:
        return None
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    if np.linalg.matrix_rank(xtx) < p or np.linalg.cond(xtx) > 1e14:
        return None
    return [float(v) for v in np.linalg.solve(xtx, xty)]
