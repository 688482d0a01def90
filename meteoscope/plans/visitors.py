"""Predicting a city's visitor count from its daily weather.

Training rows are the complete 2016 daily rows outside the hashed hold-out
set; the forest scores the held-out rows (R²) and every complete 2017 row.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import model
from meteoscope.operators.forest import Forest
from meteoscope.operators.imputation import gap_fill
from meteoscope.plans.extract import daily_all_years
from meteoscope.session import output_dir, staged, work_dir
from meteoscope.sources.readers import read_table
from meteoscope.sources.writers import write_csv_with_header

TRAIN_YEAR, SCORE_YEAR = 2016, 2017
FOREST = {"num_trees": 100, "max_depth": 15, "seed": 42}

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.complete_rows(read_table(spark, data_dir, "daily_readings"))


def split_rows(spark: SparkSession, data_dir: str, by_city: bool = False) -> DataFrame:
    """``split_complete`` of the folder's daily rows."""
    return split_complete(_rows(spark, data_dir), by_city)


def split_complete(rows: DataFrame, by_city: bool = False) -> DataFrame:
    """Complete rows of the training year with ``is_test`` and of the
    scoring year, with ``split`` in 'train', 'test' and 'score'."""
    lo, hi = dt.date(min(TRAIN_YEAR, SCORE_YEAR), 1, 1), dt.date(max(TRAIN_YEAR, SCORE_YEAR) + 1, 1, 1)
    rows = rows.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    year = F.year("date")
    mark = model.city_holdout() if by_city else model.row_holdout()
    rows = (rows.where(year.isin(TRAIN_YEAR, SCORE_YEAR))
            .withColumn("is_test", F.when(year == TRAIN_YEAR, mark)))
    split = (F.when(year == SCORE_YEAR, F.lit("score"))
             .when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))
    return rows.withColumn("split", split)


def _forest(rows: DataFrame) -> Forest | None:
    """The stored forest of the training rows among ``rows``."""
    return model.stored_forest(rows.where(F.col("split") == "train"),
                               f"{work_dir(rows.sparkSession)}/visitor-forests", **FOREST)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 2016 rows marked training or held out by the hashed rule."""
    rows = model.year_rows(_rows(spark, data_dir), TRAIN_YEAR)
    return rows.select("station", "city", "date", "num_visitors", *model.FEATURES,
                       model.row_holdout().alias("is_test"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred and scaled by training statistics, for every split."""
    rows = split_rows(spark, data_dir)
    return model.scaler(rows.where(F.col("split") == "train")).transform(rows).select(
        "station", "city", "date", "split", "z_tmax", "z_tmin", "z_prcp")


def visitor_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forest described: per feature its importance, with the
    number of trees, their largest depth and total nodes."""
    fitted, rows = _forest(staged(split_rows(spark, data_dir), "model-rows")), []
    if fitted is not None:
        size = fitted.trees.agg(F.count("*"), F.max("depth"), F.sum("nodes")).first()
        rows = [(name, v, *size) for name, v in zip(model.FEATURES, fitted.importances())]
    return spark.createDataFrame(
        rows, "feature string, importance double, n_trees int, max_depth int, total_nodes int")


def forest_feature_importance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year with complete rows, the importance of each feature to a forest
    fitted on all of them: does the relationship hold from year to year? A year
    in which no split is possible has importances 0."""
    rows = staged(_rows(spark, data_dir), "complete-rows")
    out = []
    for year, n in rows.groupBy(F.year("date")).agg(F.count(F.lit(1))).orderBy(F.year("date")).collect():
        fitted = model.fit_forest(model.year_rows(rows, year), **FOREST)
        for name, v in zip(model.FEATURES, fitted.importances()):
            out.append((year, name.removesuffix("_filled"), n, v))
    return spark.createDataFrame(out, "year int, feature string, n_train long, importance double")


def holdout_r2(rows: DataFrame, fitted: Forest | None) -> DataFrame:
    """Training and held-out row counts and the forest's held-out R²."""
    n_train = rows.where(F.col("split") == "train").select(F.count(F.lit(1))).scalar()
    r2 = model.r2_score(model.predict(fitted, rows.where(F.col("split") == "test")))
    return r2.select(n_train.alias("n_train"), F.col("n").alias("n_test"), "r2")


def visitor_model_holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out row counts and the forest's held-out R²."""
    rows = staged(split_rows(spark, data_dir), "model-rows")
    return holdout_r2(rows, _forest(rows))


def run_predictions(rows: DataFrame, out_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Batch job on complete daily rows: fit or load the forest of the training
    year, write its held-out R² to ``out_dir``/r2 as JSON and the predictions
    of every row of the scoring year, with the columns ``also``, to
    ``out_dir``/predictions as CSV with a header; returns them as written."""
    rows = staged(split_complete(rows), "model-rows")
    fitted = _forest(rows)
    holdout_r2(rows, fitted).write.mode("overwrite").json(f"{out_dir}/r2")
    scored = model.predict(fitted, rows.where(F.col("split") == "score"))
    return _as_written(scored.select(
        "station", "date", "city", F.col("tmax_filled").alias("tmax"),
        F.col("tmin_filled").alias("tmin"), F.col("prcp_filled").alias("prp"),
        F.col("num_visitors").alias("truth"), "prediction", *also), f"{out_dir}/predictions")


def _as_written(predictions: DataFrame, path: str) -> DataFrame:
    """Write predictions as CSV with a header and read them back."""
    write_csv_with_header(predictions, path)
    return (predictions.sparkSession.read.schema(predictions.schema).option("header", True)
            .option("escape", '"').option("multiLine", True).option("dateFormat", "yyyy-MM-dd").csv(path))


def visitor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete 2017 row with the forest's predicted visitor count, as
    written by ``run_predictions`` to a fresh folder of this job, beside the
    held-out R²."""
    return run_predictions(_rows(spark, data_dir), output_dir(spark, "visitor_predictions", data_dir))


def score_new_readings(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Visitors predicted from the raw readings of ``since`` and later by the
    stored forest of the daily rows, without fitting it anew. Gaps take the
    station's mean over the whole record; rows that still lack a measure are
    left out. Written as CSV with a header to a fresh folder, and read back."""
    filled = gap_fill(daily_all_years(spark, data_dir)).where(F.col("date") >= F.lit(since))
    fitted = _forest(staged(split_rows(spark, data_dir), "model-rows"))
    scored = model.predict(fitted, filled.dropna(subset=list(model.FEATURES)))
    return _as_written(scored.select(
        "station", "date", "city", "country", "num_visitors",
        *[F.col(f"{m}_filled").alias(m) for m in ("tmax", "tmin", "prcp")], "prediction"),
        output_dir(spark, "score_new_readings", data_dir))


def visitor_model_tuning(spark: SparkSession, data_dir: str, depths: Sequence[int] = (5, 10, 15),
                         folds: int = 3) -> DataFrame:
    """The forest's depth chosen by cross-validation over whole stations.

    Stations are dealt to ``folds`` by a hash. For each depth, every fold is
    predicted by a forest of the others, and R² is taken over all folds together.
    The depth with the highest R² (the smallest, if equal or unknown) is fitted on
    all rows of the training year and stored as one model for later scoring.
    """
    hashed = F.conv(F.substring(F.md5(F.concat(F.lit("42|"), "station")), 1, 8), 16, 10).cast("long")
    rows = staged(model.year_rows(_rows(spark, data_dir), TRAIN_YEAR).withColumn("fold", hashed % folds), "tuning")
    held = [r.fold for r in rows.select("fold").distinct().orderBy("fold").collect()]
    n, found = rows.count(), []
    for depth in sorted(depths):
        r2 = None
        if len(held) > 1:
            parts = [model.predict(model.fit_forest(rows.where(F.col("fold") != k), **{**FOREST, "max_depth": depth}),
                                   rows.where(F.col("fold") == k)) for k in held]
            r2 = model.r2_score(reduce(DataFrame.union, parts)).first().r2
        found.append((depth, r2))
    best = max(found, key=lambda f: (-math.inf if f[1] is None else f[1], -f[0]))[0]
    model.stored_forest(rows, f"{work_dir(spark)}/visitor-forests", **{**FOREST, "max_depth": best})
    return spark.createDataFrame([(depth, n, r2, depth == best) for depth, r2 in found],
                                 "max_depth int, n_rows long, r2 double, chosen boolean")


def visitor_prediction_errors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the forest's mean 2017 prediction against the truth."""
    p = visitor_predictions(spark, data_dir)
    return (p.groupBy("station", "city", "truth")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("prediction").alias("mean_prediction"),
                 F.avg(F.abs(F.col("prediction") - F.col("truth"))).alias("mae"))
            .withColumn("bias", F.col("mean_prediction") - F.col("truth")))


def visitor_city_holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest scored on whole held-out cities."""
    rows = staged(split_rows(spark, data_dir, by_city=True), "model-rows")
    cities = rows.where(F.col("split") == "test").select(F.countDistinct("city")).scalar()
    return holdout_r2(rows, _forest(rows)).select("n_train", "n_test", cities.alias("n_test_cities"), "r2")


def visitor_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares baseline on the same split and its held-out R²."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    coef = model.least_squares(train)
    n_train = train.select(F.count(F.lit(1))).scalar()
    if coef is None:
        pred = F.lit(None).cast("double")
        b = [F.lit(None).cast("double")] * 4
    else:
        b = [F.lit(c) for c in coef]
        pred = b[0] + sum((b[i + 1] * F.col(f) for i, f in enumerate(model.FEATURES)), F.lit(0.0))
    r2 = model.r2_score(test.withColumn("prediction", pred))
    return r2.select(n_train.alias("n_train"), F.col("n").alias("n_test"),
                     b[0].alias("b0"), b[1].alias("b_tmax"), b[2].alias("b_tmin"), b[3].alias("b_prcp"),
                     F.col("r2").alias("r2_test"))
