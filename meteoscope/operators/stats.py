"""Grouped statistical tests as aggregates.

Every test here is one ``groupBy(by).agg(...)`` over sufficient statistics
(counts, sums of squares and cross-products, central moments), followed by
closed-form expressions. Each group is reduced by partial aggregation, so a
series of any length costs one pass, and any number of series run in the
same plan. Groups too small or without variance give NULL statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.functions.stats import (
    normality_p,
    student_t_two_sided_p,
    two_sided_p_from_r,
)
from meteoscope.operators.filters import drop_incomplete_rows
from meteoscope.operators.ranks import with_average_rank
from meteoscope.operators.reshape import unpivot_columns

# Divisors turning raw tenths into degrees Celsius and centimetres.
DEFAULT_DIVISORS = {"TMAX": 10.0, "TMIN": 10.0, "PRCP": 100.0}
SERIES = ["element", "year"]


def series_points(summary: DataFrame, years: Sequence[int] = (2016, 2017),
                  divisors: Mapping[str, float] = DEFAULT_DIVISORS,
                  log_elements: Sequence[str] = ("PRCP",)) -> DataFrame:
    """The summary as statistical series, one point per city line and
    (element, year): x the scaled yearly mean, y the visitor count and
    log_x = ln x for the logged elements when x > 0.

    Incomplete rows are dropped once, across all columns, before reshaping,
    so every series holds the same cities.
    """
    keys = ["station", "city", "country", "num_visitors"]
    cols = {f"avg_{e.lower()}_{y}": (e, y) for y in years for e in divisors}
    complete = drop_incomplete_rows(summary.select(*keys, *cols.keys()))
    long = unpivot_columns(complete, keys, cols, ["element", "year"], "raw")
    scale = F.lit(None).cast("double")
    for e, d in divisors.items():
        scale = F.when(F.col("element") == e, F.lit(d)).otherwise(scale)
    x = F.col("raw") / scale
    log_x = F.when(F.col("element").isin(list(log_elements)) & (x > 0), F.log(x))
    return long.select("element", F.col("year").cast("int").alias("year"), *keys,
                       x.alias("x"), F.col("num_visitors").cast("double").alias("y"),
                       log_x.alias("log_x"))


def _line_sums(x: str, y: str) -> list[Column]:
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return [F.regr_count(yc, xc).alias("n"),
            F.regr_sxx(yc, xc).alias("_sxx"), F.regr_syy(yc, xc).alias("_syy"),
            F.regr_sxy(yc, xc).alias("_sxy"),
            F.regr_avgx(yc, xc).alias("_mx"), F.regr_avgy(yc, xc).alias("_my")]


def _line_statistics(min_n: int = 3) -> list[Column]:
    ok = (F.col("n") >= min_n) & (F.col("_sxx") > 0)
    slope = F.try_divide(F.col("_sxy"), F.col("_sxx"))
    r = F.when(F.col("_syy") > 0, F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))).otherwise(F.lit(0.0))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    df = (F.col("n") - 2).cast("double")
    return [F.col("n"),
            F.when(ok, slope).alias("slope"),
            F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
            F.when(ok, r).alias("r_value"),
            F.when(ok & (df > 0), two_sided_p_from_r(r, df)).alias("p_value"),
            F.when(ok & (df > 0), F.sqrt(F.try_divide((1 - r * r) * F.col("_syy"), F.col("_sxx") * df))).alias("std_err")]


def linear_regression(points: DataFrame, by: Sequence[str] = SERIES, x: str = "x", y: str = "y",
                      min_n: int = 3) -> DataFrame:
    """Least-squares line of y on x per group: n, slope, intercept, r_value,
    two-sided p_value (Student t, n - 2 degrees of freedom) and std_err of
    the slope. All NULL when n < ``min_n`` or x is constant."""
    return points.groupBy(*by).agg(*_line_sums(x, y)).select(*by, *_line_statistics(min_n))


def _shape_sums(col: str, require_all: str | None) -> list[Column]:
    v = F.col(col).cast("double")
    valid = F.lit(True) if require_all is None else F.col(require_all)
    return [F.count(F.lit(1)).alias("_rows"), F.skewness(v).alias("_g1"),
            (F.kurtosis(v) + 3.0).alias("_b2"), F.bool_and(valid).alias("_valid")]


def _shape_statistics() -> list[Column]:
    g1, b2 = F.when(F.col("_valid"), F.col("_g1")), F.when(F.col("_valid"), F.col("_b2"))
    return [g1.alias("g1"), b2.alias("b2"), normality_p(F.col("_rows"), g1, b2).alias("normal_p")]


def normality_test(points: DataFrame, by: Sequence[str] = SERIES, col: str = "x",
                   require_all: str | None = None) -> DataFrame:
    """D'Agostino-Pearson K^2 test per group: n, population skewness g1,
    population kurtosis b2 (3 for a normal law) and normal_p.

    With ``require_all`` (a boolean column), a group in which that column is
    false on any row gets NULL moments and p-value: used to reject a log
    sample with a non-positive input instead of silently shrinking it.
    """
    return (points.groupBy(*by).agg(*_shape_sums(col, require_all))
            .select(*by, F.col("_rows").alias("n"), *_shape_statistics()))


def _sample_sums(a: str, b: str) -> list[Column]:
    va, vb = F.col(a).cast("double"), F.col(b).cast("double")
    return [F.count(va).alias("_na"), F.avg(va).alias("_ma"), F.var_samp(va).alias("_va"),
            F.count(vb).alias("_nb"), F.avg(vb).alias("_mb"), F.var_samp(vb).alias("_vb")]


def _difference_statistics() -> list[Column]:
    df = (F.col("_na") + F.col("_nb") - 2).cast("double")
    pooled = F.try_divide((F.col("_na") - 1) * F.col("_va") + (F.col("_nb") - 1) * F.col("_vb"), df)
    se = F.sqrt(pooled * (F.lit(1.0) / F.col("_na") + F.lit(1.0) / F.col("_nb")))
    t = F.when((df > 0) & (pooled > 0), F.try_divide(F.col("_ma") - F.col("_mb"), se))
    return [t.alias("t_stat"), F.when(t.isNotNull(), student_t_two_sided_p(t, df)).alias("t_p")]


def two_sample_ttest(points: DataFrame, by: Sequence[str] = SERIES, a: str = "x",
                     b: str = "y") -> DataFrame:
    """Two-sided, pooled-variance two-sample t-test of column ``a`` against
    column ``b`` per group: t_stat and t_p."""
    return points.groupBy(*by).agg(*_sample_sums(a, b)).select(*by, *_difference_statistics())


def series_tests(points: DataFrame, by: Sequence[str] = SERIES, x: str = "x", y: str = "y",
                 shape_of: str = "x", require_all: str | None = None) -> DataFrame:
    """The regression of y on x, the normality test of ``shape_of`` and the
    t-test of x against y per group, from one aggregate over the points."""
    return (points.groupBy(*by)
            .agg(*_line_sums(x, y), *_shape_sums(shape_of, require_all), *_sample_sums(x, y))
            .select(*by, *_line_statistics(), *_shape_statistics(), *_difference_statistics()))


def fitted_line(points: DataFrame, by: Sequence[str] = SERIES, x: str = "x", y: str = "y") -> DataFrame:
    """Each point with ``fitted = slope * x + intercept`` of its group's
    least-squares line (needs n >= 2 and non-constant x, else NULL). The
    one-row-per-group coefficients are joined back; adaptive execution
    broadcasts them."""
    coef = linear_regression(points, by, x, y, min_n=2).select(*by, "slope", "intercept")
    return (points.join(coef, list(by), "left")
            .withColumn("fitted", F.col("slope") * F.col(x) + F.col("intercept"))
            .drop("slope", "intercept"))


def rank_correlation(points: DataFrame, by: Sequence[str] = SERIES, x: str = "x",
                     y: str = "y") -> DataFrame:
    """Spearman's rank correlation of x and y per group (ties get average
    ranks) with its two-sided p-value from the t approximation, n - 2
    degrees of freedom. NULL when n < 3 or either variable is constant."""
    both = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    ranked = with_average_rank(with_average_rank(both, by, x, "_rx"), by, y, "_ry")
    agg = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_ry", "_rx").alias("_sxx"), F.regr_syy("_ry", "_rx").alias("_syy"),
        F.regr_sxy("_ry", "_rx").alias("_sxy"))
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    rho = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
        F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))))
    out = agg.select(*by, "n", rho.alias("spearman_rho"))
    return out.withColumn("p_value", F.when(F.col("spearman_rho").isNotNull(), two_sided_p_from_r(
        F.col("spearman_rho"), (F.col("n") - 2).cast("double"))))


def cross_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row over all of ``df``: ``n``, each column's mean ``m_<i>``, and for
    i <= j the sum ``s_<i>_<j>`` of the products of deviations from the means."""
    v = [F.col(c).cast("double") for c in columns]
    return df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(v)],
                  *[F.regr_sxy(v[i], v[j]).alias(f"s_{i}_{j}") for i in range(len(v)) for j in range(i, len(v))])
