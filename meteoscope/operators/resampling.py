"""How far statistics depend on which points happen to be in a sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.operators.ranks import with_position
from meteoscope.operators.stats import SERIES

STATISTICS = ("slope", "intercept", "r_value")


def regression_intervals(points: DataFrame, by: Sequence[str] = SERIES, order: Sequence[str] = (),
                         repeats: int = 10_000, level: float = 0.95, block: int = 5_000) -> DataFrame:
    """Bootstrap intervals of the regression of y on x per group.

    Each of ``repeats`` resamples draws as many points as the group has, with
    replacement. Points lie in blocks of at most ``block``, dealt by their place in the
    order of x, y and ``order``. A resample first deals its draws to the blocks; each
    block then draws its share and adds it up, so drawn points never become rows. The
    same rows always give the same intervals. Returns a row per group and statistic:
    ``n``, ``estimate``, ``low`` and ``high``, NULL for fewer than 3 points and for
    constant x or y. Resamples with constant x or y are left out.
    """
    numbered = with_position(points.select(*by, "x", "y", *order), by, ["x", "y", *order], "place").drop(*order)
    facts = numbered.groupBy(*by).agg(
        F.count("*").alias("n"), ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
        F.min("x").alias("x0"), F.min("y").alias("y0")).withColumn("blocks", F.ceil(F.col("n") / block))

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, own = rows.sort_values("place"), int(key[-1])
        n, blocks = int(rows["n"].iloc[0]), int(rows["blocks"].iloc[0])
        x, y = (rows["x"] - rows["x0"]).to_numpy(float), (rows["y"] - rows["y0"]).to_numpy(float)
        terms, sums, ends = np.stack([x, y, x * x, y * y, x * y]), [], []
        sizes = np.bincount(np.arange(n) % blocks)
        shares = np.random.default_rng(n).multinomial(n, sizes / n, repeats)[:, own]
        rng = np.random.default_rng([n, own])
        for share in shares:
            times = np.bincount(rng.integers(0, len(x), share), minlength=len(x))
            drawn = y[times > 0]
            first, last = np.flatnonzero(times)[[0, -1]]
            sums.append(terms @ times)
            ends.append((x[first], x[last], drawn.min(), drawn.max()))
        out = pd.DataFrame(ends, columns=["low_x", "high_x", "low_y", "high_y"])
        return out.assign(**dict(zip([*by, "block"], key)), resample=np.arange(repeats), sums=sums)

    kinds = ", ".join(f"{c} {t}" for c, t in points.select(*by).dtypes)
    parts = (numbered.join(facts.where("n >= 3 AND varies"), list(by)).withColumn("block", F.col("place") % F.col("blocks"))
             .repartition(64, *by, "block").groupBy(*by, "block").applyInPandas(
                 resample, f"{kinds}, block long, resample long, sums array<double>, "
                           "low_x double, high_x double, low_y double, high_y double"))
    drawn = parts.groupBy(*by, "resample").agg(
        F.sort_array(F.collect_list(F.struct("block", "sums"))).alias("parts"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("ok")).where("ok")
    total = F.aggregate("parts", F.array(*[F.lit(0.0)] * 5), lambda a, p: F.zip_with(a, p["sums"], lambda u, v: u + v))
    fits = drawn.withColumn("sums", total).join(facts.drop("varies"), list(by)).selectExpr(
        *by, "n", "x0", "y0", *[f"sums[{i}] / n AS {c}" for i, c in enumerate(("x", "y", "xx", "yy", "xy"))]).selectExpr(
        *by, "x + x0 AS x", "y + y0 AS y", "xx - x * x AS xx", "yy - y * y AS yy", "xy - x * y AS xy").selectExpr(
        *by, "xy / xx AS slope", "y - xy / xx * x AS intercept", "xy / sqrt(xx * yy) AS r_value").groupBy(*by).agg(*[
            F.percentile(c, F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))).alias(f"range_{c}")
            for c in STATISTICS])
    known = _regression(numbered, by).where("n >= 3 AND varies").drop("n", "varies").join(fits, list(by))
    rows = F.inline(F.array(*[F.struct(
        F.lit(c).alias("statistic"), F.col(c).alias("estimate"), F.col(f"range_{c}")[0].alias("low"),
        F.col(f"range_{c}")[1].alias("high")) for c in STATISTICS]))
    empty = facts.select(*by, "n", F.explode(F.array(*map(F.lit, STATISTICS))).alias("statistic"))
    return empty.join(known.select(*by, rows), [*by, "statistic"], "left").select(
        *by, "statistic", "n", "estimate", "low", "high")


def _regression(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Slope, intercept and correlation per group, and whether x and y vary."""
    return points.groupBy(*by).agg(
        F.count("*").alias("n"), ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("r_value"))
