"""Robust locally weighted regression (LOWESS, Cleveland 1979) per series.

A series may have any length. It is sorted by x and cut into blocks of about
sqrt(n) points. On either side of a fit the weight (1 - |d / h|^3)^3 is a
polynomial in the offset d, so a block inside the radius h counts by its power
sums. Only the block around the fit and those at the ends of its window are read
point by point. Fits of one block whose windows begin in the same block form a
cell, one row with all that they need. So no task holds a whole series, and the
work grows with n * sqrt(n). A series of one block is smoothed at once.

``tolerance`` allows to fit only some points of a cell and to interpolate the
others: points are added wherever a fit and the interpolation differ.

Edge rules: a zero radius gives tied points weight rho_j; fewer than two
weights above 1e-12 return y_i; a weighted variance of offsets at most
1e-12 returns the weighted mean; a zero residual median sets rho to 1 for
zero residuals and 0 otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import comb

import numpy as np
import pyarrow as pa
from numpy.polynomial import polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.operators.ranks import with_position
from meteoscope.session import staged

EPS = 1e-12
POWERS = 12
# With v = 1 - |d| / h the weight is (3v - 3v^2 + v^3)^3, exact also near v = 0.
WEIGHT = np.array([0.0, 3.0, -3.0, 1.0])
WEIGHT = polynomial.polymul(polynomial.polymul(WEIGHT, WEIGHT), WEIGHT)
# Rows: coefficients of weight * (|d| / h)^a for a = 0, 1, 2.
MOMENTS = np.zeros((3, POWERS))
for _a, _factor in enumerate(([1.0], [1.0, -1.0], [1.0, -2.0, 1.0])):
    MOMENTS[_a, :len(WEIGHT) + _a] = polynomial.polymul(WEIGHT, _factor)
BINOMIAL = np.array([[comb(j, p) for p in range(POWERS)] for j in range(POWERS)], float)
LOWER = np.maximum(np.subtract.outer(np.arange(POWERS), np.arange(POWERS)), 0)


def _moved(sums: np.ndarray, middle: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Power sums of ``middle + scale * t`` from those of t (last axis)."""
    shift = BINOMIAL * middle[:, None, None] ** LOWER
    return np.einsum("njp,nbp->nbj", shift, sums * scale[:, None, None] ** np.arange(POWERS))


def power_sums(x: np.ndarray, y: np.ndarray, rho: np.ndarray) -> np.ndarray:
    """Sums of rho * t^p and rho * y * t^p, t running from -1 to 1 over a block."""
    half = (x[-1] - x[0]) / 2
    t = (x - (x[0] + x[-1]) / 2) / half if half else np.zeros(len(x))
    powers = t[:, None] ** np.arange(POWERS)
    return np.stack([rho @ powers, (rho * y) @ powers])


def _sums_of_points(x0: np.ndarray, h: np.ndarray, x: np.ndarray, y: np.ndarray, rho: np.ndarray) -> np.ndarray:
    """Per fit: the number of weights, then the weighted sums of 1, u, u^2, y and
    u * y, with u the offset from the fit. Few fits at a time bound the memory."""
    out, step = [], max(1, 2_000_000 // max(len(x), 1))
    for i in range(0, len(x0), step):
        u, radius = x - x0[i:i + step, None], h[i:i + step, None]
        far = np.abs(u)
        share = np.minimum(np.divide(far, radius, out=(far > 0).astype(float), where=radius > 0), 1)
        w = rho * (1 - share ** 3) ** 3
        wu = w * u
        out.append([(w > EPS).sum(axis=1), w.sum(axis=1), wu.sum(axis=1), (wu * u).sum(axis=1), w @ y, wu @ y])
    return np.concatenate(out, axis=1)


def _sums_of_blocks(x0: np.ndarray, h: np.ndarray, side: int, low: np.ndarray, high: np.ndarray,
                    alive: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The same from blocks that lie within the radius of every fit, all below
    (``side`` -1) or all above it (1)."""
    if not len(low):
        return np.zeros((6, len(x0)))
    middle, half = (low[0] + high[-1]) / 2, (high[-1] - low[0]) / 2
    one = half or 1.0
    sums = _moved(sums, ((low + high) / 2 - middle) / one, (high - low) / 2 / one).sum(axis=0)
    tied = h == 0
    h = np.where(tied, 1, h)
    at, reach = np.where(tied, 1, 1 - side * (middle - x0) / h), half / h
    s = _moved(np.broadcast_to(sums, (len(x0), *sums.shape)), at, -side * reach) @ MOMENTS.T
    nearest = 1 - np.clip(at + reach, 0, 1)
    return np.array([alive.sum() * ((1 - nearest ** 3) ** 3 > EPS), s[:, 0, 0], side * h * s[:, 0, 1],
                     h * h * s[:, 0, 2], s[:, 1, 0], side * h * s[:, 1, 1]])


def _fitted(sums: np.ndarray, y0: np.ndarray) -> np.ndarray:
    """Intercept of the weighted least-squares line of y on the offsets."""
    with np.errstate(invalid="ignore", divide="ignore"):
        many, w, u, uu, y, uy = sums
        mu, mean = u / w, y / w
        spread = uu / w - mu * mu
        line = mean - (uy / w - mu * mean) / spread * mu
    return np.where(many < 2, y0, np.where(spread <= EPS, mean, line))


def fitted_cell(x0: np.ndarray, y0: np.ndarray, own: int, left: int, ties: tuple[int, int], n: int, k: int,
                size: int, parts: dict[int, tuple], whole: tuple
                ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """The fits of a cell, as a function of the places in ``x0`` to fit, and their
    radii.

    ``parts`` has x, y and rho of the blocks read by points, ``whole`` the lowest
    x, the highest x, the number of weights and the power sums of all blocks.
    """
    right = (left * size + k - 1) // size
    # The k nearest points are neighbours in the sorted series. Their window begins
    # at the last one whose middle lies below the fit, or at the next.
    ahead = np.concatenate([parts[b][0] for b in (right, right + 1) if b in parts])
    offset = left * size + k - 1 - right * size
    first = parts[left][0][:n - k + 1 - left * size]
    middles = (first + ahead[offset:offset + len(first)]) / 2
    before = np.searchsorted(middles, x0)
    after = offset + before
    h = np.minimum(np.where(before > 0, x0 - first[before - 1], np.inf),
                   np.where(after < len(ahead), ahead[np.minimum(after, len(ahead) - 1)] - x0, np.inf))

    def fit(at: np.ndarray) -> np.ndarray:
        out = np.empty(len(at))
        for tied in (False, True):
            some = (h[at] == 0) == tied
            if not some.any():
                continue
            near = {own, *ties} if tied else {left, own, right, right + 1} & set(parts)
            sides = ((ties[0], own), (own, ties[1])) if tied else ((left, min(own, right)), (own, right))
            x, radius = x0[at][some], h[at][some]
            sums = _sums_of_points(x, radius, *(np.concatenate(c) for c in zip(*(parts[b] for b in sorted(near)))))
            for side, (a, b) in zip((-1, 1), sides):
                sums = sums + _sums_of_blocks(x, radius, side, *(c[a + 1:max(b, a + 1)] for c in whole))
            out[some] = _fitted(sums, y0[at][some])
        return out
    return fit, h


def _interpolated(cell: tuple[Callable[[np.ndarray], np.ndarray], np.ndarray], x: np.ndarray,
                  tolerance: float) -> np.ndarray:
    """All fits, or those between which a line misses no further fit by more
    than ``tolerance``. A gap is tried at its middle point and at its middle x,
    and no line crosses the end of tied points with a zero radius."""
    fit, h = cell
    if tolerance <= 0 or len(x) <= 16:
        return fit(np.arange(len(x)))
    ends = np.flatnonzero(np.diff(h == 0))
    marks = np.unique(np.concatenate([np.linspace(0, len(x) - 1, 17).astype(int), ends, ends + 1]))
    out = np.full(len(x), np.nan)
    out[marks] = fit(marks)
    a, b = marks[:-1], marks[1:]
    while (b - a > 1).any():
        a, b = a[b - a > 1], b[b - a > 1]
        tries = np.sort([(a + b) // 2, np.clip(np.searchsorted(x, (x[a] + x[b]) / 2), a + 1, b - 1)], axis=0)
        off = np.zeros(len(a), bool)
        for at in tries:
            out[at] = fit(at)
            share = np.divide(x[at] - x[a], x[b] - x[a], out=np.zeros(len(a)), where=x[b] > x[a])
            off |= np.abs(out[at] - out[a] - share * (out[b] - out[a])) > tolerance
        a, b = np.concatenate([a[off], *tries[:, off]]), np.concatenate([*tries[:, off], b[off]])
    done = ~np.isnan(out)
    return np.where(done, out, np.interp(x, x[done], out[done]))


def _robustness(e: np.ndarray, s: float) -> np.ndarray:
    """(1 - (e / 6s)^2)^2 for |e| < 6s, with s the median absolute residual."""
    if s == 0:
        return (e == 0).astype(float)
    return (1 - np.minimum(np.abs(e) / (6 * s), 1) ** 2) ** 2


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Each row as a batch and as a dictionary; lists of numbers become arrays."""
    def value(scalar: pa.Scalar):
        if isinstance(scalar, pa.ListScalar) and not pa.types.is_nested(scalar.type.value_type):
            return scalar.values.to_numpy(zero_copy_only=False)
        return [{k: value(v) for k, v in s.items()} for s in scalar] if isinstance(
            scalar, pa.ListScalar) else scalar.as_py()

    for batch in batches:
        names = [name for name in batch.schema.names if name != "series"]
        for i in range(batch.num_rows):
            yield batch.slice(i, 1), {name: value(batch.column(name)[i]) for name in names}


def _out(row: pa.RecordBatch, **made) -> pa.RecordBatch:
    """The row's series with further columns; an array becomes one list."""
    columns = [pa.array([v]) for v in made.values()]
    return pa.RecordBatch.from_arrays([row.column("series"), *columns], ["series", *made])


def _whole_series(iterations: int):
    """All passes over series of one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, r in _rows(batches):
            x, y, n = r["x"], r["y"], len(r["x"])
            rho = np.ones(n)
            for _ in range(iterations + 1):
                fit = fitted_cell(x, y, 0, 0, (0, 0), n, r["k"], n, {0: (x, y, rho)},
                                  (np.empty(0), np.empty(0), np.empty(0), np.empty((0, 2, POWERS))))
                fitted = _interpolated(fit, x, r["tolerance"])
                rho = _robustness(y - fitted, float(np.median(np.abs(y - fitted))))
            yield _out(batch, first=0, fitted=fitted)
    return run


def _block_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, r in _rows(batches):
        x, at = r["x"], (r["k"] - 1) % r["size"]
        yield _out(batch, block=r["block"], low=x[0], high=x[-1], at=x[at] if at < len(x) else np.nan,
                   alive=int((r["rho"] > EPS).sum()), sums=power_sums(x, r["y"], r["rho"]).ravel())


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of a block whose fits need the same blocks."""
    for batch, r in _rows(batches):
        size, k, low, high = r["size"], r["k"], r["low"], r["high"]
        starts = np.arange((r["n"] - k) // size + 1)  # blocks in which a window can begin
        middles = (low[starts] + r["at"][starts + (k - 1) // size]) / 2
        x = r["x"]
        keys = np.stack([np.maximum(np.searchsorted(middles, x) - 1, 0), np.searchsorted(high, x),
                         np.searchsorted(low, x, "right") - 1])
        cuts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(x)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            left, *ties = keys[:, a].tolist()
            right = (left * size + k - 1) // size
            yield _out(batch, own=r["block"], start=int(a), stop=int(b), left=left, ties=ties,
                       needs=[b for b in sorted({left, r["block"], right, right + 1, *ties}) if b < len(low)])


def _cell_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, r in _rows(batches):
        parts = {p["block"]: (p["x"], p["y"], p["rho"]) for p in r["parts"]}
        x, y, _ = (c[r["start"]:r["stop"]] for c in parts[r["own"]])
        fit = fitted_cell(x, y, r["own"], r["left"], tuple(r["ties"]), r["n"], r["k"], r["size"], parts,
                          (r["low"], r["high"], r["alive"], r["sums"].reshape(-1, 2, POWERS)))
        yield _out(batch, block=r["own"], start=r["start"], fitted=_interpolated(fit, x, r["tolerance"]))


def _long_series(blocks: DataFrame, iterations: int) -> DataFrame:
    """One pass after the other over the blocks of all series with several."""
    series = f"series {blocks.schema['series'].dataType.simpleString()}"
    blocks = staged(blocks.withColumn("rho", F.transform("x", lambda _: F.lit(1.0))), "lowess")
    sizes = blocks.select("series", "n", "k", "size", "tolerance").distinct()
    cells = None
    for passes_left in reversed(range(iterations + 1)):
        facts = blocks.mapInArrow(_block_facts, f"{series}, block long, low double, high double, at double, "
                                                "alive long, sums array<double>")
        whole = staged(facts.groupBy("series").agg(F.sort_array(F.collect_list(F.struct(
            "block", "low", "high", "at", "alive", "sums"))).alias("b")).select(
                "series", *[F.col(f"b.{c}").alias(c) for c in ("low", "high", "at", "alive")],
                F.flatten("b.sums").alias("sums")), "lowess")
        if cells is None:
            cells = staged(blocks.select("series", "n", "k", "size", "block", "x").join(
                whole.select("series", "low", "high", "at"), "series").mapInArrow(
                    _cells, f"{series}, own long, start long, stop long, left long, ties array<long>, "
                            "needs array<long>"), "lowess")
        ready = (cells.withColumn("block", F.explode("needs"))
                 .join(blocks.select("series", "block", "x", "y", "rho"), ["series", "block"])
                 .groupBy("series", "own", "start", "stop", "left", "ties")
                 .agg(F.collect_list(F.struct("block", "x", "y", "rho")).alias("parts"))
                 .join(sizes, "series").join(whole.drop("at"), "series"))
        fits = (ready.mapInArrow(_cell_fits, f"{series}, block long, start long, fitted array<double>")
                .groupBy("series", "block")
                .agg(F.flatten(F.sort_array(F.collect_list(F.struct("start", "fitted"))).fitted).alias("fitted")))
        if not passes_left:
            return fits.join(sizes, "series").select(
                "series", (F.col("block") * F.col("size")).alias("first"), "fitted")
        blocks = staged(blocks.drop("rho").join(fits, ["series", "block"]).withColumn(
            "e", F.zip_with("y", "fitted", lambda y, f: y - f)).drop("fitted"), "lowess")
        far = with_position(blocks.select("series", "n", F.explode(F.transform("e", F.abs)).alias("far")),
                            ["series"], ["far"])
        median = (far.where("position IN ((n - 1) DIV 2, n DIV 2)")
                  .groupBy("series").agg(F.avg("far").alias("s")))
        rho = F.expr("transform(e, v -> IF(s = 0, IF(v = 0, 1D, 0D), pow(1 - pow(least(abs(v) / (6 * s), 1D), 2), 2)))")
        blocks = staged(blocks.join(median, "series").withColumn("rho", rho).drop("e", "s"), "lowess")


def lowess(points: DataFrame, by: Sequence[str], frac: float = 2.0 / 3.0, iterations: int = 3,
           tolerance: float = 0.0, least_block: int = 512) -> DataFrame:
    """LOWESS per series: every row of ``points`` (columns ``by``, x, y and any
    others) with ``fitted``, after one fit and ``iterations`` robustness passes.

    The neighbourhood has k = floor(frac * n) points, held within [2, n]. Each pass
    interpolates where that misses its fits by no more than ``tolerance`` times the
    range of y; 0 fits every point. Rows whose x or y is NULL or not finite are in
    no series and get NULL.
    """
    usable = F.coalesce((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")), F.lit(False))
    placed = with_position(points.withColumn("__usable", usable), [*by, "__usable"], ["x", "y"], "__at").withColumn(
        "series", F.struct(*by)).withColumn("__at", F.when(F.col("__usable"), F.col("__at")))
    rows = placed.where("__usable").select(
        "series", "__at", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    n = F.count(F.lit(1))
    sizes = rows.groupBy("series").agg(
        n.alias("n"), F.least(n, F.greatest(F.lit(2), F.floor(frac * n + 1e-10))).alias("k"),
        F.greatest(F.lit(least_block), F.ceil(F.sqrt(n))).alias("size"),
        ((F.max("y") - F.min("y")) * tolerance).alias("tolerance"))
    blocks = staged(
        rows.join(sizes, "series").withColumn("block", F.floor(F.col("__at") / F.col("size")))
        .groupBy(*sizes.columns, "block").agg(F.sort_array(F.collect_list(F.struct("__at", "x", "y"))).alias("p"))
        .select(*sizes.columns, "block", F.col("p.x").alias("x"), F.col("p.y").alias("y")), "lowess")
    fits = blocks.where("n <= size").mapInArrow(
        _whole_series(iterations), f"series {blocks.schema['series'].dataType.simpleString()}, "
                                   "first long, fitted array<double>")
    long = blocks.where("n > size")
    if not long.isEmpty():
        fits = fits.union(_long_series(long, iterations))
    fits = fits.select("series", "first", F.posexplode("fitted").alias("at", "fitted")).select(
        "series", (F.col("first") + F.col("at")).alias("__at"), "fitted")
    return placed.join(fits, ["series", "__at"], "left").select(*points.columns, "fitted")


def lowess_approx(points: DataFrame, by: Sequence[str], error: float = 0.01, **settings) -> DataFrame:
    """LOWESS for long series at lower cost, within ``error`` times the range of y
    of the exact curve. Each pass interpolates to a fiftieth of that, as
    its misses also shift the weights of the passes after it."""
    return lowess(points, by, tolerance=error / 50, **settings)
