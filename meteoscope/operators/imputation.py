"""Station means and gap filling.

A gap is filled with the station's mean over all its rows of all years.
The means are one small aggregate joined back on station: the join side is
one row per station, and adaptive execution broadcasts it once its real
size is known. A window over station would instead put every row of a hot
station into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MEASURES = ("tmax", "tmin", "prcp")


def station_means(df: DataFrame, measures: Sequence[str] = DEFAULT_MEASURES,
                  key: str = "station") -> DataFrame:
    """Per station: ``n_rows`` and ``avg_<m>``, the mean of each measure's
    non-NULL values over every row (NULL when there are none)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in measures])


def gap_fill(df: DataFrame, measures: Sequence[str] = DEFAULT_MEASURES,
             key: str = "station") -> DataFrame:
    """Keep every row and column and add, per measure, ``avg_<m>`` (the
    station mean) and ``<m>_filled`` (the value, or the mean when NULL).
    Rows with a NULL station are never filled."""
    means = df.groupBy(key).agg(
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in measures])
    joined = df.join(means, key, "left")
    out = [F.col(c) for c in df.columns]
    for m in measures:
        out += [F.col(f"avg_{m}"),
                F.coalesce(F.col(m).cast("double"), F.col(f"avg_{m}")).alias(f"{m}_filled")]
    return joined.select(*out)
