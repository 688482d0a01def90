"""The most similar rows of each row, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.session import staged


def most_similar(profiles: DataFrame, k: int = 5, visits: int = 10, block: int = 2000) -> DataFrame:
    """The ``k`` rows at the smallest Euclidean distance from each row.

    ``profiles`` has ``id``, distinct text, and ``profile``, arrays of numbers of one
    length. About sqrt(n) rows, picked by a hash, are centres. Each row lies in the list
    of its nearest centre and is compared with the lists of its ``visits`` nearest ones,
    so up to ``visits``^2 rows all pairs are compared, and beyond that a close row can be
    missed. Long lists are cut into parts of about ``block`` rows. Returns ``id``,
    ``rank`` from 1, ``twin`` and ``distance``, rounded to 6 decimals; ties go to the
    smaller ``twin``.
    """
    profiles = staged(profiles.select("id", "profile"), "profiles")
    count = ceil(sqrt(profiles.count()))
    centres = np.array([r.profile for r in profiles.orderBy(F.xxhash64("id"), "id").limit(count).collect()])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.stack(rows["profile"].to_numpy()) if len(rows) else np.empty((0, 1))
            order = [np.argsort(((centres - p) ** 2).sum(axis=1), kind="stable")[:visits].tolist() for p in x]
            yield rows.assign(lists=order)

    placed = staged(profiles.mapInPandas(nearest, "id string, profile array<double>, lists array<int>"), "placed")
    members = placed.select(F.col("lists")[0].alias("list"), "id", "profile")
    parts = members.groupBy("list").agg(F.ceil(F.count("*") / block).alias("parts"))
    asking = placed.select(F.explode("lists").alias("list"), "id", "profile").join(parts, "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", "profile")
    held = members.join(parts, "list").select(
        "list", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "profile").groupBy("list", "part").agg(
        F.sort_array(F.collect_list(F.struct("id", "profile"))).alias("held"))
    askers = asking.groupBy("list").agg(F.ceil(F.count("*") / block).alias("shares"))
    asked = asking.join(askers, "list").groupBy(
        "list", "part", F.pmod(F.xxhash64("id"), "shares").alias("share")).agg(
        F.collect_list(F.struct("id", "profile")).alias("asked"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for asked_rows, held_rows in zip(rows["asked"], rows["held"]):
                ids = np.array([r["id"] for r in held_rows], object)
                x, out = np.stack([r["profile"] for r in held_rows]), []
                for r in asked_rows:
                    far = np.round(np.sqrt(((x - r["profile"]) ** 2).sum(axis=1)), 6)
                    best = [i for i in np.argsort(far, kind="stable")[:k + 1] if ids[i] != r["id"]][:k]
                    out += [(r["id"], ids[i], far[i]) for i in best]
                yield pd.DataFrame(out, columns=["id", "twin", "distance"])

    found = asked.join(held, ["list", "part"]).select("asked", "held").mapInPandas(
        compare, "id string, twin string, distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "twin"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "twin", "distance")
