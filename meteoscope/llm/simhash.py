"""SimHash near-duplicates by a generalised pigeonhole search.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints
within ``max_bits`` must be close in at least one of a few groups of bits.
Bits that vary together share a group, and each group gets its own distance
threshold, chosen by dynamic programming on the candidates it would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import (connected_components, documents, in_cells, join_facts, map_texts,
                                   staged, whole_groups)

BITS = 64


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Signed 64-bit fingerprint of the lower-cased (A-Z) word shingles.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed
    42). Fewer words than ``shingle`` make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    width = min(shingle, len(words))
    starts = [0, *(gaps + 1).tolist()][:len(words) - width + 1]
    ends = [*gaps.tolist(), len(joined)][width - 1:]
    digest, total = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), 32768):
        hashes = b"".join([digest(joined[i:j], 42)
                           for i, j in zip(starts[k:k + 32768], ends[k:k + 32768])])
        total += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(
            0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big", signed=True)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many set both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            fp = batch.column(0).to_numpy().astype(">i8")
            for k in range(0, len(fp), 65536):
                bits = np.unpackbits(fp[k:k + 65536].view(np.uint8)).reshape(-1, BITS)
                bits = bits.astype(np.float32)
                both += (bits.T @ bits).astype(np.int64)
            n += len(fp)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(cells.size, dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    rows = prints.select("fp").mapInArrow(count, "cell int, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in rows:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, sizes: tuple[int, ...]) -> list[list[int]]:
    """Deal the bits to groups of the given sizes, correlated bits together."""
    share = both / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for size in sizes:
        group = [max(sorted(left), key=lambda i: sum(tie[i, j] for j in left if j != i))]
        left -= set(group)
        while len(group) < size:
            group.append(max(sorted(left), key=lambda i: tie[i, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], max_bits: int) -> list[int]:
    """A distance threshold per group; -1 leaves a group out.

    Two fingerprints within ``max_bits`` are within the threshold of some
    group as long as the thresholds add up to ``max_bits - groups + 1``.
    Dynamic programming takes the cheapest such split: keys written plus four
    times the pairs expected, from how often two fingerprints differ in each bit.
    """
    p = both.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    best = {0: (0.0, [])}
    for group in groups:
        at = np.array([1.0])
        for q in differ[group]:
            at = np.convolve(at, [1 - q, q])
        cost = {-1: 0.0} | {t: n * comb(len(group), t) + 2 * n * n * at[:t + 1].sum()
                            for t in range(max_bits + 1)}
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, c in cost.items():
                if total + t not in step or spent + c < step[total + t][0]:
                    step[total + t] = (spent + c, [*chosen, t])
        best = step
    return best[max_bits - len(groups) + 1][1]


def _links(ids: np.ndarray, fps: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links that connect the fingerprints of one cell wherever chains of
    close pairs do: each one reached is linked once, to the one that found it."""
    while len(fps) > 1:
        reached, ids, fps = [(ids[0], fps[0])], ids[1:], fps[1:]
        while reached and len(fps):
            node, fp = reached.pop()
            near = np.bitwise_count(fps ^ fp) <= max_bits
            if near.any():
                found = ids[near]
                yield np.full(len(found), node), found
                reached.extend(zip(found, fps[near]))
                ids, fps = ids[~near], fps[~near]


def link_close(prints: DataFrame, max_bits: int = 4, sizes: tuple[int, ...] = (16, 24, 24),
               block: int = 2048) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``fp`` and an ``id``. Two fingerprints have a
    chain of links between them exactly if a chain of close pairs does; a
    dense group gets one link per member, not one per pair. ``sizes`` are those
    of the groups of bits: a small one to match exactly, larger ones that still
    tell fingerprints apart when some of their bits are ignored.
    """
    n, both = bit_counts(prints)
    groups = group_bits(n, both, sizes)
    masks = []
    for group, t in zip(groups, thresholds(n, both, groups, max_bits)):
        # Within distance t of each other: equal once some t bits are ignored.
        masks += [_signed(sum(1 << (BITS - 1 - i) for i in group if i not in out))
                  for out in combinations(group, t)] if t >= 0 else []
    keys = (prints.select("id", "fp", F.posexplode(F.transform(
        F.array(*map(F.lit, masks)), lambda m: F.col("fp").bitwiseAND(m))))
        .select(F.xxhash64("pos", "col").alias("key"), "id", "fp"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    cells = in_cells(keys, shared, "key", F.col("fp"), block).select("cell", "id", "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            cell, ids, fps = (c.to_numpy() for c in table.columns)
            fps = fps.view(np.uint64)
            bounds = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] - 1))
            size = np.repeat(np.diff(bounds), np.diff(bounds))
            found = []
            small = size <= 16
            c, i, f = cell[small], ids[small], fps[small]
            for d in range(1, 16):
                near = (c[d:] == c[:-d]) & (np.bitwise_count(f[d:] ^ f[:-d]) <= max_bits)
                found.append((i[:-d][near], i[d:][near]))
            for s, e in zip(bounds[:-1], bounds[1:]):
                if e - s > 16:
                    found.extend(_links(ids[s:e], fps[s:e], max_bits))
            pairs = np.sort(np.array([np.concatenate(x) for x in zip(*found)]), axis=0)
            pairs = np.unique(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns one row per row of ``docs``: ``doc_id``, ``fp`` (signed long) and
    ``component_id``, the smallest ``doc_id`` reachable over fingerprints
    within ``max_bits`` bits, itself included. NULL and empty texts have
    fingerprint zero and are linked like any other; rows of equal text share a
    group; rows without a ``doc_id`` join a group but never name it. An empty
    table gives an empty result.
    """
    prints = staged(map_texts(docs, lambda t: (fingerprint(t, shingle),), {"fp": "long"}), "simhash")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    known = staged(classes.where("id IS NOT NULL"), "simhash-classes")
    roots = connected_components(link_close(known, max_bits))
    groups = known.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "fp", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "fp", "left").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest ``doc_id``; ``options`` go to ``near_duplicates``.

    Of rows that share a ``doc_id`` one stays; rows without one all stay.
    """
    groups = staged(near_duplicates(docs, **options), "groups")
    kept = join_facts(docs, staged(groups.where("doc_id > component_id").select("doc_id").distinct(),
                                   "near-copies"), "left_anti")
    known = groups.where("doc_id IS NOT NULL")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept.select(docs.columns)
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(
        kept.where("doc_id IS NULL")).select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, the fingerprint in hexadecimal."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
