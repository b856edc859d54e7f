"""SimHash near-duplicates, linked exactly with vantage-point trees.

A fingerprint holds, for each of 64 bits, what most of a text's word shingles have in their hash.
Texts whose fingerprints differ in few bits are linked, and linked texts form a component.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen point: the near half
goes one way, the far half the other. By the triangle inequality two fingerprints within k bits
differ by at most k in that distance, so a link across the split lies in a narrow band beside the
boundary. Points in the band on one side also visit the other. The upper levels, fitted on a
bounded sample, deal the fingerprints into shards. Shards that are still crowded are split again, all
at once and each by a sample of its own; inside a shard the same split goes on until few enough are
left to compare all. The samples decide only how even the shards are, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import map_slices, record, return_freed, stored, table, texts_of
from adrank.llm.rowstore import PART, ROW, RowStore
from adrank.operators.graph import components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
SHARD = 20_000  # fingerprints to a shard, about
SAMPLE = 32_768  # fingerprints that the upper tree is fitted on, at most about twice as many
CROWDED = 200_000  # a shard with more fingerprints is split again
LEAF = 512  # fingerprints that are compared with each other


def fingerprint(text: str, size: int) -> int:
    """SimHash over the text's shingles of ``size`` words; 0 for a text without words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    hash_ = xxhash.xxh64_digest
    hashes = [hash_(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])] or [hash_(joined, SEED)]
    ones, data = np.zeros(64, np.int64), np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)
    for i in range(0, len(data), 255):  # so many ones still fit a byte
        ones += np.unpackbits(data[i:i + 255], axis=1).sum(0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def bits_apart(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point).astype(np.int64)


class Split:
    """One node of a vantage-point tree: points within ``radius`` of ``point`` are near, others far."""

    def __init__(self, points: np.ndarray, max_bits: int, seed: int = 0):
        best = None
        for point in points[np.random.default_rng(seed).integers(0, len(points), 8)]:
            at = np.cumsum(np.bincount(bits_apart(points, point), minlength=65 + max_bits)) / len(points)
            for radius in range(64):
                inner = at[radius]
                for near_visits in (True, False):  # which side's band visits the other
                    band = inner - (at[radius - max_bits] if radius >= max_bits else 0) if near_visits else at[radius + max_bits] - inner
                    larger = max(inner + band * (not near_visits), 1 - inner + band * near_visits)
                    cost = larger + band
                    if best is None or cost < best[0]:
                        best = cost, larger, point, radius, near_visits
        _, self.larger, self.point, self.radius, self.near_visits = best
        self.max_bits = max_bits

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the points that go to the near and to the far side; some go to both."""
        d = bits_apart(points, self.point)
        near = d <= self.radius
        if self.near_visits:
            return near, ~near | (near & (d > self.radius - self.max_bits))
        return near | (d <= self.radius + self.max_bits), ~near


def spread_smallest(least: np.ndarray, pairs) -> np.ndarray:
    """Give each point the smallest index that it reaches; ``pairs()`` yields (from, to) index arrays, both ways."""
    while True:
        before = least.copy()
        for a, b in pairs():
            np.minimum.at(least, a, least[b])
        least = least[least]
        if (least == before).all():
            return least


def linked(points: np.ndarray, max_bits: int, depth: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct ``points`` within ``max_bits`` of each other, as few as a tree needs per leaf."""
    if len(points) <= LEAF:
        a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits)
        pairs = lambda: [(a, b)]
        if len(a) == len(points):
            return
    else:
        split = Split(points[:: max(1, len(points) // 2048)], max_bits, depth)
        near, far = split.sides(points)
        if max(near.sum(), far.sum()) < 0.9 * len(points):
            yield from linked(points[near], max_bits, depth + 1)
            yield from linked(points[far], max_bits, depth + 1)
            return
        # Too dense to split: look up every fingerprint within reach of each point instead.
        points = np.sort(points)
        masks = [np.uint64(sum(1 << k for k in c)) for n in range(1, max_bits + 1) for c in combinations(range(64), n)]

        def pairs():
            for mask in masks:
                other = points ^ mask
                at = np.minimum(np.searchsorted(points, other), len(points) - 1)
                found = np.flatnonzero(points[at] == other)
                yield found, at[found]

    least = spread_smallest(np.arange(len(points)), pairs)
    moved = np.flatnonzero(least != np.arange(len(points)))
    if len(moved):
        yield points[moved], points[least[moved]]


def shard_tree(sample: np.ndarray, levels: int, max_bits: int) -> list[Split | None]:
    """The upper splits by heap position; None where a split would not part the sample."""
    nodes, members = [], [sample]
    for level in range(levels):
        below = []
        for i, points in enumerate(members):
            split = Split(points, max_bits, i) if len(points) >= 64 else None
            if split is None or split.larger > 0.9:
                nodes.append(None)
                below += [points, points[:0]]
            else:
                nodes.append(split)
                near, far = split.sides(points)
                below += [points[near], points[far]]
        members = below
    return nodes


def split_crowded(shards: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Split each shard of more than ``crowded`` fingerprints until it has fewer, or is too dense to part.

    ``shards``: a stored table (shard, fingerprint) whose shards are numbered like the nodes of a binary heap.
    Every round halves all crowded shards together, so rounds grow with the logarithm of the largest one.
    """
    def choose(sample: pa.Table) -> pa.Table:
        split = Split(sample.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        found = pa.table({
            "shard": sample.column("shard").slice(0, 1), "point": [int(split.point.view(np.int64))],
            "near_to": pa.array([split.radius + max_bits * (not split.near_visits)], pa.int32()),
            "far_from": pa.array([split.radius - max_bits * bool(split.near_visits)], pa.int32())})
        return found if split.larger <= 0.9 else found.slice(0, 0)

    while True:
        sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded)
        every = F.greatest(F.lit(1), F.floor(F.col("n") / 2048))
        sample = shards.join(sizes, "shard").where(F.pmod(F.xxhash64("fingerprint", "shard"), every) == 0)
        splits = stored(sample.select("shard", "fingerprint").groupBy("shard").applyInArrow(
            choose, "shard bigint, point bigint, near_to int, far_from int"), "splits")
        if splits.isEmpty():
            return shards
        bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("point")))
        sides = F.array_compact(F.array(F.when(F.col("point").isNull(), F.col("shard")),
                                        F.when(bits <= F.col("near_to"), F.col("shard") * 2),
                                        F.when(bits > F.col("far_from"), F.col("shard") * 2 + 1)))
        shards = stored(shards.join(splits, "shard", "left").select(F.explode(sides).alias("shard"), "fingerprint"), "shards")


def near_links(distinct: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between rows of ``distinct`` (fingerprint) that connect all within ``max_bits``."""
    spark, n = distinct.sparkSession, distinct.count()
    levels = min(max(0, (n // SHARD).bit_length()), (SAMPLE // 64).bit_length() - 1)
    every = max(1, n // SAMPLE)
    rows = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).collect() if levels else []
    tree = spark.sparkContext.broadcast(shard_tree(np.array([r[0] for r in rows], np.int64).view(np.uint64), levels, max_bits))

    def route():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            points = batch.column(0).to_numpy().view(np.uint64)
            shard = np.zeros(len(points), np.int32)
            for level in range(levels):
                near, far = np.ones(len(points), bool), np.zeros(len(points), bool)
                for node in np.unique(shard):
                    split, own = tree.value[2**level - 1 + node], np.flatnonzero(shard == node)
                    if split is not None:
                        near[own], far[own] = split.sides(points[own])
                points, shard = np.concatenate([points[near], points[far]]), np.concatenate([2 * shard[near], 2 * shard[far] + 1])
            return record({"shard": shard.astype(np.int64) + 2**levels, "fingerprint": points.view(np.int64)})

        return step

    def links(shard: pa.Table) -> pa.Table:
        points = np.unique(shard.column("fingerprint").to_numpy()).view(np.uint64)
        found = [*linked(points, max_bits), (points[:0], points[:0])]
        links = pa.table({c: np.concatenate([f[i] for f in found]).view(np.int64) for i, c in enumerate("ab")})
        return_freed()
        return links

    shards = stored(map_slices(distinct, route, "shard bigint, fingerprint bigint"), "shards")
    return split_crowded(shards, max_bits, crowded).groupBy("shard").applyInArrow(links, "a bigint, b bigint")


def fingerprints(docs: DataFrame, shingle: int, *keys: str) -> DataFrame:
    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array([fingerprint(t, shingle) for t in texts_of(batch, 0)], np.uint64).view(np.int64)
            return record({c: batch.column(c) for c in keys} | {"fingerprint": found})

        return step

    rows = docs.select("text", *keys)
    return map_slices(rows, start, ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys) + ", fingerprint bigint")


def near_duplicate_components(docs: DataFrame, shingle: int = 3, max_bits: int = 2, *keys: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint, its component and the smallest doc_id in there.

    Fingerprints that differ in at most ``max_bits`` bits are linked, equal ones included. Texts
    without words, null ones too, have fingerprint 0 and are linked like any other. A null doc_id
    counts only where a component has no other. ``component`` is a fingerprint of the component and tells
    components apart even if their doc_ids are null or equal. ``keys`` are further columns to keep.
    """
    rows = stored(fingerprints(docs, shingle, "doc_id", *keys), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    found = components(near_links(first.select("fingerprint"), max_bits), [])
    member = first.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = member.groupBy("component").agg(F.min("first").alias("smallest"))
    linked_ = member.join(smallest, "component").select("fingerprint", "smallest", "component")
    ids = first.join(linked_, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"), F.coalesce("component", "fingerprint").alias("component"))
    return rows.join(ids, "fingerprint", "left").select("doc_id", *keys, "fingerprint", "component_id", "component")


def one_of_each_component(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest doc_id, of equal ones the first stored."""
    store = RowStore(docs)
    rows = stored(near_duplicate_components(store.rows(), shingle, max_bits, PART, ROW), "components")
    keep = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("fingerprint", "component").agg(F.min(ROW).alias("keep"))
    keep = keep.groupBy("component").agg(F.min("keep").alias("keep"))
    extra = rows.join(keep, "component").where(F.col(ROW) != F.col("keep")).select(PART, ROW)
    kept = store.write_matching(extra, ROW, "left_anti", "one-each").select(*[f"`{c}`" for c in store.columns])
    store.forget()
    return kept


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    found = near_duplicate_components(table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
