"""Exact and near duplicates against brute force, on made-up rows with nulls, repeats and hot groups."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from adrank.llm import simhash
from adrank.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode, without_copies

WORDS = [f"w{i}" for i in range(60)]


def rows() -> list[tuple]:
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=80)) for _ in range(60)]
    near = [t.replace("w1 ", "w2 ", 1) for t in texts[:30]]
    out = [(i, t, "x") for i, t in enumerate([*texts, *near, *["a  hot\ttext"] * 40, *["a hot text"] * 40, None, "", " ", "\n\n"])]
    pick.shuffle(out)
    return [*out, out[0], (None, "a hot text", None), (None, "only null id", None)]


def frame(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, _store_row string").repartition(4)


@pytest.mark.parametrize("n,top", [(0, 10), (1, 2**63), (3, 3), (500, 2**64 - 1), (5000, 9000)])
def test_golomb_round_trip(n, top):
    values = np.unique(np.random.default_rng(n).integers(0, top, n, dtype=np.uint64))
    assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def test_exact_groups_equal_brute_force(spark):
    import re
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    wanted = {(i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids}
    found = exact_duplicates(frame(spark)).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == wanted and len(found) == len(rows())
    assert sum(r["kept"] for r in found) == len(groups)
    kept = without_copies(frame(spark))
    assert kept.count() == len(groups) and kept.columns[:2] == ["doc_id", "text"]
    assert exact_duplicates(frame(spark).limit(0)).count() == 0


def fingerprint_by_hand(text: str) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(points: dict[int, int], max_bits: int) -> dict[int, int]:
    least = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for i in points:
            best = min(least[j] for j in points if (points[i] ^ points[j]).bit_count() <= max_bits)
            changed |= best < least[i]
            least[i] = min(best, least[i])
    return least


def test_near_duplicates_equal_brute_force(spark):
    known = {i: fingerprint_by_hand(t or "") for i, t, _ in rows() if i is not None}
    wanted = components_by_hand(known, 2)
    found = simhash.near_duplicate_components(frame(spark)).where("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (known[i], wanted[i]) for i in known}
    kept = simhash.one_of_each_component(frame(spark)).collect()
    assert {r["doc_id"] for r in kept if r["doc_id"] is not None} == set(wanted.values())
    assert simhash.one_of_each_component(frame(spark).limit(0)).count() == 0


def test_unrelated_texts_with_null_or_equal_ids_all_stay(spark):
    pick = random.Random(8)
    a, b, c, d = (" ".join(pick.choices(WORDS, k=80)) for _ in range(4))
    docs = spark.createDataFrame([(None, a), (None, a), (None, b), (7, c), (7, d), (9, d)], "doc_id long, text string")
    kept = simhash.one_of_each_component(docs).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept if r["doc_id"]) == sorted([(c, 7), (d, 7)])
    assert sorted(r["text"] for r in kept if r["doc_id"] is None) == sorted([a, b])


@pytest.mark.parametrize("dense", [False, True])
def test_tree_search_connects_what_brute_force_connects(dense, monkeypatch):
    random_ = np.random.default_rng(7)
    monkeypatch.setattr(simhash, "LEAF", 40)
    base = random_.integers(0, 2**63, 1 if dense else 300, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random_.integers(0, 64, (3, 600), dtype=np.uint64), axis=0)
    points = np.unique(base[random_.integers(0, len(base), 600)] ^ flips)
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    wanted = simhash.spread_smallest(np.arange(len(points)), lambda: [(a, b)])
    links = [np.concatenate(x) for x in zip(*simhash.linked(points, 2), (points[:0], points[:0]))]
    x, y = (np.searchsorted(points, side) for side in links)
    found = simhash.spread_smallest(np.arange(len(points)), lambda: [(x, y), (y, x)])
    assert (found == wanted).all()


def test_crowded_shards_are_split_again_and_lose_no_link(spark):
    random_ = np.random.default_rng(11)
    base = random_.integers(0, 2**64, 900, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random_.integers(0, 64, (2, 3000), dtype=np.uint64), axis=0)
    points = np.unique(base[random_.integers(0, 900, 3000)] ^ flips)
    rows = spark.createDataFrame([(1, int(p)) for p in points.view(np.int64)], "shard long, fingerprint long")
    sizes = [r["count"] for r in simhash.split_crowded(rows, 2, 700).groupBy("shard").count().collect()]
    assert len(sizes) > 4 and max(sizes) <= 700 and sum(sizes) >= len(points)

    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    wanted = simhash.spread_smallest(np.arange(len(points)), lambda: [(a, b)])
    links = np.array([tuple(r) for r in simhash.near_links(rows.select("fingerprint"), 2, 700).collect()], np.int64).view(np.uint64)
    x, y = (np.searchsorted(points, links[:, side]) for side in (0, 1))
    found = simhash.spread_smallest(np.arange(len(points)), lambda: [(x, y), (y, x)])
    assert (found == wanted).all() and len(np.unique(wanted)) < len(points)
