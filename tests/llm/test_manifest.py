"""The Merkle manifest against a tree built by hand, with blocks so small that several rounds are needed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adrank.llm import manifest
from adrank.llm.manifest import digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node int"


def leaf_by_hand(row: tuple, more: int = 0) -> str:
    values = [*row[:3], None if row[3] is None else row[3] + more, row[4]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_by_hand(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root, and for each leaf the (digest on the left, digest on the right) beside its way up."""
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, leaves in enumerate(under):
            run = runs[i // 2]
            for leaf in leaves:
                ways[leaf].append((run[0], "") if i % 2 else ("", "".join(run[1:])))
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    pick = random.Random(4)
    rows = [(i, pick.choice(["web", None]), lang, pick.choice([i, None]), pick.choice(["", None, "Zoë", "x" * 20_000]))
            for lang, n in [("en", 21), (None, 5), ("é", 1), ("", 8)] for i in range(n)]
    rows += [rows[0], (None, None, "en", None, None)]
    by_lang: dict = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append(r)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_by_hand(r)))
    trees = {lang: tree_by_hand([leaf_by_hand(r) for r in by_lang[lang]]) for lang in langs}
    root, tops = tree_by_hand([trees[lang][0] for lang in langs])
    wanted = []
    for lang, top in zip(langs, tops):
        for r, way in zip(by_lang[lang], trees[lang][1]):
            now = leaf_by_hand(r, 1)
            for left, right in way + top:
                now = digest(left, now, right)
            wanted.append((str(r[0]), leaf_by_hand(r), trees[lang][0], root, digest(*[x for side in way + top for x in side]), now, r[3] is None))
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    found = manifest.proofs(docs, n_chars=F.col("n_chars") + 1).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(wanted)


def test_unchanged_rows_are_verified_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 3, "abc", 0), (2, "a", "en", 3, "abd", 0)], SCHEMA)
    assert [r["verified"] for r in manifest.proofs(docs).collect()] == [True, True]
    assert manifest.proofs(docs.limit(0)).count() == 0
