"""Repeated passages against a comparison of all 50-byte strings, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adrank.llm import passages


def kept_by_hand(docs: list[tuple]) -> list[tuple]:
    first: dict[bytes, float] = {}
    rows = [(float("inf") if i is None else i, (t or "").encode(), i) for i, t in docs]
    for i, text, _ in rows:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], float("inf")))
    out = []
    for i, text, doc_id in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        spans = [len(s) for s in bytes(gone).split(b"\0") if s]
        out.append((str(doc_id), len(text), len(spans), bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out)


def texts() -> list[tuple]:
    # Invented texts: passages cut at all places, copies, runs of one letter, and one line in most documents.
    pick = random.Random(6)
    letters = lambda n, of="abcdefgh ": "".join(pick.choices(of, k=n))
    passages_ = [letters(n) for n in (49, 50, 51, 60, 90, 400)]
    line = letters(40)
    docs = []
    for i in range(160):
        parts = [letters(pick.randint(0, 90))]
        for _ in range(pick.randint(0, 3)):
            p = pick.choice(passages_)
            at = pick.randint(0, max(0, len(p) - 50))
            parts += [p[at:at + pick.randint(45, 200)], letters(pick.randint(0, 30)), line, letters(pick.randint(0, 30), "éa")]
        docs.append((i, "".join(parts)))
    docs += [(200 + i, docs[i][1]) for i in range(20)] + [(300 + i, "x" * (50 + 7 * i)) for i in range(5)]
    docs += [docs[3], (None, docs[5][1]), (None, docs[5][1]), (5, passages_[-1]), (400, None), (401, ""), (402, "short"), (403, "ab" * 90)]
    pick.shuffle(docs)
    return docs


@pytest.mark.parametrize("piece", [70, 2**20])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(passages, "PIECE", piece)
    monkeypatch.setattr(passages, "BLOCK", 2**12)
    docs = texts()
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, spans int").repartition(3)
    found = passages.without_repeated_passages(frame).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in found) == kept_by_hand(docs)


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted_inside_their_groups():
    pick = random.Random(9)
    text = "".join(pick.choices("ab", k=400)) * 3 + "a" * 100
    starts = np.array(pick.sample(range(len(text) - 50), 700))
    group = np.sort(np.array(pick.choices([1, 2, 5], [1, 10, 300], k=700)))
    order = passages.Suffixes(passages.Hashed(text.encode()), starts).sorted(group)
    sort_key = lambda i: (group[i], text[starts[i]:starts[i] + 50])
    assert [sort_key(i) for i in order] == sorted(map(sort_key, range(700)))


def test_suffix_sort_reads_every_8_bytes_once(monkeypatch):
    read = []
    word = passages.Suffixes.word
    monkeypatch.setattr(passages.Suffixes, "word", lambda self, items, step: (read.append(len(items)), word(self, items, step))[1])
    text = "".join(random.Random(3).choices("ab", k=3000)) * 4
    starts = np.arange(len(text) - 50)
    passages.Suffixes(passages.Hashed(text.encode()), starts).sorted(np.zeros(len(starts), np.int64))
    assert sum(read) <= len(starts) * 7
