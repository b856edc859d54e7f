"""Byte-level BPE against the tokenizers library, and packing of its ids. Texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adrank.llm.bpe import RankArrayBpe, encode_documents, round_trip_digests
from adrank.llm.packing import pack, sequence_plan

PARTS = [" ", "  ", "\n", "\t", "a", "é", "don't", "'s", "12", "\x1c", "\x85", "\xa0", "<|endoftext|>", "中文", "!!", "😀", "́", "x" * 300,
         "ab" * 200, "\r\n", "Σ", "İ", "the", " word", "Straße"]


def odd_texts() -> list[str]:
    pick = random.Random(5)
    return ["", *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(500)), "long " * 3000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    texts, library = odd_texts(), Tokenizer.from_file(path(name))
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for remembered in (10, 10_000):  # caches that overflow change nothing
        got = RankArrayBpe(open(path(name), encoding="utf-8").read(), remembered).encode(texts)
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == wanted


def test_decoding_gives_the_text_back():
    bpe, texts = RankArrayBpe(open(path("byte_bpe_50k.json"), encoding="utf-8").read()), odd_texts()
    assert [bpe.decode(ids) for ids in bpe.encode(texts)] == texts


def test_documents_with_nulls_repeats_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", "z"), (3, "a b", "z")], "doc_id long, text string, ids string")
    rows = encode_documents(docs, path("byte_bpe_50k.json")).collect()
    assert [len(r["ids"]) // 4 for r in rows] == [0, 0, 2, 2] and rows[0].asDict().keys() == {"doc_id", "text", "ids"}
    assert [r["n_tokens"] for r in round_trip_digests(docs, path("byte_bpe_50k.json")).collect()] == [0, 0, 2, 2]
    assert round_trip_digests(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 130, 4096])
def test_plan_holds_every_piece_and_is_close_to_the_least(capacity):
    pick = random.Random(capacity)
    histogram = Counter(pick.randint(1, capacity) for _ in range(3000))
    plan = sequence_plan(histogram, capacity)
    held = Counter()
    for n, content in plan:
        assert sum(length * k for length, k in content) <= capacity
        for length, k in content:
            held[length] += n * k
    assert held == histogram
    least = sum(length * n for length, n in histogram.items()) / capacity
    assert sum(n for n, _ in plan) <= 1.03 * least + 2


def test_packed_pieces_have_no_gaps(spark):
    texts = {i: " ".join(["word"] * (i * 7 % 95)) for i in range(200)} | {500: None, 501: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows, sequences = pack(docs, path("word_bpe_49k.json"), capacity=50).collect(), defaultdict(list)
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc_id, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 50)):
            r, own = pieces.pop((doc_id, piece)), np.array(ids[start:start + 50], "<u4")
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
            sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50
    assert pack(docs.limit(0), path("word_bpe_49k.json")).count() == 0
