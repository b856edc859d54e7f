"""Byte-level BPE encoding and decoding with contiguous rank arrays.

A text is cut into words by the vocabulary's split pattern. For each short word the encoder
holds its parts and, side by side in one array, the merge rank of every two neighbours. It
scans the array for the smallest rank (the leftmost of equals), deletes that boundary,
refreshes the ranks on both sides, and repeats until no neighbours can merge. Words of one
length are handled together as the rows of a matrix, since each round shortens every row by
one. Long words, where repeated scans would cost the square of the length, take their minimum
from a heap instead, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from adrank.llm.batches import map_slices, record, release_memory, table, texts_of

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BARE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
SPACES, CONTROLS = regex.compile(r"\s+"), regex.compile("[\x1c-\x1f]")  # str.split() also cuts at these controls
SHORT_WORD = 128  # bytes; longer words use the heap
NO_MERGE = np.int32(2**31 - 1)
ENCODED = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class RankArrayBpe:
    """Encoder and decoder for one byte-level vocabulary, given as the text of its JSON file.

    ``encode`` returns the ids as little-endian unsigned 32-bit integers. Strings of special
    tokens inside a text become those tokens. Vocabularies whose words carry an end mark are
    lower-cased, normalised to NFC and drop white space; the others keep every byte.
    ``remembered`` bounds the encodings kept of words, and of pieces between blanks.
    """

    def __init__(self, vocabulary: str, remembered: int = 150_000):
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.width = max(vocab.values()) + 2
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.int64(2**62)), np.append(order, 0).astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        symbols, end = byte_symbols(), spec["model"].get("end_of_word_suffix") or ""
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int32)
        self.last_ids = np.array([vocab[s + end] for s in symbols], np.int32)
        values = {s: bytes([b]) for b, s in enumerate(symbols)}
        texts = {i: b"".join(values[c] for c in t.removesuffix(end)) + b" " * (end != "" and t.endswith(end)) for t, i in vocab.items() if all(c in values for c in t.removesuffix(end))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts |= {i: t.encode() for t, i in special.items()}
        self.token_bytes = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.bare, self.split = end != "", regex.compile(BARE_SPLIT if end else SPLIT)
        self.remembered, self.words, self.pieces = remembered, {}, {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Encodings of words that all have the same length."""
        n, out = len(words[0]), [b""] * len(words)
        data = np.frombuffer(b"".join(words), np.uint8).reshape(-1, n)
        parts = self.byte_ids[data]
        parts[:, -1] = self.last_ids[data[:, -1]]
        names = np.arange(len(words))
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        while len(names):
            width = parts.shape[1]
            if width > 1:
                best = ranks.argmin(1)
                rank = ranks[np.arange(len(names)), best]
                done = rank == NO_MERGE
            else:
                done = np.ones(len(names), bool)
            if done.any():
                data, size = parts[done].astype("<u4").tobytes(), 4 * width
                for k, i in enumerate(names[done].tolist()):
                    out[i] = data[k * size:(k + 1) * size]
                if done.all():
                    break
                live = ~done
                names, parts, ranks, best, rank = names[live], parts[live], ranks[live], best[live], rank[live]
            rows = np.arange(len(names))
            parts[rows, best] = self.merged[rank]
            keep = np.ones(parts.shape, bool)
            keep[rows, best + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, best] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for side, has in ((best - 1, best > 0), (best, best < width - 2)):
                r, c = rows[has], side[has]
                ranks[r, c] = self.pair_ranks(parts[r, c], parts[r, c + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        parts = [*self.byte_ids[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last_ids[word[-1]])]
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        first = self.pair_ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has merged with another part since
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < n:
                    r = int(self.pair_ranks(np.array([parts[p]]), np.array([parts[q]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, p, parts[p], parts[q]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def learn_words(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.remembered:  # start afresh, with all that is needed now
            self.words, new = {}, words
        by_length: dict[int, list[str]] = defaultdict(list)
        for w in new:
            by_length[len(w) if w.isascii() else len(w.encode())].append(w)
        for n, ws in by_length.items():
            data = [w.encode() for w in ws]
            self.words.update(zip(ws, self.merge_short(data) if n <= SHORT_WORD else map(self.merge_long, data)))

    def learn_pieces(self, pieces: set[str]) -> None:
        """Remember the ids of pieces of text that are split by themselves, as ``encode`` cuts them.

        A piece with white space at its ends, where the split depends on what follows, gets None.
        """
        new = list(pieces.difference(self.pieces))
        if len(self.pieces) + len(new) > self.remembered:
            self.pieces, new = {}, list(pieces)
        full = new if self.bare else [p if p[0] == "\n" else " " + p for p in new]
        if not self.bare:
            ragged = {p for p, text in zip(new, full) if text[-1].isspace() or text[1].isspace()}
            self.pieces |= dict.fromkeys(ragged)
            new, full = [p for p in new if p not in ragged], [t for p, t in zip(new, full) if p not in ragged]
        words = self.split.findall((" " if self.bare else "").join(full))
        self.learn_words(set(words))
        following, ids = iter(words), self.words
        for piece, text in zip(new, full):
            word = next(following)
            left, found = len(text) - len(word), ids[word]
            while left:
                word = next(following)
                left -= len(word)
                found += ids[word]
            self.pieces[piece] = found

    def encode(self, texts: list[str]) -> list[bytes]:
        out, cut = [b""] * len(texts), {}  # cut: words at the start, then pieces
        for i, text in enumerate(texts):
            if self.special and any(s in text for s in self.special):
                out[i] = b"".join([self.special.get(t) or self.encode([t])[0] for t in self.cut_special.split(text) if t])
            elif self.bare:
                text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
                cut[i] = [], ([p for p in SPACES.split(text) if p] if CONTROLS.search(text) else text.split())
            elif text:
                first, *rest = text.replace("\n", " \n").split(" ")
                alone = first and "" not in rest and "\n" not in rest and not first[-1].isspace()
                cut[i] = (self.split.findall(first), rest) if alone else (self.split.findall(text), [])
        self.learn_pieces(set().union(*(pieces for _, pieces in cut.values())))
        for i, (_, pieces) in cut.items():
            if pieces and None in (found := list(map(self.pieces.__getitem__, pieces))):
                cut[i] = self.split.findall(texts[i]), []
            elif pieces:
                out[i] = b"".join(found)
        self.learn_words(set().union(*(words for words, _ in cut.values())))
        for i, (words, _) in cut.items():
            if words:
                out[i] = b"".join(map(self.words.__getitem__, words)) + out[i]
        return out

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ids`` (binary: little-endian unsigned 32-bit token ids) added.

    Null and empty texts have no ids. An existing column ``ids`` is replaced.
    """
    spark, kept = docs.sparkSession, docs.drop("ids")
    vocabulary = spark.sparkContext.broadcast(open(vocabulary_file, encoding="utf-8").read())

    def start():
        # Worker processes keep a broadcast value for later tasks, and with it what the encoder has learnt.
        if not hasattr(vocabulary, "encoder"):
            release_memory()
            vocabulary.encoder = RankArrayBpe(vocabulary.value)
        bpe = vocabulary.encoder

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = pa.array(bpe.encode(texts_of(batch, text)), pa.binary())
            return pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

        return step

    return map_slices(kept, start, StructType([*kept.schema.fields]).add("ids", BinaryType()))


def round_trip_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text): number of ids, digests of the ids and of the decoded text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(open(vocabulary_file, encoding="utf-8").read())

    def start():
        bpe = RankArrayBpe(vocabulary.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = bpe.encode(texts_of(batch, 1))
            return record({
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
            })

        return step

    return map_slices(docs.select("doc_id", "text"), start, ENCODED)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again, and return digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(table(spark, tables_dir, "documents", "doc_id", "text"), path)
