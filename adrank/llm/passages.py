"""Removal of passages that an earlier document has as well, found by a suffix sort.

A passage repeats if 50 bytes of it do. Texts stay where they are stored, and three scans decide:

1. Each 50-byte string has an anchor, the 24-byte string in it with the smallest hash; equal strings have
   equal anchors. Parts exchange their anchors as Golomb-coded hashes and learn which ones other documents
   have too. On ordinary text that leaves a small share of the bytes.
2. What is left is cut into segments, runs of strings with one anchor. Each part sends each segment once
   to the anchor's owner. The owner sorts all suffixes of an anchor's segments, 8 bytes at a time: those that
   are equal so far are sorted by their next 8 bytes. Equal strings lie side by side then, and the smallest
   document that has them is known.
3. The answers go back to the parts, which cut the repeated bytes out.

Anchors that very many documents have are taken only by strings without any other. So a frequent line does
not bring all the texts around it together in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import record, return_freed, table
from adrank.llm.exact_dedup import MESSAGE, PER_OWNER, golomb_decode, golomb_encode
from adrank.llm.rowstore import PART, RowStore
from adrank.session import fresh_path, shuffles_dropped

LENGTH, ANCHOR = 50, 24
PIECE = 2**18  # bytes handled at once; longer texts go through in overlapping pieces
BLOCK = 2**18  # suffixes sorted at once, unless one anchor has more
FREQUENT = 64  # an anchor is frequent in more than one of 64 documents: few can be, whatever the number of documents
EVERYONE = -1  # the part whose mail all tasks read
LAST = 2**63 - 1  # the place of documents without an id

U = np.uint64
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(1).integers(0, 2**64, 256, dtype=U)
powers: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i up to ``n``."""
    if not powers or len(powers["up"]) <= n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(n + 1, base, U)
            steps[0] = 1
            powers[name] = np.cumprod(steps)
    return powers["up"], powers["down"]


class Hashed:
    """Bytes with their prefix polynomial hashes: any substring's hash takes a subtraction and a product."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        up, self.down = power_tables(len(data))
        self.prefix = np.zeros(len(data) + 1, U)
        np.cumsum(LETTERS[self.bytes] * up[:len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.down[start]

    def of_all(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, with their bits mixed so that they can be ordered."""
        value = (self.prefix[length:] - self.prefix[:-length]) * self.down[:len(self.prefix) - length]
        value ^= value >> U(32)
        value *= U(0xD6E8FEB86659FD93)
        value ^= value >> U(32)
        return value


# ---- suffix sort ---------------------------------------------------------------------------


class Suffixes:
    """Suffixes of ``text`` at ``starts``, compared by their first 50 bytes, 8 of them at a time."""

    STEPS = [*range(0, LENGTH - 8, 8), LENGTH - 8]  # the last 8 bytes may overlap with those before, which are equal by then

    def __init__(self, text: Hashed, starts: np.ndarray):
        self.starts = starts
        self.words = np.ndarray(max(0, len(text.bytes) - 7), ">u8", text.bytes, strides=(1,))

    def word(self, items: np.ndarray, step: int) -> np.ndarray:
        """8 bytes of each suffix as a number that orders like them."""
        return self.words[self.starts[items] + step].astype(U)

    def sorted(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes inside their groups (neighbours with equal ``group``).

        Suffixes that are equal so far stay together and are sorted by their next 8 bytes; the others have their place.
        """
        order = np.arange(len(group))
        at, tied = order, np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        for step in self.STEPS:
            alone = np.diff(tied, prepend=-1, append=-1) != 0
            open_ = ~(alone[1:] & alone[:-1])
            at, tied = at[open_], tied[open_]
            if not len(at):
                break
            items = order[at]
            word = self.word(items, step)
            sort = np.lexsort((word, tied))
            order[at], word = items[sort], word[sort]
            tied = np.cumsum((np.diff(tied, prepend=tied[:1]) != 0) | (word != np.concatenate([word[:1], word[:-1]])))
        return order

    def equal_runs(self, order: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A number for each suffix in ``order``, the same for neighbours whose first 50 bytes are equal."""
        near = np.flatnonzero(group[1:] == group[:-1])
        for step in self.STEPS:
            near = near[self.word(order[near], step) == self.word(order[near + 1], step)]
        new = np.ones(len(order), bool)
        new[near + 1] = False
        return np.cumsum(new)


def earlier_strings(segments: list[bytes], anchor: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each segment the runs (start, number) of its 50-byte strings that a segment of a smaller ``first`` has.

    Segments with one anchor are neighbours; only they are compared.
    """
    counts = np.array([len(s) - LENGTH + 1 for s in segments])
    offsets = np.cumsum([0] + [len(s) for s in segments[:-1]])
    owner = np.repeat(np.arange(len(segments)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = Suffixes(Hashed(b"".join(segments)), offsets[owner] + inside)
    group = np.repeat(np.unique(anchor, return_inverse=True)[1], counts)
    order = suffixes.sorted(group)
    run = suffixes.equal_runs(order, group)
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    least = np.minimum.reduceat(first[owner[order]], starts)
    found = np.zeros(len(owner), bool)
    found[order] = np.repeat(least, np.diff(np.append(starts, len(order)))) < first[owner[order]]
    out: dict[int, list[tuple[int, int]]] = {}
    begin, size = runs(owner, found)
    for b, n in zip(begin.tolist(), size.tolist()):
        out.setdefault(int(owner[b]), []).append((int(inside[b]), n))
    return out


# ---- anchors and segments ------------------------------------------------------------------


def runs(values: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal ``values`` among neighbours that are all ``valid``."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    split = (values[1:] != values[:-1])
    begin = np.flatnonzero(valid & np.concatenate([[True], split | ~valid[:-1]]))
    end = np.flatnonzero(valid & np.concatenate([split | ~valid[1:], [True]]))
    return begin, end - begin + 1


def covered(begin: np.ndarray, size: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    change = np.bincount(begin, minlength=n + 1)
    change -= np.bincount(begin + size, minlength=n + 1)
    return np.cumsum(change[:-1]) > 0


class Chunk:
    """Pieces of texts, one after another, with the anchors of their 50-byte strings."""

    def __init__(self, pieces: list[tuple[int, int, bytes]]):
        self.row = np.array([p[0] for p in pieces])
        self.at = np.array([p[1] for p in pieces])
        sizes = np.array([len(p[2]) for p in pieces])
        self.end = np.cumsum(sizes)
        self.text = Hashed(b"".join(p[2] for p in pieces))
        whole = np.ones(int(self.end[-1]), bool)  # strings that lie inside one piece
        for back in range(1, LENGTH):
            whole[self.end - back] = False
        self.whole = whole[:len(whole) - LENGTH + 1]
        self.short = self.text.of_all(ANCHOR)
        self.anchors = self.least(self.short)

    @staticmethod
    def least(values: np.ndarray) -> np.ndarray:
        """The smallest value under each 50-byte string."""
        wide, size = values, 1
        while size * 2 <= LENGTH - ANCHOR + 1:
            wide, size = np.minimum(wide[:-size], wide[size:]), size * 2
        rest = LENGTH - ANCHOR + 1 - size
        return np.minimum(wide[:-rest], wide[rest:])

    def row_of(self, start: np.ndarray) -> np.ndarray:
        return self.row[np.searchsorted(self.end, start, side="right")]

    def shared_segments(self, shared: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, strings, anchor, content hash) of segments whose strings other documents may have.

        ``shared``: sorted anchors that several documents have; ``frequent``: sorted anchors to avoid.
        """
        begin, size = runs(self.anchors, self.whole)
        keep = among(self.anchors[begin], shared)
        begin, size = begin[keep], size[keep]
        suspect = covered(begin, size, len(self.whole))
        anchors = self.anchors
        if len(frequent):
            rank = self.short >> U(1)
            under = np.flatnonzero(covered(begin, size + LENGTH - ANCHOR, len(self.short)))
            rank[under[among(self.short[under], frequent)]] |= U(2**63)
            anchors = self.least(rank)
        begin, size = runs(anchors, suspect)
        return begin, size, anchors[begin], self.text.of(begin, size + LENGTH - 1)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def chunks(texts: list[bytes | None]) -> Iterator[Chunk]:
    held, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or b"") - LENGTH + 1, PIECE):
            piece = text[at:at + PIECE + LENGTH - 1]
            held.append((row, at, piece))
            size += len(piece)
            if size >= PIECE:
                yield Chunk(held)
                held, size = [], 0
    if held:
        yield Chunk(held)


# ---- exchange between parts ----------------------------------------------------------------


def by_part(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of the batches whose rows all lie in one part; the part is the first column."""
    for batch in batches:
        part = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for begin, end in zip(cuts, cuts[1:]):
            for at in range(begin, end, rows):
                yield int(part[at]), batch.slice(at, min(rows, end - at))


def places(column: pa.Array) -> np.ndarray:
    return column.fill_null(LAST).to_numpy(zero_copy_only=False)


def anchor_messages(store: DataFrame, owners: int) -> DataFrame:
    """Golomb-coded anchors of each part for their owners; those that several rows of the part have go twice.

    Anchors that many rows of a part have follow uncoded, with these numbers of rows (``bits`` is -1).
    """
    width = 2**64 // owners + 1

    def coded(part: int, anchors: np.ndarray, row: np.ndarray, rows: int) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((row, anchors))
        anchors, row = anchors[order], row[order]
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])])
        values, times = np.unique(anchors[new], return_counts=True)
        for least in (0, 1, max(8, rows // FREQUENT)):
            sent, counts = values[times > least], times[times > least].astype(np.int32)
            owner = sent // U(width)
            for o in np.unique(owner):
                own = sent[owner == o] - U(int(o) * width)
                yield message(part, int(o), len(own), *(golomb_encode(own) if least < 8 else (-1, counts[owner == o].tobytes(), own.tobytes())))

    def message(part: int, owner: int, n: int, bits: int, unary: bytes, remainders: bytes) -> pa.RecordBatch:
        return record({PART: pa.array([part], pa.int32()), "owner": pa.array([owner], pa.int32()), "n": pa.array([n], pa.int32()),
                       "bits": pa.array([bits], pa.int32()), "unary": [unary], "remainders": [remainders]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, anchors, row = None, 0, [], []
        for part, batch in by_part(batches):
            if part != current:
                if anchors:
                    yield from coded(current, np.concatenate(anchors), np.concatenate(row), rows)
                current, rows, anchors, row = part, 0, [], []
            for chunk in chunks(batch.column(1).to_pylist()):
                begin, _ = runs(chunk.anchors, chunk.whole)
                anchors.append(chunk.anchors[begin])
                row.append((chunk.row_of(begin) + rows).astype(np.int32))
            rows += batch.num_rows
        if anchors:
            yield from coded(current, np.concatenate(anchors), np.concatenate(row), rows)
        del anchors, row
        return_freed()

    return store.select(PART, "text").mapInArrow(run, MESSAGE)


def shared_anchors(sent: DataFrame, owners: int, documents: int) -> DataFrame:
    """(PART, fingerprint) of each part's anchors that other documents have; frequent ones go to EVERYONE too."""
    width = 2**64 // owners + 1

    def answer(messages: pa.Table) -> pa.Table:
        parts, sets, often, counts = [], [], [np.zeros(0, U)], [np.zeros(0, np.int32)]
        for m in messages.to_pylist():
            if m["bits"] < 0:
                often.append(np.frombuffer(m["remainders"], U))
                counts.append(np.frombuffer(m["unary"], np.int32))
            else:
                parts.append(m[PART])
                sets.append(golomb_decode(m["n"], m["bits"], m["unary"], m["remainders"]))
        together = np.sort(np.concatenate(sets))
        several = np.unique(together[1:][together[1:] == together[:-1]])
        del together
        told = [s[among(s, several)] for s in sets]
        anchors, which = np.unique(np.concatenate(often), return_inverse=True)
        told.append(anchors[np.bincount(which, np.concatenate(counts), len(anchors)) > documents / FREQUENT])
        part = np.repeat(np.array([*parts, EVERYONE], np.int32), [len(t) for t in told])
        return pa.table({PART: part, "fingerprint": (np.concatenate(told) + U(messages["owner"][0].as_py() * width)).view(np.int64)})

    return sent.groupBy("owner").applyInArrow(answer, f"{PART} int, fingerprint bigint")


def post(letters: DataFrame, parts: int, name: str) -> str:
    """Store ``letters`` in a folder for each part; returns where."""
    path = fresh_path(letters.sparkSession, name)
    with shuffles_dropped(letters.sparkSession):
        letters.repartition(parts, PART).write.partitionBy(PART).parquet(path)
    return path


def mail(path: str, part: int, columns: list[str]) -> pa.Table:
    """What was posted to a part."""
    store, root = FileSystem.from_uri(path)
    folder = f"{root}/{PART}={part}"
    if store.get_file_info(folder).type == FileType.NotFound:
        return pa.table({c: pa.array([], pa.int64()) for c in columns})
    return pa.dataset.dataset(folder, filesystem=store, format="parquet").to_table(columns=columns)


def sorted_anchors(path: str, part: int) -> np.ndarray:
    return np.unique(mail(path, part, ["fingerprint"])["fingerprint"].to_numpy().view(U))


SEGMENT = f"{PART} int, anchor bigint, content bigint, first bigint, last bigint, segment binary"


def sent_segments(store: DataFrame, shared: str) -> DataFrame:
    """Segments that other documents may have: with its bytes once a task, then with the documents it is in."""
    def rows(part: int, found: np.ndarray, segments: list[bytes | None]) -> pa.RecordBatch:
        arrays = [pa.array(found[i].view(np.int64) if i < 2 else found[i].astype(np.int64)) for i in range(4)]
        return record({PART: pa.array(np.full(len(segments), part, np.int32)), **dict(zip(("anchor", "content", "first", "last"), arrays)),
                       "segment": pa.array(segments, pa.binary())})

    def documents_of(part: int, seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """First and last document of every segment seen more than once."""
        anchor, content, doc = (np.concatenate(c) for c in zip(*seen))
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc = anchor[order], content[order], doc[order]
        begin = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])]))
        end = np.append(begin[1:], len(doc)) - 1
        begin, end = begin[begin < end], end[begin < end]
        if len(begin):
            yield rows(part, [anchor[begin], content[begin], doc[begin].view(U), doc[end].view(U)], [None] * len(begin))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, sent, seen = None, None, set(), []
        frequent = sorted_anchors(shared, EVERYONE)
        for part, batch in by_part(batches):
            if part != current:
                if seen:
                    yield from documents_of(current, seen)
                current, known, sent, seen = part, sorted_anchors(shared, part), set(), []
            doc_of = places(batch.column(2))
            for chunk in chunks(batch.column(1).to_pylist()):
                begin, size, anchor, content = chunk.shared_segments(known, frequent)
                doc = doc_of[chunk.row_of(begin)]
                if len(begin):
                    seen.append((anchor, content, doc))
                new = [i for i, key in enumerate(key_of(anchor, content).tolist()) if key not in sent and not sent.add(key)]
                if new:
                    data = chunk.text.bytes.tobytes()
                    yield rows(part, [anchor[new], content[new], doc[new].view(U), doc[new].view(U)],
                               [data[b:b + n + LENGTH - 1] for b, n in zip(begin[new].tolist(), size[new].tolist())])
        if seen:
            yield from documents_of(current, seen)
        del known, sent, seen
        return_freed()

    return store.select(PART, "text", "doc_id").mapInArrow(run, SEGMENT)


ANSWER = f"{PART} int, key bigint, first bigint, earlier binary"


def key_of(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    return content ^ (anchor * U(BASE))


def answered_segments(sent: DataFrame, owners: int) -> DataFrame:
    """For each part and segment: the first document that has it all, and the strings that earlier ones have."""

    def answer(held: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, content = (held[c].to_numpy().view(U) for c in ("anchor", "content"))
        part, first, last = (held[c].to_numpy() for c in (PART, "first", "last"))
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])
        segment, begin = np.cumsum(new) - 1, np.flatnonzero(new)
        least = np.minimum.reduceat(first, begin)
        bytes_: list[bytes | None] = [None] * len(begin)
        for s, data in zip(segment.tolist(), held["segment"].to_pylist()):
            if data is not None:
                if bytes_[s] is not None and bytes_[s] != data:
                    raise ValueError("two different segments have the same anchor and hash")
                bytes_[s] = data
        _, inverse, alike = np.unique(anchor[begin], return_inverse=True, return_counts=True)
        several = np.flatnonzero(alike[inverse] > 1)
        earlier = earlier_strings([bytes_[s] for s in several], anchor[begin][several], least[several]) if len(several) else {}
        found = {int(several[s]): np.array(r, np.int32).tobytes() for s, r in earlier.items()}
        wanted = (last > least[segment]) | np.isin(segment, list(found))
        rows = np.flatnonzero(wanted)
        if len(rows):
            yield record({PART: pa.array(part[rows], pa.int32()), "key": pa.array(key_of(anchor, content)[rows].view(np.int64)),
                          "first": pa.array(least[segment[rows]]), "earlier": pa.array([found.get(s) for s in segment[rows].tolist()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = batch.column(1).to_numpy()
            held.append(batch)
            size += batch.num_rows
            if size * 16 >= BLOCK:  # a segment has about 16 strings
                rows = pa.Table.from_batches(held)
                last = np.searchsorted(rows["anchor"].to_numpy(), anchor[-1])  # its other segments may follow
                if last:
                    yield from answer(rows.slice(0, last))
                held, size = rows.slice(last).to_batches(), len(rows) - last
        if held:
            yield from answer(pa.Table.from_batches(held))
        del held
        return_freed()

    return sent.repartition(owners, "anchor").sortWithinPartitions("anchor", "content").mapInArrow(run, ANSWER)


# ---- removal -------------------------------------------------------------------------------


def cut(text: bytes, repeated: np.ndarray) -> tuple[bytes, list[dict]]:
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0)).tolist()
    return np.frombuffer(text, np.uint8)[~repeated].tobytes(), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


KEPT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the byte ranges removed, and the remaining bytes.

    A byte goes if it lies in 50 bytes (of the UTF-8 text) that a document with a smaller doc_id has as
    well. Rows with equal ids don't take from each other, and rows without one come after all others. Null
    counts as empty. What remains may end inside a character, so it comes as bytes.
    """
    spark = docs.sparkSession
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    store = RowStore(docs.select("doc_id", text.alias("text")), n_bytes=F.octet_length(text).cast("bigint"))
    store.forget()
    rows = store.rows()
    size, documents, parts = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.max(PART), F.lit(0)) + 1).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = max(tasks, size // (LENGTH - ANCHOR + 1) * 2 // PER_OWNER)
    mails = max(tasks, min(parts, 10_000))
    shared = post(shared_anchors(anchor_messages(rows, owners), owners, documents), mails, "shared-anchors")
    answered = post(answered_segments(sent_segments(rows, shared), owners), mails, "repeated-segments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = known = None
        frequent = sorted_anchors(shared, EVERYONE)
        for part, batch in by_part(batches, 256):
            if part != current:
                current, known = part, sorted_anchors(shared, part)
                letters = mail(answered, part, ["key", "first", "earlier"])
                keys, which = np.unique(letters["key"].to_numpy().view(U), return_index=True)
                first, earlier = letters["first"].to_numpy()[which], letters["earlier"].take(which) if len(which) else None
            texts, place = batch.column(1).to_pylist(), places(batch.column(2))
            repeated: dict[int, np.ndarray] = {}
            for chunk in chunks(texts) if len(keys) else ():
                begin, size, anchor, content = chunk.shared_segments(known, frequent)
                key = key_of(anchor, content)
                hit = np.flatnonzero(among(key, keys))
                begin, size, letter = begin[hit], size[hit], np.searchsorted(keys, key[hit])
                later = place[chunk.row_of(begin)] > first[letter]
                found = [f or b"" for f in earlier.take(letter[~later]).to_pylist()]
                inside = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2)
                start = np.repeat(begin[~later], np.array([len(f) for f in found], np.int64) // 8) + inside[:, 0]
                gone = covered(np.concatenate([begin[later], start]), np.concatenate([size[later], inside[:, 1]]) + LENGTH - 1, len(chunk.text.bytes))
                for row, at, end, length in zip(chunk.row.tolist(), chunk.at.tolist(), chunk.end.tolist(), np.diff(chunk.end, prepend=0).tolist()):
                    if gone[end - length:end].any():
                        whole = repeated.setdefault(row, np.zeros(len(texts[row]), bool))
                        whole[at:at + length] |= gone[end - length:end]
            results = [cut(t, repeated[i]) if i in repeated else (t, []) for i, t in enumerate(texts)]
            yield record({"doc_id": batch.column(2), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                          "spans": pa.array([r[1] for r in results], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                          "kept": pa.array([r[0] for r in results], pa.binary())})

    return rows.select(PART, "text", "doc_id").mapInArrow(run, KEPT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of all documents that earlier documents have as well, and a digest of what remains."""
    found = without_repeated_passages(table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
