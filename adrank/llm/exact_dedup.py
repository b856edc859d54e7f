"""Exact deduplication with a Golomb-coded exchange of fingerprints.

Texts stay where they are stored. Each part sends its distinct fingerprints to their owners, sorted
and Golomb-coded (differences between sorted values are small, so a few bits each are enough). An
owner decodes what all parts sent for its range and answers each with a bitmap: which of your
fingerprints does another part have as well? Only rows with such a fingerprint, or with one that
repeats inside their part, are suspects. Their texts alone are shuffled and compared byte by byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import record, return_freed, stored, table
from adrank.llm.rowstore import PART, ROW, RowStore

DIGEST = "_text_sha256"
BLANKS = "[\\x20\\x09-\\x0D]+"
PER_OWNER = 4_000_000  # fingerprints that one owner decodes at a time


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct unsigned 64-bit values as (remainder bits, quotients in unary, remainders)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    bits = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    low = gaps.astype(">u8").view(np.uint8).reshape(-1, 8)
    return bits, np.packbits(unary).tobytes(), np.packbits(np.unpackbits(low, axis=1)[:, 64 - bits:]).tobytes()


def golomb_decode(n: int, bits: int, unary: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    full = np.zeros((n, 64), np.uint8)
    full[:, 64 - bits:] = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * bits).reshape(n, bits)
    low = np.packbits(full, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients << np.uint64(bits)) | low, dtype=np.uint64)


MESSAGE = f"{PART} int, owner int, n int, bits int, unary binary, remainders binary"


def messages(fingerprints: DataFrame, owners: int) -> DataFrame:
    """One coded message per part and owner; ``fingerprints`` has (PART, fingerprint, times)."""
    width = 2**64 // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            part, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for p in np.unique(part):
                parts.setdefault(int(p), []).append(value[part == p])
        for p, values in parts.items():
            values = np.unique(np.concatenate(values))
            owner = values // np.uint64(width)
            for o in np.unique(owner):
                own = values[owner == o] - np.uint64(int(o) * width)
                bits, unary, low = golomb_encode(own)
                yield record({PART: pa.array([p], pa.int32()), "owner": pa.array([o], pa.int32()), "n": pa.array([len(own)], pa.int32()),
                              "bits": pa.array([bits], pa.int32()), "unary": [unary], "remainders": [low]})

    return fingerprints.select(PART, "fingerprint").mapInArrow(run, MESSAGE)


def answers(sent: DataFrame) -> DataFrame:
    """The messages with ``shared``: a bitmap of the fingerprints that other messages to the owner hold too."""
    def answer(rows: pa.Table) -> pa.Table:
        sets = [golomb_decode(*m) for m in zip(*(rows.column(c).to_pylist() for c in ("n", "bits", "unary", "remainders")))]
        values, times = np.unique(np.concatenate(sets), return_counts=True)
        often = values[times > 1]
        return rows.append_column("shared", pa.array([np.packbits(np.isin(s, often)).tobytes() for s in sets], pa.binary()))

    return sent.groupBy("owner").applyInArrow(answer, MESSAGE + ", shared binary")


def shared_fingerprints(answered: DataFrame, owners: int) -> DataFrame:
    """(PART, fingerprint) of every fingerprint that a bitmap marks."""
    width = 2**64 // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.to_pylist():
                marked = np.unpackbits(np.frombuffer(m["shared"], np.uint8), count=m["n"]).astype(bool)
                values = golomb_decode(m["n"], m["bits"], m["unary"], m["remainders"])[marked] + np.uint64(m["owner"] * width)
                if len(values):
                    yield record({PART: np.full(len(values), m[PART], np.int32), "fingerprint": values.view(np.int64)})

    return answered.mapInArrow(run, f"{PART} int, fingerprint bigint")


COPIES = f"{DIGEST} string, text binary, keep_id bigint, keep_row bigint, group_size bigint"


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring rows of one digest after comparing their texts byte by byte.

    The row with the smallest doc_id stays (null after all others), of equal ones the first stored.
    """
    last: dict | None = None

    def done(row: dict) -> pa.RecordBatch:
        kinds = (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return record({c: pa.array([v], kind) for (c, v), kind in zip(row.items(), kinds)})

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                if last is None or row[DIGEST] != last[DIGEST]:
                    if last is not None:
                        yield done(last)
                    last = row
                    continue
                if row["text"] != last["text"]:
                    raise ValueError(f"two different texts have the SHA-256 digest {row[DIGEST]}")
                order = lambda r: (r["keep_id"] is None, r["keep_id"] or 0, r["keep_row"])
                first = min(last, row, key=order)
                last |= {"keep_id": first["keep_id"], "keep_row": first["keep_row"], "group_size": last["group_size"] + row["group_size"]}
    if last is not None:
        yield done(last)
    return_freed()


def stored_by_text(docs: DataFrame) -> RowStore:
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    return RowStore(docs, **{DIGEST: F.sha2(text, 256), "_fingerprint": F.xxhash64(text)})


def copy_groups(store: RowStore) -> DataFrame:
    """(digest, keep_id, keep_row, group_size) of every text that more than one row has, as a stored table."""
    spark = store.spark
    rows = store.rows().select(PART, F.col("_fingerprint").alias("fingerprint"))
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // PER_OWNER))
    inside = rows.groupBy(PART, "fingerprint").agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    shared = shared_fingerprints(answers(messages(rows, owners)).repartition(owners, PART), owners)
    keys = shared.unionByName(inside).withColumnRenamed("fingerprint", "_fingerprint")
    suspects = store.write_matching(keys, "_fingerprint", "left_semi", "suspects")
    text = F.encode(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), "UTF-8").alias("text")
    single = suspects.select(DIGEST, text, F.col("doc_id").alias("keep_id"), F.col(ROW).alias("keep_row"), F.lit(1).cast("bigint").alias("group_size"))
    per_task = single.sortWithinPartitions(DIGEST).mapInArrow(merge_copies, COPIES)  # one row per text leaves each task
    merged = per_task.repartition(owners, DIGEST).sortWithinPartitions(DIGEST).mapInArrow(merge_copies, COPIES)
    return stored(merged.where("group_size > 1").drop("text"), "copies")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the row that stays of all with an equal text, and their number.

    Texts are equal when they are identical after each run of ASCII blanks has become one space. Null
    counts as empty. Of repeated rows with one doc_id the first stored is kept.
    """
    store = stored_by_text(docs.select("doc_id", "text"))
    groups = copy_groups(store)
    store.forget()
    joined = store.rows().select("doc_id", ROW, DIGEST).join(groups, DIGEST, "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("keep_row") == F.col(ROW))).alias("kept"), F.col(DIGEST).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one row of each text, chosen as in ``exact_duplicates``."""
    store = stored_by_text(docs)
    extra = store.rows().select(PART, ROW, DIGEST).join(copy_groups(store), DIGEST).where(F.col("keep_row") != F.col(ROW))
    kept = store.write_matching(extra, ROW, "left_anti", "distinct").select(*[f"`{c}`" for c in store.columns])
    store.forget()
    return kept


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts: which row of each stays."""
    return exact_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"))
