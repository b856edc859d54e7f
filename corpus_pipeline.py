"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, the last one the
packed pieces. Results are stored between stages, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adrank.llm.batches import stored, table
from adrank.llm.exact_dedup import without_copies
from adrank.llm.packing import pack
from adrank.llm.quality import language_references, of_good_quality
from adrank.llm.simhash import one_of_each_component
from adrank.llm.toxicity import learned, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return without_toxic(docs, learned(docs, table(spark, tables_dir, "labels", "doc_id", "toxic")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and close to their language."""
    return of_good_quality(docs, language_references(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each_component(docs, shingle=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
