"""Streaming jobs: the stored tables equal the batch results for any batch split and replay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adrank.operators.keep_last import keep_last
from adrank.sources.labels import compact_valid
from adrank.streaming.progress_stream import crawl_progress_stream
from adrank.streaming.snapshot_stream import snapshot_stream_ingest


def test_snapshot_stream_matches_batch_keep_last(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/ad_snapshots.parquet")
    src = tempfile.mkdtemp(prefix="snap-src-")
    # Four random batches: lines of one ad arrive out of file order, so file order must win.
    for i, chunk in enumerate(raw.randomSplit([1.0] * 4, seed=3)):
        chunk.write.mode("overwrite").parquet(os.path.join(src, f"chunk{i}"))
    got = snapshot_stream_ingest(spark, sf01, source=os.path.join(src, "*"), max_files_per_trigger=1)
    lines = raw.where(~(F.coalesce((F.col("url") == "url") & (F.col("title") == "title"), F.lit(False))))
    lines = lines.where(F.col("url").isNotNull() & F.col("description").isNotNull())
    want = keep_last(lines, ["task", "url"], ["scraped_file", "row_idx"], ["scraped_file", "row_idx"])
    a = {(r["task"], r["url"]): (r["scraped_file"], r["row_idx"]) for r in got.collect()}
    b = {(r["task"], r["url"]): (r["scraped_file"], r["row_idx"]) for r in want.collect()}
    assert a == b


def test_crawl_progress_counts_lines_once(spark, sf01):
    got = crawl_progress_stream(spark, sf01)
    raw = spark.read.parquet(f"{sf01}/ad_snapshots.parquet")
    lines = raw.where(~(F.coalesce((F.col("url") == "url") & (F.col("title") == "title"), F.lit(False))))
    want = lines.groupBy("task", "scraped_file").agg(F.countDistinct("row_idx").alias("lines"))
    a = {(r["task"], r["scraped_file"]): r["lines"] for r in got.collect()}
    b = {(r["task"], r["scraped_file"]): r["lines"] for r in want.collect()}
    assert a == b


def test_snapshot_stream_resumes_from_checkpoint(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/ad_snapshots.parquet")
    src = tempfile.mkdtemp(prefix="snap-resume-")
    state = tempfile.mkdtemp(prefix="snap-state-")
    chunks = raw.randomSplit([1.0] * 4, seed=11)
    for i, chunk in enumerate(chunks[:2]):
        chunk.write.parquet(os.path.join(src, f"chunk{i}"))
    kw = dict(source=os.path.join(src, "*"), table_path=f"{state}/table", checkpoint=f"{state}/ckpt",
              max_files_per_trigger=1)
    snapshot_stream_ingest(spark, sf01, **kw)
    # Stop, more files land, start again from the same checkpoint.
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.write.parquet(os.path.join(src, f"chunk{i}"))
    got = snapshot_stream_ingest(spark, sf01, **kw)
    lines = raw.where(~(F.coalesce((F.col("url") == "url") & (F.col("title") == "title"), F.lit(False))))
    lines = lines.where(F.col("url").isNotNull() & F.col("description").isNotNull())
    want = keep_last(lines, ["task", "url"], ["scraped_file", "row_idx"], ["scraped_file", "row_idx"])
    a = {(r["task"], r["url"]): (r["scraped_file"], r["row_idx"]) for r in got.collect()}
    b = {(r["task"], r["url"]): (r["scraped_file"], r["row_idx"]) for r in want.collect()}
    assert a == b
