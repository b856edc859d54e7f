"""Streaming snapshot ingest: the latest line per (task, url) kept current as lines land.

Lines are read with a fixed schema from a file source, in landing order and any batch
split. Each micro-batch drops header lines, lines without url or description, reduces
itself to one winner per (task, url) by file order, and merges into the stored table: the
line with the greatest (scraped_file, row_idx) wins, so a late file older than the stored
line never overwrites it. Replays and restarts from the checkpoint leave the table as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.text import crawl_date
from adrank.operators.keep_last import keep_last
from adrank.plans.reference_sql import with_lines
from adrank.session import fresh_path
from adrank.sources.snapshots import is_header
from adrank.sources.tables import SNAPSHOT_SCHEMA
from adrank.streaming.store import MergeLog, stream_source

STORED_COLUMNS = ["scraped_file", "row_idx", "crawl_date", "title", "salary", "date", "company", "description",
                  "search_url", "depth"]


def _winners(df: DataFrame) -> DataFrame:
    lines = df.where(~is_header(df) & F.col("url").isNotNull() & F.col("description").isNotNull()) \
        .withColumn("crawl_date", crawl_date("scraped_file"))
    return keep_last(lines, ["task", "url"], ["scraped_file", "row_idx"], STORED_COLUMNS)


def snapshot_log(spark: SparkSession, table_path: str) -> MergeLog:
    return MergeLog(spark, table_path, ["task", "url"], ["scraped_file", "row_idx"], STORED_COLUMNS)


def merge_batch(table: MergeLog):
    def run(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return  # replayed batch: already merged
        table.append(_winners(batch), batch_id)
    return run


def start_snapshot_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(merge_batch(snapshot_log(spark, table_path))) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_table(spark: SparkSession, table_path: str) -> DataFrame:
    df = snapshot_log(spark, table_path).view()
    if df is None:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("task", T.StringType()), T.StructField("url", T.StringType())]
            + [f for f in SNAPSHOT_SCHEMA.fields if f.name in STORED_COLUMNS and f.name not in ("task", "url")]))
    return df.select("task", "url", *STORED_COLUMNS)


def snapshot_stream_ingest(spark: SparkSession, tables_dir: str, source: str | None = None,
                           table_path: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the snapshot stream into the stored latest-line table and return that table."""
    source = source or stream_source(tables_dir, "ad_snapshots")
    base = fresh_path(spark, "snapshot-stream")
    table_path = table_path or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    q = start_snapshot_stream(spark, source, table_path, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    return stored_table(spark, table_path).select(
        "task", "url", "scraped_file", "row_idx", "crawl_date", "title", "salary", "date", "company",
        "description", "search_url", "depth")


# ---- DuckDB reference SQL: the drained table equals the batch keep-last ----------------------

SNAPSHOT_STREAM_INGEST_SQL = with_lines("""
SELECT task, url, scraped_file, row_idx, crawl_date, title, salary, date, company, description, search_url, depth
FROM (SELECT *, row_number() OVER (PARTITION BY task, url ORDER BY scraped_file DESC, row_idx DESC) AS rn
      FROM lines WHERE url IS NOT NULL AND description IS NOT NULL)
WHERE rn = 1""")
