"""Live crawl progress: line counts per snapshot file as lines land.

A line is one (scraped_file, row_idx), counted once however often it lands; header lines never
count. The state keeps ranges of the line numbers seen (``distinct_counts``), so it grows with the
gaps in a file, not with its lines. Counts are emitted after every batch and merged into a stored
table; each file's row carries its line count, 500 expected ads per start URL of its task, and the
progress ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.params import EXPECTED_ADS_PER_SEARCH_URL
from adrank.plans.reference_sql import with_lines
from adrank.session import fresh_path
from adrank.sources.snapshots import is_header
from adrank.sources.tables import SNAPSHOT_SCHEMA, read_table
from adrank.streaming.distinct_counts import distinct_counts, totals
from adrank.streaming.store import MergeLog, reader as _reader, stream_source


FILE = ["task", "scraped_file"]


def crawl_progress_stream(spark: SparkSession, tables_dir: str, source: str | None = None,
                          table_path: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the snapshot stream into per-file live line counts and return the final counts."""
    source = source or stream_source(tables_dir, "ad_snapshots")
    base = fresh_path(spark, "crawl-progress")
    table_path = table_path or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    expected = read_table(spark, tables_dir, "search_tasks").select(
        "task", (F.size("search_urls") * EXPECTED_ADS_PER_SEARCH_URL).cast("bigint").alias("expected"))
    stream = _reader(spark, SNAPSHOT_SCHEMA, max_files_per_trigger).parquet(source)
    counts = distinct_counts(stream.where(~is_header(stream)), "row_idx", FILE, source="scraped_file")
    table = MergeLog(spark, table_path, ["source", "block", "kind"], ["_batch"], ["lines", "_batch"])
    q = counts.writeStream.outputMode("update").foreachBatch(table.append_counts) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    final = table.view()
    if final is None:
        return spark.createDataFrame([], "task string, scraped_file string, lines bigint, expected bigint, progress double")
    return totals(final, FILE).join(expected, "task", "left") \
        .select(*FILE, "lines", "expected", (F.col("lines") / F.col("expected")).alias("progress"))


CRAWL_PROGRESS_STREAM_SQL = with_lines("""
SELECT l.task, l.scraped_file, count(*) AS lines,
  CAST(500 * len(any_value(s.search_urls)) AS BIGINT) AS expected,
  count(*) / (500.0 * len(any_value(s.search_urls))) AS progress
FROM lines l LEFT JOIN search_tasks s ON l.task = s.task
GROUP BY l.task, l.scraped_file""")
