"""Table access by name under a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()), T.StructField("scraped_file", T.StringType()),
    T.StructField("row_idx", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("salary", T.StringType()),
    T.StructField("date", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("raw_description", T.StringType()),
    T.StructField("search_url", T.StringType()), T.StructField("depth", T.IntegerType()),
    T.StructField("download_latency", T.DoubleType()), T.StructField("download_slot", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("task", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("content", T.StringType()),
])
# Tables that crawls write to: their schema is fixed, so a file written wrongly can't change it.
SCHEMAS = {"ad_snapshots": SNAPSHOT_SCHEMA, "crawl_files": FILE_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
