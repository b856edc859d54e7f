"""Snapshot queries: landing, stacking, relevance, newest file, history and text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.text import (days_age as days_age_expr, normalize_description, salary_high, salary_low,
                                   text_length, years_experience as years_expr)
from adrank.params import EXPECTED_ADS_PER_SEARCH_URL
from adrank.plans.context import AdData
from adrank.plans.reference_sql import with_lines
from adrank.session import fresh_path
from adrank.sources.snapshots import LINE_COLUMNS, TEXT_COLUMNS, clean_lines, lines_of_files, write_landed
from adrank.sources.tables import read_table

LANDED_SCHEMA = T.StructType([
    T.StructField("scraped_file", T.StringType()), T.StructField("row_idx", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("salary", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("company", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("raw_description", T.StringType()), T.StructField("search_url", T.StringType()),
    T.StructField("depth", T.IntegerType()), T.StructField("scrape_order_rank", T.DoubleType()),
    T.StructField("task", T.StringType()), T.StructField("crawl_date", T.DateType()),
])
FILE_LINE_COLUMNS = ["file_id", "row_idx", "task", "path", *TEXT_COLUMNS, "depth", "crawl_date", "scrape_order_rank"]
INGEST_COLUMNS = [*LINE_COLUMNS, "crawl_date", "scrape_order_rank"]


def snapshot_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Land raw snapshot lines as a clean ad table partitioned by task and crawl day.

    Drops transport columns, repeated header lines and landed copies, adds the crawl date
    and the scrape-order rank, writes Parquet partitioned by (task, crawl_date) under
    ``out_path`` (default: a new folder under the shared checkpoint folder) and returns the
    landed table read back.
    """
    data = AdData(spark, tables_dir)
    out_path = out_path or fresh_path(spark, "landed-snapshots")
    write_landed(data.ranked_lines.select(*INGEST_COLUMNS), out_path)
    return spark.read.schema(LANDED_SCHEMA).parquet(out_path).select(*INGEST_COLUMNS)


def snapshot_files_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Land raw crawl CSV files of every header format as clean snapshot lines.

    Like ``snapshot_ingest``, but from the files' text: written by task and crawl day as a new
    table under ``out_path`` (default: a new folder under the shared folder) and read back.
    """
    out_path = out_path or fresh_path(spark, "landed-files")
    lines = lines_of_files(read_table(spark, tables_dir, "crawl_files")).select(*FILE_LINE_COLUMNS)
    write_landed(lines, out_path, file_order=("file_id", "row_idx"))
    return spark.read.schema(lines.schema).parquet(out_path).select(*FILE_LINE_COLUMNS)


def union_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of old and new file formats stacked by column name; missing columns are null.

    Old-format lines carry the ``download_*`` transport columns and no ``depth``; new-format
    lines carry ``depth``. The stored table holds both, so one scan brings them into one shape.
    """
    raw = AdData(spark, tables_dir).raw_snapshots
    old = F.col("download_slot").isNotNull() | F.col("download_latency").isNotNull()
    return clean_lines(raw.withColumn("depth", F.when(~old, F.col("depth"))), dedup=True).select(*LINE_COLUMNS)


def relevant_days(landed: DataFrame, tasks: DataFrame) -> DataFrame:
    """(task, crawl_date, relevance_date) of the landed table's folders that are recent enough for their task.

    Only folder names are looked at, not lines. The list is stored, so that Spark knows its size and can
    send a short one to the scan of the landed table before that starts.
    """
    days = landed.select("task", "crawl_date").distinct().join(tasks.select("task", "relevance_date"), "task")
    path = fresh_path(landed.sparkSession, "crawl-days")
    days.write.parquet(path)
    return landed.sparkSession.read.schema(days.schema).parquet(path).where("crawl_date >= relevance_date")


def lines_of_days(landed: DataFrame, days: DataFrame) -> DataFrame:
    """The landed lines of the listed (task, crawl_date); other folders are not read.

    Both columns are compared as one value: compared apart, a day that any task needs would be read for all.
    """
    folder = F.concat(F.col("crawl_date").cast("string"), "task")
    return landed.join(days.select(folder.alias("_folder")), folder == F.col("_folder"), "left_semi")


def snapshot_date_filter(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Lines of listed tasks whose crawl day is on or after the task's relevance date.

    With ``landed_path``, a table written by ``snapshot_ingest``, old crawl days are skipped unread;
    otherwise the raw lines are cleaned and filtered.
    """
    data = AdData(spark, tables_dir)
    lines = data.relevant_lines
    if landed_path:
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
        lines = lines_of_days(landed, relevant_days(landed, data.tasks))
    return lines.select("task", "scraped_file", "row_idx", "crawl_date", "url")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, the newest relevant snapshot file, its date and line count."""
    return AdData(spark, tables_dir).latest.select("task", "scraped_file", "crawl_date", "lines")


def ads_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a description; ``has_title`` marks those a model may train on."""
    lines = AdData(spark, tables_dir).lines
    return lines.where(F.col("description").isNotNull()).select(
        "task", "scraped_file", "row_idx", "url", F.col("title").isNotNull().alias("has_title")
    )


def url_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, the last relevant line with a description of each url: the task ads."""
    return AdData(spark, tables_dir).task_ads.select("task", "url", "scraped_file", "row_idx", "title", "description")


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and file: crawl date, line count and whether the date is relevant."""
    data = AdData(spark, tables_dir)
    t = data.tasks.select("task", "relevance_date")
    return data.file_lines.join(t, "task", "left").select(
        "task", "scraped_file", "crawl_date", "lines",
        F.coalesce((F.col("crawl_date") >= F.col("relevance_date")).cast("int"), F.lit(1)).alias("is_relevant"),
    )


def days_since_last(spark: SparkSession, tables_dir: str, today: str | dt.date = "2026-01-01") -> DataFrame:
    """Per task, days from the newest relevant snapshot to ``today``."""
    latest = AdData(spark, tables_dir).latest
    return latest.select(
        "task", "crawl_date", F.datediff(F.lit(str(today)).cast("date"), F.col("crawl_date")).alias("days")
    )


def snapshot_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each task's newest file (relevant or not) against 500 ads per start URL."""
    data = AdData(spark, tables_dir)
    pick = F.max_by(F.struct("scraped_file", "lines"), "scraped_file")
    newest = data.file_lines.groupBy("task").agg(pick.alias("_f")).select("task", "_f.scraped_file", "_f.lines")
    t = data.tasks.select("task", (F.size("search_urls") * EXPECTED_ADS_PER_SEARCH_URL).cast("bigint").alias("expected"))
    return newest.join(t, "task").select(
        "task", "scraped_file", "lines", "expected", (F.col("lines") / F.col("expected")).alias("progress")
    )


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased descriptions with newlines and tabs as blanks, and their length."""
    lines = AdData(spark, tables_dir).lines.where(F.col("description").isNotNull())
    norm = normalize_description("description")
    return lines.select("scraped_file", "row_idx", norm.alias("description_norm"),
                        text_length(norm).alias("description_length"))


def salary_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly low and high salary parsed from the free-text salary of every line."""
    lines = AdData(spark, tables_dir).lines
    return lines.select("scraped_file", "row_idx", "salary",
                        salary_low("salary").alias("salary_low"), salary_high("salary").alias("salary_high"))


def days_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days of age parsed from the free-text ad age of every line."""
    lines = AdData(spark, tables_dir).lines
    return lines.select("scraped_file", "row_idx", "date", days_age_expr("date").alias("days_age"))


def years_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest 'N years' figure of every described line (12 or more, or none, gives 0)."""
    lines = AdData(spark, tables_dir).lines.where(F.col("description").isNotNull())
    return lines.select("scraped_file", "row_idx", years_expr(normalize_description("description")).alias("years_exp_max"))


# ---- DuckDB reference SQL (tests compare each query with it) ------------------------------

UNION_SNAPSHOTS_SQL = with_lines("""
SELECT task, scraped_file, row_idx, title, url, salary, date, company, description, raw_description, search_url, depth
FROM lines""")

SNAPSHOT_DATE_FILTER_SQL = with_lines("""
SELECT task, scraped_file, row_idx, crawl_date, url FROM relevant""")

LATEST_SNAPSHOT_SQL = with_lines("""
SELECT r.task, r.scraped_file, any_value(r.crawl_date) AS crawl_date, count(*) AS lines
FROM relevant r JOIN latest l ON r.task = l.task AND r.scraped_file = l.scraped_file
GROUP BY r.task, r.scraped_file""")

ADS_NOT_NULL_SQL = with_lines("""
SELECT task, scraped_file, row_idx, url, title IS NOT NULL AS has_title FROM lines WHERE description IS NOT NULL""")

URL_KEEP_LAST_SQL = with_lines("""
SELECT task, url, scraped_file, row_idx, title, description FROM task_ads""")

SNAPSHOT_HISTORY_SQL = with_lines("""
SELECT l.task, l.scraped_file, any_value(l.crawl_date) AS crawl_date, count(*) AS lines,
  CAST(coalesce(any_value(l.crawl_date) >= any_value(t.relevance_date), true) AS INTEGER) AS is_relevant
FROM lines l LEFT JOIN tasks t ON l.task = t.task
GROUP BY l.task, l.scraped_file""")

DAYS_SINCE_LAST_SQL = with_lines("""
SELECT r.task, any_value(r.crawl_date) AS crawl_date,
  CAST(date_diff('day', any_value(r.crawl_date), DATE '2026-01-01') AS INTEGER) AS days
FROM relevant r JOIN latest l ON r.task = l.task AND r.scraped_file = l.scraped_file
GROUP BY r.task""")

SNAPSHOT_PROGRESS_SQL = with_lines("""
SELECT l.task, l.scraped_file, count(*) AS lines, CAST(500 * len(any_value(t.search_urls)) AS BIGINT) AS expected,
  count(*) / (500.0 * len(any_value(t.search_urls))) AS progress
FROM lines l
JOIN (SELECT task, max(scraped_file) AS scraped_file FROM lines GROUP BY task) m
  ON l.task = m.task AND l.scraped_file = m.scraped_file
JOIN tasks t ON l.task = t.task
GROUP BY l.task, l.scraped_file""")

TEXT_NORMALIZE_SQL = with_lines("""
SELECT scraped_file, row_idx, translate(lower(description), chr(10) || chr(9), '  ') AS description_norm,
  CAST(length(translate(lower(description), chr(10) || chr(9), '  ')) AS INTEGER) AS description_length
FROM lines WHERE description IS NOT NULL""")

SALARY_PARSE_SQL = with_lines("""
SELECT scraped_file, row_idx, salary,
  CASE WHEN len(regexp_extract_all(replace(salary, ',', ''), '[0-9]+')) = 2 THEN
    CAST(regexp_extract_all(replace(salary, ',', ''), '[0-9]+')[1] AS DOUBLE) * u END AS salary_low,
  CASE WHEN len(regexp_extract_all(replace(salary, ',', ''), '[0-9]+')) = 2 THEN
    CAST(regexp_extract_all(replace(salary, ',', ''), '[0-9]+')[2] AS DOUBLE) * u END AS salary_high
FROM (SELECT *, (CASE WHEN contains(salary, 'year') THEN 1.0 ELSE 0.0 END)
              + (CASE WHEN contains(salary, 'day') THEN 200.0 ELSE 0.0 END)
              + (CASE WHEN contains(salary, 'hour') THEN 1600.0 ELSE 0.0 END) AS u FROM lines)""")

DAYS_AGE_SQL = with_lines("""
SELECT scraped_file, row_idx, date,
  CASE WHEN len(regexp_extract_all(date, '[0-9]+')) = 1 THEN
    CAST(trunc(CAST(regexp_extract_all(date, '[0-9]+')[1] AS DOUBLE) * u) AS INTEGER) END AS days_age
FROM (SELECT *, (CASE WHEN contains(date, 'day') THEN 1.0 ELSE 0.0 END)
              + (CASE WHEN contains(date, 'month') THEN 30.0 ELSE 0.0 END)
              + (CASE WHEN contains(date, 'hour') THEN 0.04 ELSE 0.0 END) AS u FROM lines)""")

YEARS_EXPERIENCE_SQL = with_lines(r"""
SELECT scraped_file, row_idx,
  CAST(CASE WHEN m IS NULL OR m >= 12 THEN 0 ELSE m END AS INTEGER) AS years_exp_max
FROM (SELECT scraped_file, row_idx,
        list_min(list_transform(regexp_extract_all(translate(lower(description), chr(10) || chr(9), '  '),
          '([0-9]+)[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*years', 1),
          lambda x: TRY_CAST(x AS BIGINT))) AS m
      FROM lines WHERE description IS NOT NULL)""")

SNAPSHOT_INGEST_SQL = with_lines("""
SELECT task, scraped_file, row_idx, title, url, salary, date, company, description, raw_description, search_url, depth,
  crawl_date, scrape_order_rank
FROM ranked_lines""")
