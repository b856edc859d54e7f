"""Label queries: the label store, validation, compaction, summary, thinning and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.text import normalize_description
from adrank.operators.label_greedy import thin_labels
from adrank.operators.ranks import position_within
from adrank.params import KEYWORD_LISTS
from adrank.plans.context import AdData
from adrank.session import fresh_path
from adrank.sources import labels as label_src


def labels_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label store as loaded: last log line per (task, url), valid or not."""
    return label_src.labels_latest(AdData(spark, tables_dir).label_log)


def label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label line with its validity and numeric value."""
    return label_src.label_values(AdData(spark, tables_dir).label_log)


def label_log_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine invalid label lines and write the last valid label per (task, url).

    Both go as new tables under ``out_dir`` (default: a new folder under the shared checkpoint
    folder); the compacted table is returned read back.
    """
    log = AdData(spark, tables_dir).label_log
    out_dir = out_dir or fresh_path(spark, "labels")
    label_src.quarantined(log).write.parquet(f"{out_dir}/quarantine")
    label_src.compact_valid(log).write.parquet(f"{out_dir}/compact")
    return spark.read.parquet(f"{out_dir}/compact").select(
        "task", "url", "line_no", "label", "label_value", "labeled_at")


def label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: labelled ads and the shares of 'n', 'y' and everything else."""
    latest = label_src.labels_latest(AdData(spark, tables_dir).label_log)
    agg = latest.groupBy("task").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(F.when(F.col("label") == "n", 1.0).otherwise(0.0)).alias("share_n"),
        F.avg(F.when(F.col("label") == "y", 1.0).otherwise(0.0)).alias("share_y"),
    )
    return agg.withColumn("share_partial", F.lit(1.0) - F.col("share_n") - F.col("share_y"))


def deduped_labels(data: AdData) -> DataFrame:
    """Valid compacted labels thinned inside near-duplicate groups."""
    return thin_labels(data.labels_compact.select("task", "url", "line_no", "label_value"), data.pairs)


def labels_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels left after the greedy walk that keeps one label per duplicate group."""
    return deduped_labels(AdData(spark, tables_dir)).select("task", "url", "line_no", "label_value")


def training_rows(data: AdData) -> DataFrame:
    """Thinned labels joined to the text of their ad among all url-unique ads, numbered per task."""
    ads = data.task_ads.where(F.col("title").isNotNull()).select(
        "task", "url", "scraped_file", "row_idx", "title", "description", "salary", "date")
    rows = deduped_labels(data).join(ads, ["task", "url"])
    numbered = position_within(rows, ["task"], "line_no", "label_order").withColumnRenamed("label_order_n", "n_task")
    return data.stored(numbered)


def train_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, the labelled training rows in label order."""
    rows = training_rows(AdData(spark, tables_dir))
    return rows.select("task", "url", "line_no", F.col("label_order").cast("bigint").alias("label_order"),
                       "label_value", "scraped_file", "row_idx", "title", "description")


def keyword_effects(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task and keyword of its four lists: labelled ads, ads it hits, and mean labels with and without it.

    ``rows``: labelled ads (task, title, description, label_value). Each keyword is matched alone, in
    the text and case its list is matched in; null and empty keywords are left out.
    """
    lists = F.array(*[F.struct(F.lit(k).alias("keyword_list"), F.col(k).alias("_words")) for k in KEYWORD_LISTS])
    words = tasks.select("task", F.explode(lists).alias("_l")) \
        .select("task", "_l.keyword_list", F.explode("_l._words").alias("keyword")).where("keyword != ''").distinct()
    texts = rows.select("task", "label_value", F.coalesce("title", F.lit("")).alias("_title"),
                        F.coalesce(normalize_description("description"), F.lit("")).alias("_description"))
    text = F.when(F.startswith("keyword_list", F.lit("title")), F.col("_title")).otherwise(F.col("_description"))
    hit = F.rlike(text, F.col("keyword"))
    return words.join(texts, "task", "left").groupBy("task", "keyword_list", "keyword").agg(
        F.count("label_value").alias("ads"), F.count_if(hit).alias("hits"),
        F.avg(F.when(hit, F.col("label_value"))).alias("label_with"),
        F.avg(F.when(~hit, F.col("label_value"))).alias("label_without"))


def keyword_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword checked against the labels: how many labelled ads it hits, and whether those were liked more."""
    data = AdData(spark, tables_dir)
    return keyword_effects(training_rows(data), data.tasks)


def with_split(rows: DataFrame, test_share: float = 0.3) -> DataFrame:
    """``is_test``: the last ceil(test_share n) rows of each task in label order."""
    n_test = F.ceil(F.col("n_task") * F.lit(test_share) - F.lit(1e-9))
    return rows.withColumn("is_test", F.col("label_order") > F.col("n_task") - n_test)


def ordered_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of each task's training rows in label order, last 30 % (rounded up) as test."""
    data = AdData(spark, tables_dir)
    rows = with_split(training_rows(data), data.params.model.test_share)
    return rows.select("task", "url", F.col("label_order").cast("bigint").alias("label_order"),
                       F.col("n_task").cast("bigint").alias("n_task"), "is_test")


# ---- DuckDB reference SQL (tests compare each query with it) ------------------------------

_VALID = r"""(label IN ('y', 'n') OR coalesce(regexp_full_match(label, '[0-9]+(\.[0-9]+)?')
   AND TRY_CAST(label AS DOUBLE) BETWEEN 0 AND 1, false))"""
_VALUE = f"""CASE WHEN label = 'y' THEN 1.0 WHEN label = 'n' THEN 0.0
  WHEN {_VALID} THEN TRY_CAST(label AS DOUBLE) END"""

LABELS_LATEST_SQL = """
SELECT task, url, line_no, label, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY task, url ORDER BY line_no DESC) AS rn FROM ad_labels)
WHERE rn = 1"""

LABEL_VALUES_SQL = f"""
SELECT line_no, task, url, label, coalesce({_VALID}, false) AS valid, {_VALUE} AS label_value FROM ad_labels"""

LABEL_STATS_SQL = f"""
SELECT task, count(*) AS total,
  avg(CASE WHEN label = 'n' THEN 1.0 ELSE 0.0 END) AS share_n,
  avg(CASE WHEN label = 'y' THEN 1.0 ELSE 0.0 END) AS share_y,
  1.0 - avg(CASE WHEN label = 'n' THEN 1.0 ELSE 0.0 END) - avg(CASE WHEN label = 'y' THEN 1.0 ELSE 0.0 END)
    AS share_partial
FROM ({LABELS_LATEST_SQL}) GROUP BY task"""

LABEL_LOG_COMPACT_SQL = f"""
SELECT task, url, line_no, label, {_VALUE} AS label_value, CAST(timestamp AS TIMESTAMP) AS labeled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY task, url ORDER BY line_no DESC) AS rn
  FROM ad_labels WHERE {_VALID})
WHERE rn = 1"""
