"""Held-out evaluation of the heuristic rankers (keyword score, scrape order) on user labels.

The frame is each task's training rows (thinned labels joined to their ad's text) with at
least the minimum number of rows; the keyword score is computed with percentiles over all
of the task's training rows; the test rows are the last 30 % in label order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.operators import metrics
from adrank.plans.context import AdData
from adrank.plans.label_queries import training_rows, with_split
from adrank.sources.snapshots import LINE_KEY


def evaluation_frame(data: AdData) -> DataFrame:
    """Training rows of tasks with enough labels, with split, keyword score and scrape-order rank."""
    mp = data.params.model
    rows = with_split(training_rows(data), mp.test_share).where(F.col("n_task") >= mp.min_training_rows)
    rows = data.with_keyword_score(data.with_keyword_counts(rows), ["task"])
    # Several metrics read these rows: materialise once (checkpoint cuts the long lineage).
    return data.stored(rows.join(data.line_ranks_for(rows), LINE_KEY, "left"))


def keyword_test_rows(data: AdData) -> DataFrame:
    return evaluation_frame(data).where("is_test").select(
        "task", F.col("label_value").alias("y"), F.col("keyword_score").alias("p"))


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, R2 of the keyword score against the held-out labels."""
    return metrics.r2(keyword_test_rows(AdData(spark, tables_dir)), ["task"])


def metric_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, Spearman correlation of the keyword score with the held-out labels."""
    return metrics.spearman(keyword_test_rows(AdData(spark, tables_dir)), ["task"])


def metric_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, ROC AUC of the keyword score where the held-out labels are exactly 0 and 1."""
    return metrics.auc(keyword_test_rows(AdData(spark, tables_dir)), ["task"])


def metric_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, step-wise average precision of the keyword score on 0/1 held-out labels."""
    return metrics.average_precision(keyword_test_rows(AdData(spark, tables_dir)), ["task"])


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and true class, the distribution of the keyword score on the held-out rows."""
    return metrics.score_summary(keyword_test_rows(AdData(spark, tables_dir)), ["task"])


def baseline_test_rows(data: AdData) -> DataFrame:
    """(task, baseline, y, p) for the two heuristic rankers on the same test rows."""
    frame = evaluation_frame(data).where("is_test")
    return frame.select("task", "label_value", F.explode(F.array(
        F.struct(F.lit("scrape_order_rank").alias("baseline"), F.col("scrape_order_rank").alias("p")),
        F.struct(F.lit("keyword_score").alias("baseline"), F.col("keyword_score").alias("p")),
    )).alias("_b")).select("task", "_b.baseline", F.col("label_value").alias("y"), "_b.p")


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and heuristic ranker: R2, Spearman, AUC and average precision on the test rows."""
    rows = baseline_test_rows(AdData(spark, tables_dir))
    return metrics.all_metrics(rows, ["task", "baseline"]).select(
        "task", "baseline", "n_test", "r2", "spearman", "auc", "average_precision")
