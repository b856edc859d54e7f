"""The user's label log: latest line per ad, validation, compaction and the skip log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adrank.functions.labels import label_valid, label_value, wall_clock_utc
from adrank.operators.keep_last import keep_last


def labels_latest(log: DataFrame) -> DataFrame:
    """Last line per (task, url) in log order, valid or not, values unchanged."""
    return keep_last(log.select("task", "url", "line_no", "label", "timestamp"),
                     ["task", "url"], ["line_no"], ["line_no", "label", "timestamp"])


def label_values(log: DataFrame) -> DataFrame:
    """Every line with its validity and numeric value."""
    return log.select(
        "line_no", "task", "url", "label",
        label_valid("label").alias("valid"),
        label_value("label").alias("label_value"),
    )


def quarantined(log: DataFrame) -> DataFrame:
    """Invalid label lines, set aside with their line number."""
    return log.where(~label_valid("label")).select("line_no", "task", "url", "label", "timestamp")


def compact_valid(log: DataFrame) -> DataFrame:
    """The last valid line per (task, url); invalid lines never hide earlier valid ones."""
    valid = log.where(label_valid("label")).select(
        "task", "url", "line_no", "label",
        label_value("label").alias("label_value"),
        wall_clock_utc("timestamp").alias("labeled_at"),
    )
    return keep_last(valid, ["task", "url"], ["line_no"], ["line_no", "label", "label_value", "labeled_at"])


def append_labels(new: DataFrame, log_path: str, now=None) -> None:
    """Append labelling decisions (task, url, label, line_no) to the label log with the time.

    The log is append-only; readers compact it (last line per ad). ``timestamp`` is written
    as 'YYYY-MM-DD HH:MM:SS[.ffffff]' wall-clock UTC text, as the log stores it.
    """
    from pyspark.sql import functions as F

    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    text = F.regexp_replace(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")
    new.select("line_no", "task", "url", "label", text.alias("timestamp")).write.mode("append").parquet(log_path)
