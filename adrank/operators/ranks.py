"""Ranks and running counts within groups, without a single-task global window.

A percentile rank over a whole group needs the count of smaller values. A window
partitioned only by the group key sends a whole group to one task, which breaks on a hot
key. Here rows are first reduced to distinct values with counts (map-side partial
aggregation), the distinct values are range-partitioned across all tasks, each partition
computes local running sums, and per-partition totals (a table of at most
partitions + groups rows) give each partition its offset. No task ever holds more than one
range partition of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.session import reliable_checkpoint


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_totals(df: DataFrame, keys: list[str], order: str, weight: str | None = None) -> DataFrame:
    """Add ``_below`` (weight of rows with a smaller ``order`` in the same group) and ``_total``.

    ``(keys, order)`` must be unique in ``df``. ``weight`` defaults to 1 per row. The
    range-partitioned table is checkpointed (reliably, into the shared checkpoint folder) so
    the local running sums and the per-partition totals see the same partition ids even when
    a task is re-run on another executor.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    ranged = reliable_checkpoint(
        df.withColumn("_w", w)
        .repartitionByRange(_partitions(df), *[F.col(k) for k in keys], F.col(order))
        .withColumn("_part", F.spark_partition_id())
    )
    local_w = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local_w), F.lit(0)))
    totals = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_pt"))
    off_w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_part", *keys,
        F.coalesce(F.sum("_pt").over(off_w), F.lit(0)).alias("_off"),
        F.sum("_pt").over(Window.partitionBy(*keys)).alias("_total"),
    )
    out = local.join(totals, ["_part", *keys]).withColumn("_below", F.col("_off") + F.col("_local"))
    return out.drop("_part", "_local", "_off", "_w")


def rank_within(df: DataFrame, keys: list[str], order: str, weight: str | None = None,
                keep_columns: bool = True) -> DataFrame:
    """``prefix_totals`` under its public name; ``keep_columns`` is accepted for clarity."""
    return prefix_totals(df, keys, order, weight)


def value_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per distinct non-null value of a group: ``_below``, ``_eq`` and ``_total`` (row counts)."""
    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_eq"))
    return prefix_totals(vals, keys, value, "_eq")


def avg_rank_col(below: Column, eq: Column) -> Column:
    """1-based average rank of tied values."""
    return below + (eq + F.lit(1)) / F.lit(2.0)


def pct_rank_avg(df: DataFrame, keys: list[str], value: str, out: str = "pct") -> DataFrame:
    """Average-tie percentile rank within groups, nulls excluded (pandas ``rank(pct=True)``).

    pct = (values smaller than v + (values equal to v + 1) / 2) / non-null values of the group.
    """
    r = value_ranks(df, keys, value).select(
        *keys, value, (avg_rank_col(F.col("_below"), F.col("_eq")) / F.col("_total")).alias(out)
    )
    return df.join(r, [*keys, value], "left")


def average_rank(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Average-tie rank (1-based) within groups, nulls excluded; also ``<out>_n`` non-null count."""
    r = value_ranks(df, keys, value).select(
        *keys, value,
        avg_rank_col(F.col("_below"), F.col("_eq")).alias(out),
        F.col("_total").alias(f"{out}_n"),
    )
    return df.join(r, [*keys, value], "left")


def position_within(df: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
    """1-based position by a column unique within each group, and the group size as ``<out>_n``."""
    r = prefix_totals(df.select(*keys, order), keys, order).select(
        *keys, order, (F.col("_below") + 1).alias(out), F.col("_total").alias(f"{out}_n")
    )
    return df.join(r, [*keys, order])
