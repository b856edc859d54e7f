"""Held-out metrics of a score against labels, per group, as Spark aggregations.

All metrics take a frame of test rows with group columns, a label ``y`` and a score ``p``:
R2, Spearman (Pearson over average ranks), ROC AUC by the rank-sum formula, step-wise
average precision, and a per-class score summary. Ranks come from the distributed rank
helper, so no metric needs a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.ranks import average_rank, prefix_totals


def r2(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """(keys, n_test, r2): 1 - SS_res / SS_tot; constant y gives 1.0 when every p equals y, else 0.0."""
    mean_y = df.groupBy(*keys).agg(F.avg(y).alias("_my"))
    agg = df.join(mean_y, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col(y) - F.col(p)) ** 2).alias("_res"),
        F.sum((F.col(y) - F.col("_my")) ** 2).alias("_tot"),
        F.min(y).alias("_lo"), F.max(y).alias("_hi"),
    )
    value = (
        F.when(F.col("_res").isNull(), F.lit(None).cast("double"))
        .when(F.col("_lo") == F.col("_hi"), F.when(F.col("_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_res") / F.col("_tot"))
    )
    return agg.select(*keys, "n_test", value.alias("r2"))


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation as an aggregate; null (not an error) when either side is constant."""
    n = F.count(x)
    sx, sy = F.sum(x), F.sum(y)
    cov = F.sum(F.col(x) * F.col(y)) - sx * sy / n
    vx = F.sum(F.col(x) * F.col(x)) - sx * sx / n
    vy = F.sum(F.col(y) * F.col(y)) - sy * sy / n
    den = F.sqrt(vx * vy)
    return F.when(den > 0, F.try_divide(cov, den))


def with_ranks(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """Add ``_ry`` and ``_rp``: average ranks of y and p within the group."""
    df = average_rank(df, keys, y, "_ry")
    return average_rank(df, keys, p, "_rp")


def spearman(df: DataFrame, keys: list[str], y: str = "y", p: str = "p", ranked: DataFrame | None = None) -> DataFrame:
    """(keys, n_test, spearman); null when y or p is constant or any p is null."""
    r = ranked if ranked is not None else with_ranks(df, keys, y, p)
    agg = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        pearson("_ry", "_rp").alias("_c"),
        F.count_if(F.col(p).isNull()).alias("_np"),
        F.min(y).alias("_ylo"), F.max(y).alias("_yhi"), F.min(p).alias("_plo"), F.max(p).alias("_phi"),
    )
    ok = (F.col("_np") == 0) & (F.col("_ylo") < F.col("_yhi")) & (F.col("_plo") < F.col("_phi"))
    return agg.select(*keys, "n_test", F.when(ok, F.col("_c")).alias("spearman"))


def _binary(y: str) -> list:
    return [
        F.count_if(~F.col(y).isin(0.0, 1.0)).alias("_other"),
        F.count_if(F.col(y) == 1.0).alias("_pos"),
        F.count_if(F.col(y) == 0.0).alias("_neg"),
    ]


def auc(df: DataFrame, keys: list[str], y: str = "y", p: str = "p", ranked: DataFrame | None = None) -> DataFrame:
    """(keys, n_test, auc): rank-sum AUC when the labels are exactly {0, 1}, else null."""
    r = ranked if ranked is not None else average_rank(df, keys, p, "_rp")
    agg = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), *_binary(y),
        F.sum(F.when(F.col(y) == 1.0, F.col("_rp"))).alias("_rs"),
        F.count_if(F.col(p).isNull()).alias("_np"),
    )
    ok = (F.col("_other") == 0) & (F.col("_pos") > 0) & (F.col("_neg") > 0) & (F.col("_np") == 0)
    value = (F.col("_rs") - F.col("_pos") * (F.col("_pos") + 1) / 2.0) / (F.col("_pos") * F.col("_neg"))
    return agg.select(*keys, "n_test", F.when(ok, value).alias("auc"))


def average_precision(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """(keys, n_test, average_precision): step-wise sum of (R_t - R_prev) P_t over distinct scores
    from the highest down, when the labels are exactly {0, 1}; else null."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_test"), *_binary(y),
                                  F.count_if(F.col(p).isNull()).alias("_np"))
    per_t = df.where(F.col(p).isNotNull()).groupBy(*keys, p).agg(
        F.count(F.lit(1)).alias("_k"), F.count_if(F.col(y) == 1.0).alias("_tp"))
    per_t = per_t.withColumn("_negp", -F.col(p))
    k_cum = prefix_totals(per_t, keys, "_negp", "_k").select(*keys, p, "_tp", "_k", (F.col("_below") + F.col("_k")).alias("_kc"))
    tp_cum = prefix_totals(per_t, keys, "_negp", "_tp").select(*keys, p, (F.col("_below") + F.col("_tp")).alias("_tpc"))
    steps = k_cum.join(tp_cum, [*keys, p]).groupBy(*keys).agg(
        F.sum(F.col("_tp") * (F.col("_tpc") / F.col("_kc"))).alias("_s"))
    out = stats.join(steps, keys, "left")
    ok = (F.col("_other") == 0) & (F.col("_pos") > 0) & (F.col("_neg") > 0) & (F.col("_np") == 0)
    return out.select(*keys, "n_test", F.when(ok, F.col("_s") / F.col("_pos")).alias("average_precision"))


def all_metrics(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """(keys, n_test, r2, spearman, auc, average_precision); all null when any p is null."""
    ranked = with_ranks(df, keys, y, p)
    out = (
        r2(df, keys, y, p)
        .join(spearman(df, keys, y, p, ranked).drop("n_test"), keys)
        .join(auc(df, keys, y, p, ranked).drop("n_test"), keys)
        .join(average_precision(df, keys, y, p).drop("n_test"), keys)
    )
    nulls = df.groupBy(*keys).agg(F.count_if(F.col(p).isNull()).alias("_np"))
    out = out.join(nulls, keys)
    cols = ["r2", "spearman", "auc", "average_precision"]
    return out.select(*keys, "n_test", *[F.when(F.col("_np") == 0, F.col(c)).alias(c) for c in cols])


def score_summary(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """(keys, y_class, cnt, mean, std, min, q25, q50, q75, max) for groups whose labels are exactly {0, 1}."""
    flags = df.groupBy(*keys).agg(*_binary(y))
    binary = flags.where((F.col("_other") == 0) & (F.col("_pos") > 0) & (F.col("_neg") > 0)).select(*keys)
    rows = df.join(binary, keys, "left_semi")
    return rows.groupBy(*keys, F.col(y).cast("int").alias("y_class")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("std"),
        F.min(p).alias("min"),
        F.percentile(p, 0.25).alias("q25"),
        F.percentile(p, 0.5).alias("q50"),
        F.percentile(p, 0.75).alias("q75"),
        F.max(p).alias("max"),
    )
