"""Metrics against brute-force Python on small hand-made frames."""

from __future__ import annotations

import itertools

import pytest

from adrank.operators import metrics


def frame(spark, rows):
    return spark.createDataFrame([("t", float(y), None if p is None else float(p)) for y, p in rows],
                                 "task string, y double, p double")


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def brute_ap(rows):
    P = sum(1 for y, _ in rows if y == 1)
    out, prev = 0.0, 0.0
    for t in sorted({p for _, p in rows}, reverse=True):
        sel = [y for y, p in rows if p >= t]
        tp = sum(1 for y in sel if y == 1)
        out += (tp / P - prev) * (tp / len(sel))
        prev = tp / P
    return out


ROWS = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1), (1, 0.4), (0, 0.4), (0, 0.05)]


def test_auc_and_ap(spark):
    df = frame(spark, ROWS)
    assert metrics.auc(df, ["task"]).first()["auc"] == pytest.approx(brute_auc(ROWS))
    assert metrics.average_precision(df, ["task"]).first()["average_precision"] == pytest.approx(brute_ap(ROWS))


def test_partial_labels_give_null_auc(spark):
    df = frame(spark, [(1, 0.2), (0.3, 0.1), (0, 0.5)])
    assert metrics.auc(df, ["task"]).first()["auc"] is None
    assert metrics.average_precision(df, ["task"]).first()["average_precision"] is None


def test_r2_and_spearman(spark):
    rows = [(1, 0.9), (0, 0.2), (1, 0.6), (0, 0.4)]
    df = frame(spark, rows)
    my = sum(y for y, _ in rows) / len(rows)
    want = 1 - sum((y - p) ** 2 for y, p in rows) / sum((y - my) ** 2 for y, _ in rows)
    assert metrics.r2(df, ["task"]).first()["r2"] == pytest.approx(want)
    # ranks y: 3.5,1.5,3.5,1.5; p: 4,1,3,2 -> Pearson of ranks
    assert metrics.spearman(df, ["task"]).first()["spearman"] == pytest.approx(0.8944271909999159)
    const = frame(spark, [(1, 0.5), (1, 0.5)])
    assert metrics.r2(const, ["task"]).first()["r2"] == 0.0
    assert metrics.spearman(const, ["task"]).first()["spearman"] is None
    exact = frame(spark, [(1, 1), (1, 1)])
    assert metrics.r2(exact, ["task"]).first()["r2"] == 1.0


def test_score_summary_quartiles(spark):
    rows = [(1, 1), (1, 2), (1, 3), (1, 4), (0, 10)]
    out = {r["y_class"]: r for r in metrics.score_summary(frame(spark, rows), ["task"]).collect()}
    assert out[1]["q25"] == pytest.approx(1.75) and out[1]["q50"] == pytest.approx(2.5)
    assert out[0]["cnt"] == 1 and out[0]["std"] is None
