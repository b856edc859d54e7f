"""Distributed ranks against pandas, with ties, nulls and several groups."""

from __future__ import annotations

import numpy as np
import pandas as pd

from adrank.operators.ranks import average_rank, pct_rank_avg, position_within


def test_pct_rank_hand_case(spark):
    vals = [3, 1, 1, None, 2, 2, 2, 9]
    df = spark.createDataFrame([("t", i, None if v is None else float(v)) for i, v in enumerate(vals)], "g string, i int, v double")
    got = {r["i"]: r["pct"] for r in pct_rank_avg(df, ["g"], "v").collect()}
    want = [6 / 7, 1.5 / 7, 1.5 / 7, None, 4 / 7, 4 / 7, 4 / 7, 1.0]
    for i, w in enumerate(want):
        assert (got[i] is None and w is None) or abs(got[i] - w) < 1e-12


def test_ranks_match_pandas(spark):
    rng = np.random.default_rng(3)
    n = 3000
    # One hot group holds most rows; values repeat; some are null.
    g = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n))
    v = rng.integers(0, 40, n).astype(float)
    v[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": g, "i": np.arange(n), "v": v})
    df = spark.createDataFrame([(r.g, int(r.i), None if np.isnan(r.v) else float(r.v)) for r in pdf.itertuples()],
                               "g string, i int, v double").repartition(7)
    got = pct_rank_avg(df, ["g"], "v").toPandas().set_index("i")["pct"]
    want = pdf.groupby("g")["v"].rank(pct=True, method="average")
    for i in range(n):
        a, b = got[i], want[i]
        assert (pd.isna(a) and pd.isna(b)) or abs(a - b) < 1e-12
    ranks = average_rank(df, ["g"], "v", "r").toPandas().set_index("i")["r"]
    want_r = pdf.groupby("g")["v"].rank(method="average")
    assert all((pd.isna(ranks[i]) and pd.isna(want_r[i])) or abs(ranks[i] - want_r[i]) < 1e-9 for i in range(n))


def test_position_within_is_row_number(spark):
    df = spark.createDataFrame([("a", 10), ("a", 3), ("b", 7), ("a", 5)], "g string, x int")
    got = {(r["g"], r["x"]): (r["pos"], r["pos_n"]) for r in position_within(df, ["g"], "x", "pos").collect()}
    assert got == {("a", 3): (1, 3), ("a", 5): (2, 3), ("a", 10): (3, 3), ("b", 7): (1, 1)}
