"""Thinning of labels inside near-duplicate groups by the labelling store's greedy walk.

Walking labels in log order, a label whose closed neighbourhood still holds two or more
present labels keeps only the one with the greatest line number and removes the others.
The walk is order-dependent, but it only ever touches labels joined by duplicate edges, so
it runs independently per connected component of the label-induced duplicate graph:
components are found with Spark (label spreading), and each component's walk runs in one
``applyInPandas`` group. Components hold mutually-similar labelled ads only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.operators.graph import components

from adrank.shipping import ship_by_value

ship_by_value(__name__)

WALK_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()),
    T.StructField("url", T.StringType()),
])


def greedy_walk(nodes: list[tuple[str, int]], edges: list[tuple[str, str]]) -> set[str]:
    """Urls removed by the walk. ``nodes``: (url, line_no); ``edges``: undirected pairs."""
    line = dict(nodes)
    nbrs: dict[str, set[str]] = {u: {u} for u in line}
    for a, b in edges:
        if a in line and b in line:
            nbrs[a].add(b)
            nbrs[b].add(a)
    removed: set[str] = set()
    for u, _ in sorted(nodes, key=lambda x: x[1]):
        if u in removed:
            continue
        present = [v for v in nbrs[u] if v not in removed]
        if len(present) >= 2:
            keep = max(present, key=lambda v: line[v])
            removed.update(v for v in present if v != keep)
    return removed


def _walk_group(pdf: pd.DataFrame) -> pd.DataFrame:
    task = pdf["task"].iloc[0]
    nodes = pdf[pdf["kind"] == "node"]
    edges = pdf[pdf["kind"] == "edge"]
    removed = greedy_walk(
        list(zip(nodes["a"], nodes["line_no"].astype("int64"))),
        list(zip(edges["a"], edges["b"])),
    )
    return pd.DataFrame({"task": [task] * len(removed), "url": sorted(removed)})


def thin_labels(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Labels (task, url, line_no, ...) left after the greedy walk over duplicate ``pairs``."""
    lab = labels.select("task", "url", "line_no")
    e = pairs.select("task", F.col("url_a").alias("a"), F.col("url_b").alias("b"))
    e = e.join(lab.select("task", F.col("url").alias("a")), ["task", "a"], "left_semi") \
         .join(lab.select("task", F.col("url").alias("b")), ["task", "b"], "left_semi")
    comp = components(e, ["task"])
    node_rows = lab.join(comp.select("task", F.col("node").alias("url"), "component"), ["task", "url"]).select(
        "task", "component", F.lit("node").alias("kind"), F.col("url").alias("a"), F.lit(None).cast("string").alias("b"),
        F.col("line_no").cast("bigint").alias("line_no"))
    edge_rows = e.join(comp.select("task", F.col("node").alias("a"), "component"), ["task", "a"]).select(
        "task", "component", F.lit("edge").alias("kind"), "a", "b", F.lit(None).cast("bigint").alias("line_no"))
    removed = node_rows.unionByName(edge_rows).groupBy("task", "component").applyInPandas(_walk_group, WALK_SCHEMA)
    return labels.join(removed, ["task", "url"], "left_anti")
