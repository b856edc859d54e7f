"""The greedy label-thinning walk against hand-worked cases on the chain a~b~c."""

from __future__ import annotations

import pytest

from adrank.operators.label_greedy import greedy_walk, thin_labels

EDGES = [("a", "b"), ("b", "c")]


@pytest.mark.parametrize("order,kept", [
    ("abc", "c"), ("bac", "c"), ("acb", "b"), ("cab", "b"), ("bca", "a"),
])
def test_walk_orders(order, kept):
    nodes = [(u, i) for i, u in enumerate(order)]
    removed = greedy_walk(nodes, EDGES)
    assert set(order) - removed == {kept}


def test_thin_labels_on_spark(spark):
    labels = spark.createDataFrame(
        [("t", "b", 1, 1.0), ("t", "c", 2, 0.0), ("t", "a", 3, 1.0), ("t", "z", 4, 0.3), ("s", "a", 1, 0.0)],
        "task string, url string, line_no long, label_value double")
    pairs = spark.createDataFrame([("t", "a", "b", 0.9), ("t", "b", "c", 0.8)],
                                  "task string, url_a string, url_b string, sim double")
    got = {(r["task"], r["url"]) for r in thin_labels(labels, pairs).collect()}
    assert got == {("t", "a"), ("t", "z"), ("s", "a")}
