"""Connected components by alternating star operations.

Edges are rewired until every component is a star around its smallest node. A large star
connects each node's larger neighbours to its smallest one, a small star connects a node's
smaller neighbours among each other; both keep components apart and whole. The number of rounds
grows with the logarithm of the component's size, not with the length of its longest chain. Each
round is written to the shared folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.session import fresh_path


def components(edges: DataFrame, group: list[str]) -> DataFrame:
    """(group..., node, component): component = smallest node id reachable within the group.

    ``edges`` holds (group..., a, b) undirected edges; nodes without edges are not returned, and
    an edge from a node to itself makes the node a component of its own.
    """
    def stored(df: DataFrame) -> DataFrame:
        path = fresh_path(df.sparkSession, "stars")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())

    def smallest(pairs: DataFrame) -> DataFrame:
        """(group..., a, least): the smallest of each node and its neighbours ``b``."""
        return pairs.groupBy(*group, "a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))

    big, small = F.greatest("a", "b"), F.least("a", "b")
    stars = stored(edges.select(*group, big.alias("a"), small.alias("b")).distinct())  # b: the smaller end
    before = summary(stars)
    while True:
        both = stars.unionByName(stars.select(*group, F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b >= a").join(smallest(both), [*group, "a"]).select(*group, F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.unionByName(stars.where("a = b")).distinct())
        hubs = smallest(large)
        through = large.join(hubs, [*group, "a"]).select(*group, F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(through.unionByName(hubs.withColumnRenamed("least", "b")).distinct())
        after = summary(stars)
        if after == before:
            break
        before = after
    return smallest(stars.unionByName(stars.select(*group, F.col("b").alias("a"), "b"))).select(
        *group, F.col("a").alias("node"), F.col("least").alias("component"))
