"""A stored copy of a table whose rows can be picked or dropped by key without moving the rest.

Jobs that first decide about rows and then fetch or drop some of them would shuffle every text to
join the decisions back. Here each writing task is one bucket of a bucketed table, so that a join
on the task's number moves only the keys. It also pins the rows: later scans see the same ones,
even if the input's plan is not repeatable or executors are lost.
"""

from __future__ import annotations

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.batches import stored
from adrank.session import fresh_path

PART, ROW = "_store_part", "_store_row"
CO_PARTITION = "spark.sql.requireAllClusterKeysForCoPartition"


class RowStore:
    """``df`` with further columns, stored under the shared folder; rows are known by (PART, ROW).

    Columns of ``df`` that have one of the names added are left out.
    """

    def __init__(self, df: DataFrame, **more: Column):
        self.spark, self.columns = df.sparkSession, [c for c in df.columns if c not in {PART, ROW, *more}]
        self.name, self.path = f"rows_{uuid4().hex}", fresh_path(self.spark, "rows")
        keyed = df.select(*[F.col(f"`{c}`") for c in self.columns], *[c.alias(n) for n, c in more.items()],
                          F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(ROW))
        self.schema = keyed.schema
        buckets = min(max(1, df.rdd.getNumPartitions()), 100_000)  # more than these Spark refuses
        keyed.write.bucketBy(buckets, PART).option("path", self.path).saveAsTable(self.name)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def write_matching(self, keys: DataFrame, on: str, how: str, name: str) -> DataFrame:
        """Store the rows that have ("left_semi") or lack ("left_anti") a match in ``keys`` by (PART, ``on``)."""
        with self.co_located():
            return stored(self.matching(keys, on, how), name)

    def matching(self, keys: DataFrame, on: str, how: str) -> DataFrame:
        """The same rows unstored; what uses them must run inside ``co_located``."""
        return self.spark.table(self.name).join(keys.select(PART, on).hint("shuffle_hash"), [PART, on], how)

    @contextmanager
    def co_located(self):
        """Lets Spark join on (PART, another column) where the rows lie, by PART alone."""
        before = self.spark.conf.get(CO_PARTITION, "true")
        self.spark.conf.set(CO_PARTITION, "false")
        try:
            yield
        finally:
            self.spark.conf.set(CO_PARTITION, before)

    def forget(self) -> None:
        """Take the table's name out of the catalog; what was stored stays readable by ``rows``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
