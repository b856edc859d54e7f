"""Plan checks: no cartesian or nested-loop joins on row data, top-k limited before the shuffle."""

from __future__ import annotations

from adrank.plans import dedup_queries, snapshot_queries


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_plan_has_no_cross_join(spark, sf001):
    plan = physical(dedup_queries.near_dup_pairs(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_keep_last_sorts_no_texts(spark, sf001):
    import re

    from adrank.operators.keep_last import last_rows

    lines = spark.read.parquet(f"{sf001}/ad_snapshots.parquet").selectExpr("*", "_metadata.row_index AS _row")
    plan = physical(last_rows(lines, ["task", "url"], ["scraped_file", "row_idx"], ["_row"]))
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    sorts = re.findall(r"Sort \[.*|SortAggregate\(.*", plan)
    assert not any("description" in s for s in sorts)


def test_old_crawl_days_are_not_read(spark, tmp_path):
    import datetime as dt

    path = str(tmp_path / "landed")
    lines = spark.createDataFrame(
        [("f1", 0, "u1", "t", dt.date(2025, 1, 1)), ("f2", 0, "u2", "t", dt.date(2025, 3, 1)), ("f3", 0, "u3", "other", dt.date(2025, 1, 1))],
        "scraped_file string, row_idx long, url string, task string, crawl_date date")
    lines.write.partitionBy("task", "crawl_date").parquet(path)
    tasks = spark.createDataFrame([("t", dt.date(2025, 2, 1)), ("other", dt.date(2000, 1, 1))], "task string, relevance_date date")
    landed = spark.read.schema(lines.schema).parquet(path)
    days = snapshot_queries.relevant_days(landed, tasks)
    for old in (tmp_path / "landed" / "task=t" / "crawl_date=2025-01-01").glob("*.parquet"):
        old.write_bytes(b"unreadable" * 100)  # made up: a scan that opens this file fails
    spark.catalog.refreshByPath(path)
    got = snapshot_queries.lines_of_days(spark.read.schema(lines.schema).parquet(path), days)
    assert {r["url"] for r in got.collect()} == {"u2", "u3"}


def test_landed_table_gives_the_same_relevant_lines(spark, sf001, tmp_path):
    path = str(tmp_path / "landed")
    snapshot_queries.snapshot_ingest(spark, sf001, path)
    want = sorted(map(str, snapshot_queries.snapshot_date_filter(spark, sf001).collect()))
    got = sorted(map(str, snapshot_queries.snapshot_date_filter(spark, sf001, path).collect()))
    assert want and got == want
