"""Keyword review, crawl work list, queue without skipped ads and raw CSV files, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from adrank.plans import label_queries
from adrank.sources.snapshots import lines_of_files
from adrank.sources.tasks import task_config

SITE = "https://jobs.example.net"
LISTS = "description_positive array<string>, description_negative array<string>, " \
        "title_positive array<string>, title_negative array<string>"


def test_keyword_effects(spark):
    tasks = task_config(spark.createDataFrame(
        [("t", None, ["rust", "Rust", "rust", "", None], None, ["node.js"], [], None), ("idle", None, None, None, ["x"], None, None)],
        f"task string, search_urls array<string>, {LISTS}, past_scrapes_relevance_date string"))
    rows = spark.createDataFrame([("t", "node-js dev", "We TRUST you", 1.0), ("t", None, "plain", 0.0), ("t", "cook", "rust", 0.5)],
                                 "task string, title string, description string, label_value double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in label_queries.keyword_effects(rows, tasks).collect()}
    assert got == {
        ("t", "description_positive", "rust"): (3, 2, 0.75, 0.0),
        ("t", "description_positive", "Rust"): (3, 0, None, 0.5),  # descriptions are matched in lower case
        ("t", "title_positive", "node.js"): (3, 1, 1.0, 0.25),
        ("idle", "title_positive", "x"): (0, 0, None, None),
    }


def test_lines_of_files(spark):
    # The files' text is made up: three header formats, quoted breaks, a repeated header, odd fields.
    files = spark.createDataFrame([
        (1, "t", "crawls/t/host-01/scrape-2025-06-01.csv",
         'depth,title,url,description\r\n1,"a ""b"", c",u1,"two\nlines\\"\r\n\r\ndepth,title,url,description\r\n2,x,u2,""\r\nx,y\r\n'),
        (2, "t", "crawls/t/host-01/scrape-2025-02-01.csv", "title,search_url,download_slot\r\na,s1,d\r\nb,s1,d\r\nc,s2,d\r\n"),
        (3, "t", "crawls/t/host-02/scrape-2025-01-01.csv", "title,url\r\na,u\r\nb,u\r\n"),
        (4, "t", "crawls/t/host-02/scrape-2025-01-02.csv", ""),
        (5, "t", "crawls/t/host-02/scrape-2025-01-03.csv", "title,url\r\n"),
    ], "file_id long, task string, path string, content string")
    got = {(r["file_id"], r["row_idx"]): r for r in lines_of_files(files).collect()}
    assert {k: (r["title"], r["url"], r["description"], r["depth"], r["scrape_order_rank"]) for k, r in got.items()} == {
        (1, 0): ('a "b", c', "u1", "two\nlines\\", 1, 1.0), (1, 1): ("x", "u2", None, 2, 0.5), (1, 2): ("y", None, None, None, None),
        (2, 0): ("a", None, None, None, 1.0), (2, 1): ("b", None, None, None, 0.5), (2, 2): ("c", None, None, None, 1.0),
        (3, 0): ("a", "u", None, None, 1.0), (3, 1): ("b", "u", None, None, 0.5),
    }
    assert got[(1, 0)]["crawl_date"] == dt.date(2025, 6, 1)
