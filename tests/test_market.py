"""Market report and keyword suggestions on small hand-made rows and against brute force."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pandas as pd
import pytest

from adrank.plans import market_queries
from adrank.sources.tasks import task_config


def test_ads_without_a_link_join_no_jobs(spark):
    # The ad without a link ('') is alike to x and y, which aren't alike; in task u it leads two equal ads.
    led = spark.createDataFrame(
        [("t", "", ""), ("t", "=x", "=x"), ("t", "=y", "=y"), ("t", "=z", "=z"), ("t", "=zz", "=z"),
         ("u", "", ""), ("u", "=a", ""), ("u", "=b", ""), ("u", "=c", "=c")], "task string, ad string, leader string")
    pairs = spark.createDataFrame([("t", "", "=x"), ("t", "", "=y"), ("u", "", "=c")], "task string, ad_a string, ad_b string")
    jobs = market_queries.jobs_of_ads(SimpleNamespace(led_ads=led, leader_pairs=pairs)).collect()
    groups: dict = {}
    for row in jobs:
        groups.setdefault((row["task"], row["job"]), set()).add(row["ad"])
    assert sorted(map(sorted, groups.values())) == [["=a", "=b", "=c"], ["=x"], ["=y"], ["=z", "=zz"]]


def test_monthly_trends(spark):
    def day(month, d):
        return dt.date(2025, month, d)

    jobs = spark.createDataFrame(
        [("t", day(1, 5), day(1, 15), 100.0, False), ("t", day(1, 31), day(3, 1), None, False),
         ("t", day(1, 7), day(3, 8), 300.0, True), ("t", day(3, 1), day(3, 1), None, False)],
        "task string, first_seen date, last_seen date, salary double, is_open boolean")
    got = {r["month"]: tuple(r)[2:] for r in market_queries.monthly_trends(jobs).collect()}
    assert got == {day(1, 1): (3, 1, 10.0, 200.0), day(3, 1): (1, 2, 14.5, None)}
    assert market_queries.monthly_trends(jobs.limit(0)).count() == 0


def phrases_of(text: str | None, stop: set[str]) -> set[str]:
    found = [w for w in re.findall(r"\w{2,}", (text or "").lower()) if w not in stop]
    return {" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)}


def test_telling_phrases_equal_brute_force(spark):
    lists = "description_positive array<string>, description_negative array<string>, " \
            "title_positive array<string>, title_negative array<string>"
    tasks = task_config(spark.createDataFrame(
        [("t", None, ["Data the Lake"], [None, ""], None, ["senior"], None), ("flat", None, None, None, None, None, None)],
        f"task string, search_urls array<string>, {lists}, past_scrapes_relevance_date string"))
    texts = ["Data the lake in Rust", "rust, RUST and data lake", "Sales of cars", "data lake sales", None, "", "Rust über sales cars",
             "cars data", "rust data lake team", "the the"]
    labels = [1.0, 0.8, 0.0, 0.5, 0.0, 0.3, 1.0, 0.0, 0.8, 0.1]
    titles = ["Senior engineer", "engineer", "senior seller", "seller", "Seller", "engineer", "engineer", "x", "", "senior"]
    rows = [("t", title, text, y) for title, text, y in zip(titles, texts, labels)]
    frame = spark.createDataFrame(rows + [("flat", "same", "same text", 1.0)] * 3 + [("flat", "x", "y", 1.0)],
                                  "task string, title string, description string, label_value double")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in market_queries.telling_phrases(frame, tasks, ("the", "in", "and", "of")).collect()}

    stop, want = {"the", "in", "and", "of"}, {}
    known = {("description", "data lake"), ("title", "senior")}
    for source, column in (("description", texts), ("title", titles)):
        held = [phrases_of(text, stop) for text in column]
        for phrase in set().union(*held):
            has = [phrase in h for h in held]
            if sum(has) < 3 or all(has) or (source, phrase) in known:
                continue
            frame = pd.DataFrame({"y": labels, "has": has}).astype(float)
            means = frame.groupby("has")["y"].mean()
            side = "_positive" if means[1.0] > means[0.0] else "_negative"
            want[(source, phrase)] = (source + side, sum(has), means[1.0], means[0.0], frame["y"].rank().corr(frame["has"]))
    assert {"rust", "sales", "data"} <= {phrase for _, phrase in want}
    assert got.keys() == want.keys()
    for key, (side, hits, *numbers) in want.items():
        assert got[key][:2] == (side, hits) and got[key][2:] == pytest.approx(numbers)


def test_keyword_suggestions_need_enough_labels(spark, sf01):
    out = market_queries.keyword_suggestions(spark, sf01).toPandas()
    assert len(out) and not out.duplicated(["task", "source", "phrase"]).any()
    assert (out["hits"] >= 3).all() and out["spearman"].between(-1, 1).all()
    assert ((out["label_with"] > out["label_without"]) == out["keyword_list"].str.endswith("_positive")).all()
