"""Hand-made cases for the column expressions (salary, age, experience, keywords, labels)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrank.functions import keywords as kw
from adrank.functions.labels import label_kind, label_valid, label_value
from adrank.functions.text import days_age, normalize_description, salary_high, salary_low, years_experience


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,low,high", [
    ("$60,000 - $90,000 a year", 60000.0, 90000.0),
    ("$500 - $600 a day", 100000.0, 120000.0),
    ("$20 - $30 an hour", 32000.0, 48000.0),
    ("$900 - $1,100 a week", 0.0, 0.0),
    ("$100,000 a year", None, None),
    ("$25.50 - $30.75 an hour", None, None),
    ("$1 - $2 day or hour", 1800.0, 3600.0),
    ("$95k - $115k", 0.0, 0.0),
    ("Competitive", None, None),
    (None, None, None),
    ("$1 - $99999999999999999999999 a year", 1.0, 1e23),
])
def test_salary(spark, text, low, high):
    assert one(spark, salary_low, text) == low
    assert one(spark, salary_high, text) == high


@pytest.mark.parametrize("text,days", [
    ("3 days ago", 3), ("2 months ago", 60), ("23 hours ago", 0), ("25 hours ago", 1), ("30+ days ago", 30),
    ("Just posted", None), ("Today", None), ("1 to 2 days", None), ("3 days ago   ", 3), (None, None),
])
def test_days_age(spark, text, days):
    assert one(spark, days_age, text) == days


@pytest.mark.parametrize("text,years", [
    ("5 years or 3years", 3), ("12 years", 0), ("20 years, 2 years", 2), ("no match", 0),
    ("5+ years", 0), ("3-6 years", 6), ("4 years", 4), ("7  years", 7),
])
def test_years(spark, text, years):
    assert one(spark, years_experience, text) == years


def test_normalize_keeps_other_characters(spark):
    assert one(spark, normalize_description, "A\tB\nC\rD É") == "a b c\rd é"


def keyword_row(spark, words, text):
    df = spark.createDataFrame([(words, text)], "w array<string>, t string")
    p = kw.pattern("w")
    return df.select(kw.count(F.col("t"), p).alias("c"), kw.hits(F.col("t"), p).alias("h")).first()


def test_keywords_raw_regex_and_order(spark):
    assert tuple(keyword_row(spark, ["java"], "java javascript")) == (2, ["java"])
    assert tuple(keyword_row(spark, ["java", "javascript"], "javascript")) == (1, ["java"])
    assert tuple(keyword_row(spark, ["node.js"], "nodeXjs and node.js")) == (2, ["node.js", "nodeXjs"])
    assert keyword_row(spark, ["Elon Musk"], "elon musk")[0] == 0
    assert tuple(keyword_row(spark, [], "anything")) == (0, [])
    assert tuple(keyword_row(spark, None, "anything")) == (0, [])
    assert tuple(keyword_row(spark, ["x"], None)) == (0, [])


@pytest.mark.parametrize("label,valid,value,kind", [
    ("y", True, 1.0, "y"), ("n", True, 0.0, "n"), ("0", True, 0.0, "partial"), ("0.3", True, 0.3, "partial"),
    ("1", True, 1.0, "partial"), ("0.30", True, 0.3, "partial"), ("1.0", True, 1.0, "partial"),
    ("nan", False, None, "invalid"), ("1.1", False, None, "invalid"), ("-0.1", False, None, "invalid"),
    ("maybe", False, None, "invalid"), ("0y", False, None, "invalid"), ("Y", False, None, "invalid"),
    (" y", False, None, "invalid"), ("n ", False, None, "invalid"), ("1e0", False, None, "invalid"),
    ("0.3d", False, None, "invalid"), (".5", False, None, "invalid"), ("", False, None, "invalid"),
    (None, False, None, "invalid"), ("0.5\n", False, None, "invalid"),
])
def test_labels(spark, label, valid, value, kind):
    assert one(spark, label_valid, label) is valid
    assert one(spark, label_value, label) == value
    assert one(spark, label_kind, label) == kind


def test_choice_labels(spark):
    from adrank.functions.labels import choice_label

    assert [one(spark, choice_label, c) for c in ["no", "yes", "so-so", "0.7"]] == ["n", "y", "0.3", "0.7"]


def test_append_then_compact(spark):
    import tempfile

    from adrank.sources.labels import append_labels, compact_valid

    path = tempfile.mkdtemp(prefix="labels-") + "/log"
    first = spark.createDataFrame([(0, "t", "u1", "y"), (1, "t", "u2", "n")], "line_no long, task string, url string, label string")
    again = spark.createDataFrame([(2, "t", "u1", "0.3")], "line_no long, task string, url string, label string")
    append_labels(first, path, now="2025-01-02 03:04:05")
    append_labels(again, path, now="2025-01-02 03:04:06.5")
    log = spark.read.parquet(path)
    assert sorted(r["timestamp"] for r in log.collect()) == ["2025-01-02 03:04:05", "2025-01-02 03:04:05",
                                                              "2025-01-02 03:04:06.500000"]
    got = {r["url"]: r["label_value"] for r in compact_valid(log).collect()}
    assert got == {"u1": 0.3, "u2": 0.0}


def test_lower_casing_keeps_the_length_and_times_are_utc_in_any_session(spark):
    from adrank.functions.labels import wall_clock_utc
    from adrank.functions.text import normalize_description

    row = spark.createDataFrame([("İX ΑΣ\n", "2025-01-01 12:00:00.5")], "t string, at string").select(
        normalize_description("t").alias("t"), wall_clock_utc("at").cast("double").alias("at")).first()
    assert (row["t"], row["at"]) == ("ix ασ ", 1735732800.5)
