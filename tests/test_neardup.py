"""Near-duplicate join: the chain case, prefix filter against a brute-force join, keep rules."""

from __future__ import annotations

import itertools
import math
import random
import re

from pyspark.sql import functions as F

from adrank.operators import neardup
from adrank.params import DedupParams, english_stop_words

WORDS = ("alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa").split()


def ads_frame(spark, texts):
    rows = [("t", f"u{i}", "f.csv", i, texts[i]) for i in range(len(texts))]
    ads = spark.createDataFrame(rows, "task string, url string, scraped_file string, row_idx long, description string")
    return ads.withColumn("ad", neardup.ad_key("url"))


def weights_of(spark, ads):
    post = neardup.trigram_postings(ads, english_stop_words())
    freq = neardup.gram_frequencies(post, neardup.document_counts(ads))
    return neardup.tfidf_weights(post, freq)


def test_chain_is_not_transitive(spark):
    texts = [" ".join(WORDS[0:10]), " ".join(WORDS[3:13]), " ".join(WORDS[6:16]), "hotel india", "hotel india"]
    ads = ads_frame(spark, texts)
    pairs = neardup.similar_pairs(weights_of(spark, ads))
    got = {(r["url_a"], r["url_b"]): r["sim"] for r in neardup.url_pairs(pairs).collect()}
    assert set(got) == {("u0", "u1"), ("u1", "u2")}
    assert abs(got[("u0", "u1")] - 0.5377) < 1e-4
    last = {r["ad"] for r in neardup.representatives(pairs, ads).collect()}
    first = {r["ad"] for r in neardup.representatives(pairs, ads, first=True).collect()}
    assert last == {"=u1", "=u2", "=u3", "=u4"}  # u3 and u4 have no pairs: under three tokens
    assert first == {"=u0", "=u1", "=u3", "=u4"}


def test_ad_without_link_counts_as_document(spark):
    text = " ".join(WORDS[0:6])
    ads = ads_frame(spark, [text, text, "quebec romeo sierra"]).withColumn("url", F.expr("nullif(url, 'u1')")) \
        .withColumn("ad", neardup.ad_key("url"))
    post = neardup.trigram_postings(ads, english_stop_words())
    freq = {r["gram"]: (r["df"], r["n"]) for r in neardup.gram_frequencies(post, neardup.document_counts(ads)).collect()}
    assert freq["alpha bravo charlie"] == (2, 3) and freq["quebec romeo sierra"] == (1, 3)
    pairs = neardup.similar_pairs(weights_of(spark, ads))
    assert [(r["ad_a"], r["ad_b"]) for r in pairs.collect()] == [("", "=u0")]
    assert neardup.url_pairs(pairs).count() == 0
    lists = {r["ad"]: r["duplicates"] for r in neardup.duplicate_lists(pairs, ads).collect()}
    assert lists == {"": ["u0", None], "=u0": ["u0", None], "=u2": ["u2"]}


def test_prefix_join_equals_brute_force(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(3, 40))) for _ in range(40)]
    texts = []
    for t in base:
        texts.append(t)
        words = t.split()
        for _ in range(rnd.randint(0, 2)):  # near copies with a few words changed
            w = list(words)
            for _ in range(rnd.randint(0, 4)):
                w[rnd.randrange(len(w))] = rnd.choice(vocab)
            texts.append(" ".join(w))
    ads = ads_frame(spark, texts)
    w = weights_of(spark, ads).cache()
    fast = {(r["ad_a"], r["ad_b"]): r["sim"] for r in neardup.similar_pairs(w).collect()}
    vec = {}
    for r in w.collect():
        vec.setdefault(r["ad"], {})[r["gram"]] = r["weight"]
    brute = {}
    for a, b in itertools.combinations(sorted(vec), 2):
        s = sum(x * vec[b].get(g, 0.0) for g, x in vec[a].items())
        if s > 0.5:
            brute[(a, b)] = s
    assert set(fast) == set(brute)
    assert all(math.isclose(fast[k], brute[k], abs_tol=1e-9) for k in fast)
    approx = {(r["ad_a"], r["ad_b"]) for r in neardup.verify_pairs(neardup.minhash_candidates(w), w, 0.5).collect()}
    assert approx <= set(brute)
    assert len(approx) >= 0.9 * len(brute)


def test_a_gram_that_all_ads_share_makes_few_candidates(spark):
    # Made-up ads: 400 different texts with one common sentence at the end, 30 equal ones, and near copies of a few.
    rnd = random.Random(8)
    common = "apply today through our careers page"
    texts = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(30)) + " " + common for _ in range(400)]
    texts += ["equal advert text sold many times over " + common] * 30 + [t.replace(" w", " x", 2) for t in texts[:20]]
    ads = ads_frame(spark, texts)
    params = DedupParams(min_df_cutoff=1000)
    post = neardup.trigram_postings(ads, english_stop_words(), params)
    w = neardup.tfidf_weights(post, neardup.gram_frequencies(post, neardup.document_counts(ads), params)).cache()
    vec = {}
    for r in w.collect():
        vec.setdefault(r["ad"], {})[r["gram"]] = r["weight"]
    brute = {(a, b) for a, b in itertools.combinations(sorted(vec), 2) if sum(x * vec[b].get(g, 0.0) for g, x in vec[a].items()) > 0.5}
    found = [(r["ad_a"], r["ad_b"]) for r in neardup.similar_pairs(w).collect()]
    assert len(found) == len(set(found)) and set(found) == brute and len(brute) >= 435 + 20
    leading = w.join(neardup.twins(w).where("ad = leader").select("task", "ad"), ["task", "ad"], "left_semi")
    candidates = neardup.candidate_pairs(leading, 0.5, 1e-9)
    assert candidates.count() < 100  # all pairs of ads with the common sentence: about 88,000
    assert candidates.exceptAll(neardup.candidate_pairs(leading, 0.5, 1e-9, block=50)).count() == 0


def test_grams_are_counted_where_the_ads_lie(spark, capsys):
    ads = ads_frame(spark, ["alpha bravo charlie alpha bravo charlie", "alpha", ""])
    post = neardup.trigram_postings(ads, english_stop_words())
    assert {(r["ad"], r["gram"]): r["tf"] for r in post.collect()} == {
        ("=u0", "alpha bravo charlie"): 2, ("=u0", "bravo charlie alpha"): 1, ("=u0", "charlie alpha bravo"): 1}
    post.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_only_vectors_of_candidates_are_compared(spark, capsys):
    weights = weights_of(spark, ads_frame(spark, [" ".join(WORDS[0:8]), " ".join(WORDS[0:8]), " ".join(WORDS[8:16])]))
    cand = spark.createDataFrame([("t", "=u0", "=u1"), ("t", "=u0", "=u2")], "task string, ad_a string, ad_b string")
    found = neardup.verify_pairs(cand, weights, 0.5)
    assert [(r["ad_a"], r["ad_b"], round(r["sim"], 9)) for r in found.collect()] == [("=u0", "=u1", 1.0)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_minhash_joins_keys_alone(spark, capsys):
    texts = [" ".join(WORDS[i:i + 8]) for i in (0, 0, 1, 8)]
    cand = neardup.minhash_candidates(weights_of(spark, ads_frame(spark, texts)))
    assert {(r["ad_a"], r["ad_b"]) for r in cand.collect()} == {("=u0", "=u1"), ("=u0", "=u2"), ("=u1", "=u2")}
    cand.explain()
    assert "datasetA" not in capsys.readouterr().out


def test_shared_weights_equal_those_of_all_grams(spark):
    # Made-up ads: overlapping texts, equal ones, one without grams and one whose grams no other ad has.
    texts = [" ".join(WORDS[0:10]), " ".join(WORDS[3:13]), " ".join(WORDS[3:13]), " ".join(WORDS[0:4] * 3), "alpha", "", "xray yankee zulu quebec"]
    ads = ads_frame(spark, texts).repartition(3).localCheckpoint()
    numbers = neardup.numbered(ads)
    shared = neardup.shared_weights(numbers, english_stop_words()).cache()
    got = sorted((r["ad"], r["df"], round(r["weight"], 9), round(r["suffix"], 9)) for r in neardup.with_keys(shared, numbers, ["ad"]).collect())
    want = weights_of(spark, ads).where("df > 1").collect()
    assert got == sorted((r["ad"], r["df"], round(r["weight"], 9), round(r["suffix"], 9)) for r in want) and len(got) > 20
    assert {r["leader"] for r in neardup.with_keys(neardup.twins(shared), numbers, ["ad", "leader"]).where("ad in ('=u1', '=u2')").collect()} in ({"=u1"}, {"=u2"})
    pairs = neardup.with_keys(neardup.similar_pairs(shared), numbers, ["ad_a", "ad_b"]).collect()
    assert {frozenset((r["ad_a"], r["ad_b"])) for r in pairs} == {
        frozenset((r["ad_a"], r["ad_b"])) for r in neardup.similar_pairs(weights_of(spark, ads)).collect()}


def test_parts_of_the_search_grow_in_number_with_the_ads(spark, capsys, monkeypatch):
    monkeypatch.setattr(neardup, "ADS_OF_A_PART", 2)
    ads = ads_frame(spark, [" ".join(WORDS[i % 9:i % 9 + 8]) for i in range(60)]).localCheckpoint()
    shared = neardup.shared_weights(neardup.numbered(ads), english_stop_words())
    assert shared.count() > 60
    shared.explain()
    plan = capsys.readouterr().out
    assert all(re.search(rf"hashpartitioning\({key}#\d+L?, 30\)", plan) for key in ("gram", "ad"))
