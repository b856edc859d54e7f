"""Near-duplicate ads: TF-IDF word trigrams and an exact cosine self-join.

Documents are the url-unique ads of a task, named by a key that ads without a link have too. Each is reduced to a unit vector of trigram
weights; two ads are neighbours when the dot product of their vectors exceeds a threshold.
The pair search never builds an n x n matrix and never joins whole posting lists:

* Prefix filtering (Bayardo, Ma, Srikant, WWW 2007). Grams are ordered globally by
  (document frequency, gram). For a unit vector, the prefix of a document is the set of its
  grams whose suffix norm (the gram and everything after it) still exceeds the threshold.
  Two documents whose first shared gram lies outside either prefix have a dot product of at
  most that suffix norm, so every qualifying pair shares a prefix gram of both documents.
  Candidates are found by joining prefix postings only; rare grams come first, so prefix
  posting lists are short.
* A shared gram makes a candidate only if the product of both ads' suffix norms there exceeds the
  threshold. At the first gram that two ads share, this product is an upper bound of their
  similarity, so no pair is lost, and the many ads that share a frequent gram alone are not paired.
* A gram that many ads have is joined in blocks of its ads, pair of blocks by pair of blocks, so
  that no task gets all of them.
* Ads with equal vectors take part once, through the first of them by key.
* The search reads vectors of numbers (``shared_weights``): ads are numbered, grams go by a 64-bit hash, and grams
  of one ad alone only count in its norm, as they link nothing.
* Verification joins each distinct candidate pair to the full vectors of both documents on
  (document, gram) and sums the products: exact similarities, no approximation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.text import tokens, with_ngrams
from adrank.params import DedupParams
from adrank.session import reliable_checkpoint

DOC = ["task", "ad"]


def ad_key(url: str) -> Column:
    """Key of an ad within its task, never null: an ad without a link gets the key no link can have."""
    return F.coalesce(F.concat(F.lit("="), F.col(url)), F.lit(""))


def key_url(key: str) -> Column:
    """The url behind an ``ad_key``; null for an ad without a link."""
    return F.when(F.col(key) != "", F.expr(f"substring({key}, 2)"))


def url_pairs(pairs: DataFrame) -> DataFrame:
    """(task, url_a, url_b, ...): the pairs whose ads both have a link, named by url."""
    return pairs.where("ad_a != '' and ad_b != ''").withColumns(
        {"ad_a": key_url("ad_a"), "ad_b": key_url("ad_b")}).withColumnsRenamed({"ad_a": "url_a", "ad_b": "url_b"})


def trigram_postings(ads: DataFrame, stop_words, params: DedupParams = DedupParams()) -> DataFrame:
    """(task, ad, gram, tf): term counts of each ad's word n-grams; ``ads`` has one row for each ad.

    Tokens are lower-cased runs of two or more word characters; stop words are removed with
    Spark ML's ``StopWordsRemover`` (a hash-set lookup) before the n-grams are formed.
    """
    from pyspark.ml.feature import StopWordsRemover

    raw = ads.select(*DOC, tokens("description", ()).alias("_raw"))
    toks = StopWordsRemover(inputCol="_raw", outputCol="_tok", stopWords=list(stop_words), caseSensitive=True).transform(raw)
    grams = with_ngrams(toks, "_tok", "_grams", params.ngram).select(*DOC, F.array_sort("_grams").alias("_grams"))
    # Equal grams of an ad lie side by side; where a run begins and the next one does gives its length, without a shuffle.
    places = F.transform("_grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    runs = grams.select(*DOC, F.size("_grams").alias("_n"), F.filter(
        places, lambda p: (p["at"] == 0) | (p["gram"] != F.get("_grams", p["at"] - 1))).alias("_runs"))
    counts = F.transform("_runs", lambda r, i: F.struct(
        r["gram"].alias("gram"), (F.coalesce(F.get("_runs", i + 1)["at"], F.col("_n")) - r["at"]).alias("tf")))
    return runs.select(*DOC, F.explode(counts).alias("_c")).select(*DOC, "_c.gram", "_c.tf")


def document_counts(ads: DataFrame) -> DataFrame:
    """(task, n): number of documents (url-unique ads) per task."""
    return ads.groupBy("task").agg(F.count(F.lit(1)).alias("n"))


def gram_frequencies(postings: DataFrame, counts: DataFrame, params: DedupParams = DedupParams()) -> DataFrame:
    """(task, gram, df, n, cutoff, kept): document frequency and the max-df cut-off."""
    df = postings.groupBy("task", "gram").agg(F.count(F.lit(1)).alias("df"))
    cutoff = F.greatest(F.lit(params.min_df_cutoff).cast("bigint"), F.floor(F.col("n") * params.max_df_share).cast("bigint"))
    return df.join(counts, "task").select(
        "task", "gram", "df", "n", cutoff.alias("cutoff"), (F.col("df") <= cutoff).alias("kept")
    )


def tfidf_weights(postings: DataFrame, freqs: DataFrame) -> DataFrame:
    """(task, ad, gram, tf, df, weight, suffix, vector): smooth-idf TF-IDF, L2-normalised per ad over kept grams.

    ``suffix`` is the norm of the gram's weight and all later ones in the ad's (df, gram) order; ``vector``
    names the ad's counts of grams: ads have the same if and only if they have equal vectors. All come from
    windows over one ad's grams (one shuffle by ad; an ad's gram list is bounded by its text).
    """
    kept = freqs.where("kept").select("task", "gram", "df", "n")
    raw = postings.join(kept, ["task", "gram"]).withColumn(
        "_raw", F.col("tf") * (F.log((F.col("n") + 1.0) / (F.col("df") + 1.0)) + 1.0)
    )
    doc = Window.partitionBy(*DOC)
    suffix = doc.orderBy(F.col("df").desc(), F.col("gram").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sq = F.col("_raw") * F.col("_raw")
    out = raw.withColumn("_norm2", F.sum(sq).over(doc)).withColumn("_suffix2", F.sum(sq).over(suffix))
    # 128 bits that don't depend on the order of the grams.
    halves = [F.bit_xor(F.xxhash64(F.lit(i), "gram", "tf")).over(doc) for i in (1, 2)]
    return out.select(
        *DOC, "gram", "tf", "df",
        (F.col("_raw") / F.sqrt("_norm2")).alias("weight"),
        F.sqrt(F.col("_suffix2") / F.col("_norm2")).alias("suffix"),
        F.struct(*[h.alias(f"h{i}") for i, h in enumerate(halves)]).alias("vector"),
    )


def numbered(ads: DataFrame) -> DataFrame:
    """(no, task, ad, description): a number for each ad. ``ads`` must be stored, so that it gets the same one each time."""
    return ads.select(F.monotonically_increasing_id().alias("no"), *DOC, "description")


ADS_OF_A_PART = 5_000  # what a task sorts at once: the grams of about as many ads


def hashed_postings(ads: DataFrame, stop_words, params: DedupParams = DedupParams()) -> DataFrame:
    """(task, ad, all, gram, tf) of numbered ads: tasks and their grams by 64-bit hash, and each ad's sum of squared counts.

    A gram's hash follows from those of its words and its task, so that grams of different tasks differ.
    """
    words = F.transform(tokens("description", stop_words), lambda w: F.xxhash64(w))
    hashed = ads.select(F.xxhash64("task").alias("task"), F.col("no").alias("ad"), words.alias("words"))
    n = params.ngram

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            word = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            tasks, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in DOC)
            places = max(0, len(word) - n + 1)
            whole = row[:places] == row[n - 1:]  # the last word of the gram is of the same ad
            gram = tasks.view(np.uint64)[row[:places]]
            for i in range(n):
                gram = gram * np.uint64(0x9E3779B97F4A7C15) + word[i:places + i]
            row, gram = row[:places][whole], gram[whole].view(np.int64)
            order = np.lexsort((gram, row))
            row, gram = row[order], gram[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | np.append(True, gram[1:] != gram[:-1])[:len(row)])
            tf, row = np.diff(np.append(first, len(row))), row[first]
            squares = np.bincount(row, tf * tf, len(lists)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (tasks[row], numbers[row], squares[row], gram[first], tf)],
                                             ["task", "ad", "all", "gram", "tf"])

    return hashed.mapInArrow(count, "task bigint, ad bigint, all bigint, gram bigint, tf bigint")


def shared_weights(ads: DataFrame, stop_words, params: DedupParams = DedupParams()) -> DataFrame:
    """(task, ad, gram, df, weight, suffix, vector) as in ``tfidf_weights``, of grams that several ads of a task have.

    ``ads`` is numbered. Tasks and grams are named by 64-bit hashes and ads by their numbers. A gram of one ad has
    the same weight for each count, so what such grams add to the norm follows from the ad's sum of squared counts.
    The rows are sorted by one number each time, and in more parts the more ads there are, so that a part fits in memory.
    """
    parts = max(int(ads.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ads.count() // ADS_OF_A_PART))
    postings = hashed_postings(ads, stop_words, params).repartition(parts, "gram")
    shared = postings.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("df > 1").repartition(parts, "ad")
    counts = document_counts(ads.select(F.xxhash64("task").alias("task")))
    cutoff = F.greatest(F.lit(params.min_df_cutoff).cast("bigint"), F.floor(F.col("n") * params.max_df_share).cast("bigint"))
    raw = F.col("tf") * (F.log((F.col("n") + 1.0) / (F.col("df") + 1.0)) + 1.0)
    raw = shared.join(F.broadcast(counts), "task").withColumn("_kept", F.col("df") <= cutoff) \
        .withColumn("_single", F.when(cutoff >= 1, F.log((F.col("n") + 1.0) / 2.0) + 1.0).otherwise(0.0)) \
        .withColumn("_raw", F.when(F.col("_kept"), raw).otherwise(0.0))
    doc = Window.partitionBy("ad")
    suffix = doc.orderBy(F.col("df").desc(), F.col("gram").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sq = F.col("_raw") * F.col("_raw")
    rest = F.col("all") - F.sum(F.col("tf") * F.col("tf")).over(doc)  # squared counts of grams that no other ad has
    out = raw.withColumn("_rest", F.when(F.col("_single") > 0, rest).otherwise(0)).withColumn("_suffix2", F.sum(sq).over(suffix)) \
        .withColumn("_norm2", F.sum(sq).over(doc) + F.col("_rest") * F.col("_single") * F.col("_single"))
    halves = [F.bit_xor(F.when(F.col("_kept"), F.xxhash64(F.lit(i), "gram", "tf")).otherwise(0)).over(doc) for i in (1, 2)]
    alone = F.when(F.col("_rest") > 0, F.col("ad")).otherwise(-1)  # with a gram of its own, an ad equals no other
    return out.withColumn("vector", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(halves)], alone.alias("alone"))).where("_kept").select(
        *DOC, "gram", "df", (F.col("_raw") / F.sqrt("_norm2")).alias("weight"), F.sqrt(F.col("_suffix2") / F.col("_norm2")).alias("suffix"), "vector")


def with_keys(found: DataFrame, ads: DataFrame, columns: list[str]) -> DataFrame:
    """``found`` with tasks and ad keys in place of task hashes and, in ``columns``, the numbers of ``ads``."""
    found = found.drop("task")
    for i, c in enumerate(columns):
        keys = ads.select(F.col("no").alias(c), F.col("ad").alias("_key"), *["task"][i:])
        found = found.join(keys, c).drop(c).withColumnRenamed("_key", c)
    return found


BLOCK_ADS = 1000  # ads of one gram that are paired in one go


def twins(weights: DataFrame) -> DataFrame:
    """(task, ad, leader): of ads with equal vectors, the first by key leads; ads without kept grams are missing."""
    ads = weights.select(*DOC, "vector").distinct()
    first = ads.groupBy("task", "vector").agg(F.min("ad").alias("leader"))
    return ads.join(first, ["task", "vector"]).select(*DOC, "leader")


def candidate_pairs(weights: DataFrame, threshold: float, margin: float, block: int = BLOCK_ADS) -> DataFrame:
    """(task, ad_a, ad_b) with ad_a < ad_b whose similarity may exceed the threshold by their norms from a shared gram on."""
    blocks = F.ceil(F.col("df") / block).cast("int")
    rows = weights.where(F.col("suffix") > threshold - margin) \
        .select("task", "gram", "ad", "suffix", F.pmod(F.xxhash64("ad"), blocks).cast("int").alias("_own"),
                F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")) \
        .withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}).drop("_other")
    key = ["task", "gram", "_low", "_high"]
    a, b = (rows.select(*key, *[F.col(c).alias(f"{c}_{side}") for c in ("ad", "suffix", "_own")]) for side in "ab")
    once = (F.col("_own_a") != F.col("_own_b")) | (F.col("_low") == F.col("_high"))
    bound = F.col("suffix_a") * F.col("suffix_b") > threshold - margin
    return a.join(b, key).where((F.col("ad_a") < F.col("ad_b")) & once & bound).select("task", "ad_a", "ad_b").distinct()


def verify_pairs(cand: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """Exact cosine of candidate pairs (task, ad_a, ad_b): join both vectors on (ad, gram), sum products.

    Only the vectors of ads in a candidate pair are joined, so the candidates are stored first.
    """
    cand = reliable_checkpoint(cand)
    named = cand.select("task", F.explode(F.array("ad_a", "ad_b")).alias("ad")).distinct()
    weights = weights.join(named, DOC, "left_semi")
    va = weights.select("task", F.col("ad").alias("ad_a"), "gram", F.col("weight").alias("wa"))
    vb = weights.select("task", F.col("ad").alias("ad_b"), "gram", F.col("weight").alias("wb"))
    dots = (
        cand.join(va, ["task", "ad_a"])
        .join(vb, ["task", "ad_b", "gram"])
        .groupBy("task", "ad_a", "ad_b")
        .agg(F.sum(F.col("wa") * F.col("wb")).alias("sim"))
    )
    return dots.where(F.col("sim") > threshold).select("task", "ad_a", "ad_b", "sim")


def leading(weights: DataFrame, groups: DataFrame) -> DataFrame:
    """The vectors of the leaders of ``groups`` (see ``twins``)."""
    return weights.join(groups.where("ad = leader").select(*DOC), DOC, "left_semi")


def leader_pairs(weights: DataFrame, groups: DataFrame, threshold: float = 0.5, margin: float = 1e-9) -> DataFrame:
    """(task, ad_a, ad_b, sim): pairs above the threshold among the leaders of ``groups``."""
    vectors = leading(weights, groups)
    return verify_pairs(candidate_pairs(vectors, threshold, margin), vectors, threshold)


def pairs_of_all(leaders: DataFrame, groups: DataFrame, band_end: float | None = None) -> DataFrame:
    """The pairs that ``leaders`` stand for, and those of ads with equal vectors (similarity 1)."""
    a, b = (groups.select("task", F.col("leader").alias(f"_{s}"), F.col("ad").alias(f"_ad_{s}")) for s in "ab")
    named = leaders.withColumnsRenamed({"ad_a": "_a", "ad_b": "_b"}).join(a, ["task", "_a"]).join(b, ["task", "_b"])
    out = named.select("task", F.least("_ad_a", "_ad_b").alias("ad_a"), F.greatest("_ad_a", "_ad_b").alias("ad_b"), "sim")
    if band_end is not None and band_end <= 1:
        return out.where(F.col("sim") < band_end)
    same = a.join(b.withColumnRenamed("_b", "_a"), ["task", "_a"]).where("_ad_a < _ad_b")
    return out.unionByName(same.select("task", F.col("_ad_a").alias("ad_a"), F.col("_ad_b").alias("ad_b"), F.lit(1.0).alias("sim")))


def similar_pairs(weights: DataFrame, threshold: float = 0.5, margin: float = 1e-9, band: float | None = None) -> DataFrame:
    """(task, ad_a, ad_b, sim): every pair of ads of one task with cosine > threshold.

    With ``band``, only pairs with threshold < sim < threshold + band.
    """
    groups = twins(weights)
    return pairs_of_all(leader_pairs(weights, groups, threshold, margin), groups, None if band is None else threshold + band)


def minhash_candidates(weights: DataFrame, tables: int = 30, seed: int = 17, features: int = 1 << 22) -> DataFrame:
    """Approximate candidates: ads of one task sharing a MinHash value of their kept-gram sets.

    MLlib ``MinHashLSH`` over hashed binary gram sets; a pair with Jaccard similarity J is a
    candidate with probability 1 - (1 - J)^tables. Deterministic for a given ``seed``.
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH
    from pyspark.ml.functions import vector_to_array

    sets = weights.groupBy(*DOC).agg(F.collect_list("gram").alias("_grams"))
    vecs = HashingTF(inputCol="_grams", outputCol="_set", numFeatures=features, binary=True).transform(sets)
    model = MinHashLSH(inputCol="_set", outputCol="_hashes", numHashTables=tables, seed=seed).fit(vecs)
    # Only keys and hash values are joined, inside each task; MLlib's own join copies both vectors for every table.
    hashed = model.transform(vecs).select(*DOC, F.posexplode("_hashes").alias("_table", "_value"))
    hashed = hashed.select(*DOC, "_table", F.get(vector_to_array("_value"), F.lit(0)).alias("_hash"))
    a, b = (hashed.withColumnRenamed("ad", f"ad_{side}") for side in "ab")
    return a.join(b, ["task", "_table", "_hash"]).where("ad_a < ad_b").select("task", "ad_a", "ad_b").distinct()


def closed_edges(pairs: DataFrame, ads: DataFrame) -> DataFrame:
    """(task, src, dst, sim): both directions of every pair plus an edge from every ad to itself."""
    both = pairs.select("task", F.col("ad_a").alias("src"), F.col("ad_b").alias("dst"), "sim").unionByName(
        pairs.select("task", F.col("ad_b").alias("src"), F.col("ad_a").alias("dst"), "sim")
    )
    return both.unionByName(ads.select("task", F.col("ad").alias("src"), F.col("ad").alias("dst"), F.lit(1.0).alias("sim")))


def representatives(pairs: DataFrame, ads: DataFrame, first: bool = False) -> DataFrame:
    """(task, ad) of kept ads: for every ad, the last (``first``: first) ad in file order of its
    closed neighbourhood is kept. Not transitive: on a chain a~b~c, keep-last keeps b and c.
    """
    order = ads.select("task", F.col("ad").alias("dst"), F.struct("scraped_file", "row_idx").alias("_ord"))
    edges = closed_edges(pairs, ads).join(order, ["task", "dst"])
    pick = F.min_by("dst", "_ord") if first else F.max_by("dst", "_ord")
    return edges.groupBy("task", "src").agg(pick.alias("ad")).select("task", "ad").distinct()


def duplicate_lists(pairs: DataFrame, ads: DataFrame) -> DataFrame:
    """(task, ad, duplicates): the urls of the ad and its direct neighbours, in file order.

    Only for output: the pipeline itself works on the edge table, never on these arrays.
    """
    order = ads.select("task", F.col("ad").alias("dst"), "url", "scraped_file", "row_idx")
    edges = closed_edges(pairs, ads).join(order, ["task", "dst"])
    lists = edges.groupBy("task", "src").agg(
        F.array_sort(F.collect_list(F.struct("scraped_file", "row_idx", "url"))).alias("_l")
    )
    return lists.select("task", F.col("src").alias("ad"), F.transform("_l", lambda s: s["url"]).alias("duplicates"))
