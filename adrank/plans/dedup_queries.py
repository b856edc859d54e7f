"""Near-duplicate queries: trigram statistics, exact pairs, kept ads, components, recent ads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.text import salary_high, salary_low
from adrank.operators import neardup
from adrank.operators.graph import components
from adrank.params import ENGLISH_STOP_WORDS
from adrank.plans.context import AdData
from adrank.plans.label_queries import LABEL_LOG_COMPACT_SQL
from adrank.plans.reference_sql import with_lines
from adrank.plans.snapshot_queries import SALARY_PARSE_SQL
from adrank.session import fresh_path


def trigram_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and word trigram: document frequency over the task ads and the max-df cut-off."""
    return AdData(spark, tables_dir).gram_frequencies.select("task", "gram", "df", "n", "cutoff", "kept")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task ad and kept trigram: term count and L2-normalised TF-IDF weight."""
    return AdData(spark, tables_dir).weights.select("task", neardup.key_url("ad").alias("url"), "gram", "tf", "weight")


def near_dup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of different ads of a task with TF-IDF trigram cosine above 0.5, exactly."""
    return AdData(spark, tables_dir).pairs


def near_dup_pairs_approx(spark: SparkSession, tables_dir: str, tables: int = 30, seed: int = 17) -> DataFrame:
    """Near-duplicate pairs from MinHash candidates, each verified by its exact similarity.

    Faster on very large tasks than the exact prefix-filtered join; may miss a small share
    of pairs (candidates are found with probability 1 - (1 - Jaccard)^tables).
    """
    data = AdData(spark, tables_dir)
    vectors = neardup.leading(data.weights, data.twins)
    found = neardup.verify_pairs(neardup.minhash_candidates(vectors, tables, seed), vectors, data.params.dedup.threshold)
    return neardup.url_pairs(neardup.pairs_of_all(found, data.twins))


def company_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and advertiser: url-unique ads, their share of the task, and near-duplicate pairs
    inside the advertiser's own ads, to spot agencies that flood a search with boilerplate."""
    data = AdData(spark, tables_dir)
    ads = data.task_ads.select("task", "url", "company")
    per = ads.groupBy("task", "company").agg(F.count(F.lit(1)).alias("ads"))
    total = ads.groupBy("task").agg(F.count(F.lit(1)).alias("_n"))
    a = ads.select("task", F.col("url").alias("url_a"), F.col("company").alias("_ca"))
    b = ads.select("task", F.col("url").alias("url_b"), F.col("company").alias("_cb"))
    inside = data.pairs.join(a, ["task", "url_a"]).join(b, ["task", "url_b"]) \
        .where(F.col("_ca").eqNullSafe(F.col("_cb"))) \
        .groupBy("task", F.col("_ca").alias("company")).agg(F.count(F.lit(1)).alias("dup_pairs"))
    return (
        per.join(total, "task")
        .join(inside.withColumnsRenamed({"task": "_t", "company": "_c"}),
              (F.col("task") == F.col("_t")) & F.col("company").eqNullSafe(F.col("_c")), "left")
        .select("task", "company", "ads", (F.col("ads") / F.col("_n")).alias("share"),
                F.coalesce("dup_pairs", F.lit(0)).cast("bigint").alias("dup_pairs"))
    )


def ad_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per task ad: its duplicate list (itself and direct neighbours, file order) and kept flag.

    Writes the duplicate edge table (task, src, dst, sim), the per-ad result and the kept ads as
    new tables under ``out_dir`` (default: a new folder under the shared checkpoint folder) and
    returns the per-ad result read back.
    """
    data = AdData(spark, tables_dir)
    out_dir = out_dir or fresh_path(spark, "ad-dedup")
    pairs, ads = data.ad_pairs, data.task_ads
    a, b = neardup.key_url("ad_a"), neardup.key_url("ad_b")
    edges = pairs.select("task", F.explode(F.array(F.struct(a.alias("src"), b.alias("dst")),
                                                   F.struct(b.alias("src"), a.alias("dst")))).alias("_e"), "sim")
    edges.select("task", "_e.src", "_e.dst", "sim").write.parquet(f"{out_dir}/duplicate_edges")
    kept = neardup.representatives(pairs, ads).withColumn("kept", F.lit(True))
    ads.select("task", "ad", "url", "scraped_file", "row_idx") \
        .join(neardup.duplicate_lists(pairs, ads), ["task", "ad"]) \
        .join(kept, ["task", "ad"], "left") \
        .select("task", "url", "scraped_file", "row_idx", "duplicates", F.coalesce("kept", F.lit(False)).alias("kept")) \
        .write.parquet(f"{out_dir}/ads")
    out = spark.read.parquet(f"{out_dir}/ads")
    out.where("kept").drop("kept").write.parquet(f"{out_dir}/kept_ads")
    return out


def near_dup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads kept when each closed neighbourhood keeps its first ad in file order."""
    data = AdData(spark, tables_dir)
    reps = neardup.representatives(data.ad_pairs, data.task_ads, first=True)
    return data.task_ads.join(reps, ["task", "ad"], "left_semi").select("task", "url", "scraped_file", "row_idx")


def similarity_band(spark: SparkSession, tables_dir: str, thr: float = 0.5, band: float = 0.1) -> DataFrame:
    """Pairs with thr < sim < thr + band, with both descriptions, to judge the threshold."""
    data = AdData(spark, tables_dir)
    pairs = neardup.url_pairs(data.pairs_above(thr, band))
    texts = data.task_ads.select("task", "url", "description")
    return (
        pairs.join(texts.select("task", F.col("url").alias("url_a"), F.col("description").alias("description_a")), ["task", "url_a"])
        .join(texts.select("task", F.col("url").alias("url_b"), F.col("description").alias("description_b")), ["task", "url_b"])
        .select("task", "url_a", "url_b", "sim", "description_a", "description_b")
    )


def recent_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept ads whose kept line lies in the task's newest relevant snapshot."""
    return AdData(spark, tables_dir).recent.select("task", "url", "scraped_file", "row_idx", "title")


def recent_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent ads not labelled directly nor through a direct near-duplicate neighbour."""
    return AdData(spark, tables_dir).recent_unlabeled.select("task", "url", "scraped_file", "row_idx", "title")


def recent_with_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest relevant snapshot as read, each line with its near-duplicates from the history."""
    data = AdData(spark, tables_dir)
    newest = data.latest.select("task", "scraped_file")
    lines = data.lines.join(newest, ["task", "scraped_file"], "left_semi")
    lists = neardup.duplicate_lists(data.ad_pairs, data.task_ads).select("task", neardup.key_url("ad").alias("url"), "duplicates")
    others = F.filter("duplicates", lambda d: ~d.eqNullSafe(F.col("url")))
    return lines.join(lists, ["task", "url"], "left").select(
        "task", "scraped_file", "row_idx", "url", F.when(F.size(others) > 0, others).alias("duplicates"))


def near_dup_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of ads linked by near-duplicate pairs, by label spreading."""
    data = AdData(spark, tables_dir)
    edges = data.pairs.select("task", F.col("url_a").alias("a"), F.col("url_b").alias("b"))
    comp = components(edges, ["task"])
    sizes = comp.groupBy("task", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, ["task", "component"]).select("task", F.col("node").alias("url"), "component", "size")


def closest_labeled_duplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each recent ad, its most similar neighbour with a valid label, that label and the similarity."""
    data = AdData(spark, tables_dir)
    p = data.pairs
    both = p.select("task", F.col("url_a").alias("url"), F.col("url_b").alias("dup_url"), "sim").unionByName(
        p.select("task", F.col("url_b").alias("url"), F.col("url_a").alias("dup_url"), "sim"))
    lab = data.labels_compact.select("task", F.col("url").alias("dup_url"), F.col("label_value").alias("dup_label_value"))
    cand = both.join(data.recent.select("task", "url"), ["task", "url"], "left_semi").join(lab, ["task", "dup_url"])
    # Highest similarity first, then the smallest url.
    pick = cand.groupBy("task", "url").agg(
        F.min_by(F.struct("dup_url", "sim", "dup_label_value"), F.struct((-F.col("sim")).alias("s"), F.col("dup_url"))).alias("_b")
    )
    return pick.select("task", "url", "_b.dup_url", "_b.sim", "_b.dup_label_value")


def repost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each recent ad with a link, how long the job has really been on the market.

    Looks at every relevant line of the ad and its direct near-duplicates: first sighting, days
    from it to the task's newest snapshot, files, urls, advertisers and the known salary range.
    """
    data = AdData(spark, tables_dir)
    recent = data.recent.where(F.col("url").isNotNull()).select("task", F.col("ad").alias("src"))
    copies = data.closed_edges.where("dst != ''").join(recent, ["task", "src"], "left_semi").select(
        "task", neardup.key_url("src").alias("url"), neardup.key_url("dst").alias("copy"))
    # One row per url and file first, so that a copy's lines are not repeated for each recent ad.
    per_file = data.relevant_lines.groupBy("task", F.col("url").alias("copy"), "scraped_file").agg(
        F.min("crawl_date").alias("day"), F.collect_set("company").alias("companies"),
        F.min(F.nullif(salary_low("salary"), F.lit(0.0))).alias("low"),
        F.max(F.nullif(salary_high("salary"), F.lit(0.0))).alias("high"))
    seen = copies.join(per_file, ["task", "copy"]).groupBy("task", "url").agg(
        F.min("day").alias("first_seen"), F.count_distinct("scraped_file").alias("snapshots"),
        F.count_distinct("copy").alias("urls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("companies")))).alias("companies"),
        F.min("low").alias("salary_low"), F.max("high").alias("salary_high"))
    return seen.join(data.latest.select("task", "crawl_date"), "task").select(
        "task", "url", "first_seen", F.date_diff("crawl_date", "first_seen").alias("days_listed"), "snapshots", "urls",
        "companies", "salary_low", "salary_high")


def dedup_threshold_sweep(spark: SparkSession, tables_dir: str,
                          percents: tuple[int, ...] = (30, 40, 50, 60, 70, 80, 90)) -> DataFrame:
    """Per task and similarity threshold: linked pairs, ads kept, and how far the labels of linked ads differ.

    Pairs are searched once at the lowest threshold; each then counts for every threshold below it.
    """
    data = AdData(spark, tables_dir)
    pairs = data.stored(data.pairs_above(min(percents) / 100))
    every = F.array(*[F.lit(p) for p in sorted(percents)])
    below = F.filter(every, lambda p: F.col("sim") > p / 100)

    labels = data.labels_compact.select("task", neardup.ad_key("url").alias("ad"), F.col("label_value").alias("y"))
    linked = (
        pairs.join(labels.withColumnsRenamed({"ad": "ad_a", "y": "y_a"}), ["task", "ad_a"], "left")
        .join(labels.withColumnsRenamed({"ad": "ad_b", "y": "y_b"}), ["task", "ad_b"], "left")
        .select("task", F.explode(below).alias("threshold_pct"), F.abs(F.col("y_a") - F.col("y_b")).alias("gap"))
        .groupBy("task", "threshold_pct")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count("gap").alias("labeled_pairs"), F.avg("gap").alias("label_gap"))
    )
    order = data.task_ads.select("task", F.col("ad").alias("dst"), F.struct("scraped_file", "row_idx").alias("_ord"))
    kept = (
        neardup.closed_edges(pairs, data.task_ads).join(order, ["task", "dst"])
        .select("task", "src", "dst", "_ord", F.explode(below).alias("threshold_pct"))
        .groupBy("task", "threshold_pct", "src").agg(F.max_by("dst", "_ord").alias("ad"))
        .groupBy("task", "threshold_pct").agg(F.count_distinct("ad").alias("kept"))
    )
    return kept.join(linked, ["task", "threshold_pct"], "left").select(
        "task", "threshold_pct", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "kept",
        F.coalesce("labeled_pairs", F.lit(0)).cast("bigint").alias("labeled_pairs"), "label_gap")


def dedup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, ads surviving each stage: relevant lines, described, url-unique, deduped, recent, unlabelled."""
    data = AdData(spark, tables_dir)

    def count(df: DataFrame, name: str, where=None) -> DataFrame:
        if where is not None:
            df = df.where(where)
        return df.groupBy("task").agg(F.count(F.lit(1)).alias(name))

    rel = data.relevant_lines
    out = count(rel, "lines")
    for df, name, cond in [
        (rel, "with_description", F.col("description").isNotNull()),
        (data.task_ads, "url_unique", None),
        (data.kept_ads, "near_deduped", None),
        (data.recent, "recent", None),
        (data.recent_unlabeled, "recent_unlabeled", None),
    ]:
        out = out.join(count(df, name, cond), "task", "left")
    names = ["lines", "with_description", "url_unique", "near_deduped", "recent", "recent_unlabeled"]
    return out.select("task", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# ---- DuckDB reference SQL (tests compare each query with it) ------------------------------
# Brute force: every pair of ads sharing a kept trigram is scored; no prefix filter.

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

NEAR_DUP_CTE = r""",
keyed AS (SELECT *, coalesce('=' || url, '') AS ad FROM task_ads),
docs AS (
  SELECT task, ad, list_filter(regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}'),
                                lambda t: NOT list_contains(""" + _STOP_LIST + r""", t)) AS tok
  FROM keyed
),
grams AS (
  SELECT task, ad, unnest(CASE WHEN len(tok) >= 3 THEN
    list_transform(range(1, len(tok) - 1), lambda i: tok[i] || ' ' || tok[i + 1] || ' ' || tok[i + 2])
    ELSE [] END) AS gram
  FROM docs
),
postings AS (SELECT task, ad, gram, count(*) AS tf FROM grams GROUP BY task, ad, gram),
ndocs AS (SELECT task, count(*) AS n FROM task_ads GROUP BY task),
freq AS (
  SELECT p.task, p.gram, count(*) AS df, any_value(d.n) AS n,
    CAST(greatest(50, floor(0.02 * any_value(d.n))) AS BIGINT) AS cutoff
  FROM postings p JOIN ndocs d ON p.task = d.task GROUP BY p.task, p.gram
),
raw AS (
  SELECT p.task, p.ad, p.gram, p.tf, p.tf * (ln((1.0 + f.n) / (1.0 + f.df)) + 1.0) AS r
  FROM postings p JOIN freq f ON p.task = f.task AND p.gram = f.gram WHERE f.df <= f.cutoff
),
weights AS (
  SELECT task, ad, gram, tf, r / sqrt(sum(r * r) OVER (PARTITION BY task, ad)) AS weight FROM raw
),
ad_pairs AS (
  SELECT a.task, a.ad AS ad_a, b.ad AS ad_b, sum(a.weight * b.weight) AS sim
  FROM weights a JOIN weights b ON a.task = b.task AND a.gram = b.gram AND a.ad < b.ad
  GROUP BY a.task, a.ad, b.ad HAVING sum(a.weight * b.weight) > 0.3
),
pairs AS (
  SELECT task, substr(ad_a, 2) AS url_a, substr(ad_b, 2) AS url_b, sim FROM ad_pairs WHERE ad_a <> '' AND sim > 0.5
),
edges AS (
  SELECT task, ad_a AS src, ad_b AS dst FROM ad_pairs WHERE sim > 0.5
  UNION ALL SELECT task, ad_b, ad_a FROM ad_pairs WHERE sim > 0.5
  UNION ALL SELECT task, ad, ad FROM keyed
),
ordered_edges AS (
  SELECT e.task, e.src, e.dst, a.url, a.scraped_file, a.row_idx
  FROM edges e JOIN keyed a ON e.task = a.task AND e.dst = a.ad
),
reps_last AS (
  SELECT DISTINCT task, dst AS ad FROM (
    SELECT *, row_number() OVER (PARTITION BY task, src ORDER BY scraped_file DESC, row_idx DESC) AS rn
    FROM ordered_edges) WHERE rn = 1
),
reps_first AS (
  SELECT DISTINCT task, dst AS ad FROM (
    SELECT *, row_number() OVER (PARTITION BY task, src ORDER BY scraped_file, row_idx) AS rn
    FROM ordered_edges) WHERE rn = 1
),
kept AS (
  SELECT a.* FROM keyed a WHERE EXISTS (SELECT 1 FROM reps_last r WHERE r.task = a.task AND r.ad = a.ad)
),
recent AS (
  SELECT k.* FROM kept k JOIN latest l ON k.task = l.task AND k.scraped_file = l.scraped_file
),
labelled AS (
  SELECT DISTINCT e.task, e.src AS ad FROM edges e
  JOIN (SELECT DISTINCT task, url FROM ad_labels) l ON e.task = l.task AND e.dst = '=' || l.url
),
recent_unlabeled AS (
  SELECT r.* FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM labelled l WHERE l.task = r.task AND l.ad = r.ad)
)
"""


def with_near_dups(body: str) -> str:
    return with_lines(NEAR_DUP_CTE.lstrip() + "\n" + body)


TRIGRAM_DF_SQL = with_near_dups("SELECT task, gram, df, n, cutoff, df <= cutoff AS kept FROM freq")

TFIDF_WEIGHTS_SQL = with_near_dups("""
SELECT task, CASE WHEN ad <> '' THEN substr(ad, 2) END AS url, gram, CAST(tf AS INTEGER) AS tf, weight FROM weights""")

NEAR_DUP_PAIRS_SQL = with_near_dups("SELECT task, url_a, url_b, sim FROM pairs")

NEAR_DUP_KEEP_FIRST_SQL = with_near_dups("""
SELECT a.task, a.url, a.scraped_file, a.row_idx FROM keyed a
WHERE EXISTS (SELECT 1 FROM reps_first r WHERE r.task = a.task AND r.ad = a.ad)""")

RECENT_ADS_SQL = with_near_dups("SELECT task, url, scraped_file, row_idx, title FROM recent")

RECENT_UNLABELED_SQL = with_near_dups("SELECT task, url, scraped_file, row_idx, title FROM recent_unlabeled")

DEDUP_FUNNEL_SQL = with_near_dups("""
SELECT t.task,
  (SELECT count(*) FROM relevant x WHERE x.task = t.task) AS lines,
  (SELECT count(*) FROM relevant x WHERE x.task = t.task AND x.description IS NOT NULL) AS with_description,
  (SELECT count(*) FROM task_ads x WHERE x.task = t.task) AS url_unique,
  (SELECT count(*) FROM kept x WHERE x.task = t.task) AS near_deduped,
  (SELECT count(*) FROM recent x WHERE x.task = t.task) AS recent,
  (SELECT count(*) FROM recent_unlabeled x WHERE x.task = t.task) AS recent_unlabeled
FROM (SELECT DISTINCT task FROM relevant) t""")

COMPANY_DUPLICATION_SQL = with_near_dups("""
SELECT a.task, a.company, count(*) AS ads, count(*) / any_value(n.n) AS share,
  (SELECT count(*) FROM pairs p
     JOIN task_ads x ON p.task = x.task AND p.url_a = x.url
     JOIN task_ads y ON p.task = y.task AND p.url_b = y.url
   WHERE p.task = a.task AND x.company IS NOT DISTINCT FROM a.company
     AND y.company IS NOT DISTINCT FROM a.company) AS dup_pairs
FROM task_ads a JOIN ndocs n ON a.task = n.task
GROUP BY a.task, a.company""")

AD_DEDUP_SQL = with_near_dups("""
SELECT a.task, a.url, a.scraped_file, a.row_idx,
  (SELECT list(o.url ORDER BY o.scraped_file, o.row_idx) FROM ordered_edges o
   WHERE o.task = a.task AND o.src = a.ad) AS duplicates,
  EXISTS (SELECT 1 FROM reps_last r WHERE r.task = a.task AND r.ad = a.ad) AS kept
FROM keyed a""")

RECENT_WITH_DUPLICATES_SQL = with_near_dups("""
SELECT l.task, l.scraped_file, l.row_idx, l.url,
  (SELECT list(o.url ORDER BY o.scraped_file, o.row_idx) FROM ordered_edges o
   WHERE o.task = l.task AND o.src = '=' || l.url AND o.dst <> o.src) AS duplicates
FROM lines l JOIN latest t ON l.task = t.task AND l.scraped_file = t.scraped_file""")

SIMILARITY_BAND_SQL = with_near_dups("""
SELECT p.task, p.url_a, p.url_b, p.sim, a.description AS description_a, b.description AS description_b
FROM pairs p
JOIN task_ads a ON p.task = a.task AND p.url_a = a.url
JOIN task_ads b ON p.task = b.task AND p.url_b = b.url
WHERE p.sim < 0.6""")


CLOSEST_LABELED_DUPLICATE_SQL = with_near_dups(f"""
SELECT task, url, dup_url, sim, dup_label_value FROM (
  SELECT r.task, r.url, e.dup_url, e.sim, l.label_value AS dup_label_value,
    row_number() OVER (PARTITION BY r.task, r.url ORDER BY e.sim DESC, e.dup_url) AS rn
  FROM recent r
  JOIN (SELECT task, url_a AS url, url_b AS dup_url, sim FROM pairs
        UNION ALL SELECT task, url_b, url_a, sim FROM pairs) e ON r.task = e.task AND r.url = e.url
  JOIN ({LABEL_LOG_COMPACT_SQL}) l ON l.task = e.task AND l.url = e.dup_url)
WHERE rn = 1""")

NEAR_DUP_COMPONENTS_SQL = with_near_dups("""
, und AS (SELECT task, url_a AS a, url_b AS b FROM pairs UNION SELECT task, url_b, url_a FROM pairs),
reach(task, node, other) AS (
  SELECT task, a, b FROM und
  UNION
  SELECT r.task, r.node, u.b FROM reach r JOIN und u ON r.task = u.task AND r.other = u.a
),
comp AS (SELECT task, node, least(node, min(other)) AS component FROM reach GROUP BY task, node)
SELECT task, node AS url, component, count(*) OVER (PARTITION BY task, component) AS size FROM comp
""").replace("WITH lines AS", "WITH RECURSIVE lines AS", 1)
NEAR_DUP_COMPONENTS_SQL = re.sub(r"\)\s*,\s*und AS", "),\nund AS", NEAR_DUP_COMPONENTS_SQL, count=1)

DEDUP_THRESHOLD_SWEEP_SQL = with_near_dups(f"""
, steps AS (SELECT unnest([30, 40, 50, 60, 70, 80, 90]) AS threshold_pct),
all_edges AS (
  SELECT task, ad_a AS src, ad_b AS dst, sim FROM ad_pairs
  UNION ALL SELECT task, ad_b, ad_a, sim FROM ad_pairs
  UNION ALL SELECT task, ad, ad, 1.0 FROM keyed
),
last_ads AS (
  SELECT e.task, threshold_pct, e.src, arg_max(e.dst, a.scraped_file || lpad(a.row_idx::VARCHAR, 20, '0')) AS ad
  FROM all_edges e JOIN keyed a ON e.task = a.task AND e.dst = a.ad JOIN steps ON e.sim > threshold_pct / 100
  GROUP BY ALL
),
log AS ({LABEL_LOG_COMPACT_SQL}),
linked AS (
  SELECT p.task, threshold_pct, count(*) AS pairs, count(abs(x.label_value - y.label_value)) AS labeled_pairs,
    avg(abs(x.label_value - y.label_value)) AS label_gap
  FROM ad_pairs p JOIN steps ON p.sim > threshold_pct / 100
  LEFT JOIN log x ON x.task = p.task AND '=' || x.url = p.ad_a
  LEFT JOIN log y ON y.task = p.task AND '=' || y.url = p.ad_b
  GROUP BY ALL
)
SELECT k.task, k.threshold_pct, coalesce(l.pairs, 0) AS pairs, k.kept, coalesce(l.labeled_pairs, 0) AS labeled_pairs,
  l.label_gap
FROM (SELECT task, threshold_pct, count(DISTINCT ad) AS kept FROM last_ads GROUP BY ALL) k
LEFT JOIN linked l ON k.task = l.task AND k.threshold_pct = l.threshold_pct""")

REPOST_HISTORY_SQL = with_near_dups(f"""
, paid AS (SELECT scraped_file, row_idx, salary_low, salary_high FROM ({SALARY_PARSE_SQL})),
seen AS (
  SELECT r.task, r.url, l.crawl_date, l.scraped_file, l.company, o.url AS copy,
    nullif(p.salary_low, 0) AS low, nullif(p.salary_high, 0) AS high
  FROM recent r
  JOIN ordered_edges o ON o.task = r.task AND o.src = r.ad
  JOIN relevant l ON l.task = o.task AND l.url = o.url
  LEFT JOIN paid p ON p.scraped_file = l.scraped_file AND p.row_idx = l.row_idx
  WHERE r.url IS NOT NULL
)
SELECT s.task, s.url, min(crawl_date) AS first_seen,
  (SELECT max(x.crawl_date) FROM relevant x WHERE x.task = s.task) - min(crawl_date) AS days_listed,
  count(DISTINCT scraped_file) AS snapshots, count(DISTINCT copy) AS urls,
  coalesce(list_sort(list(DISTINCT company) FILTER (company IS NOT NULL)), []) AS companies,
  min(low) AS salary_low, max(high) AS salary_high
FROM seen s GROUP BY s.task, s.url""")
