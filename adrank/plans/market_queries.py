"""Reports over a task's whole crawl history: what each search finds, how the market moves, which words tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.text import salary_high, tokens, with_ngrams
from adrank.operators import neardup
from adrank.operators.graph import components
from adrank.operators.ranks import average_rank
from adrank.params import KEYWORD_LISTS
from adrank.plans.context import AdData
from adrank.plans.dedup_queries import NEAR_DUP_COMPONENTS_SQL, with_near_dups
from adrank.plans.label_queries import LABEL_LOG_COMPACT_SQL, training_rows
from adrank.plans.snapshot_queries import SALARY_PARSE_SQL

SOURCES = ("description", "title")


def found_nowhere_else(found: DataFrame, data: AdData) -> DataFrame:
    """(task, ad, only_search): ads that, with all their near-duplicates, one search alone finds.

    ``found``: (task, search_url, ad). The first and last search of an ad and its copies tell whether there
    is just one, so neither searches nor copies are ever listed. Ads with equal vectors count through their leader.
    """
    spans = found.groupBy("task", "ad").agg(F.min("search_url").alias("lo"), F.max("search_url").alias("hi"))
    spans = spans.join(data.led_ads.select("task", "ad", "leader"), ["task", "ad"], "left") \
        .withColumn("leader", F.coalesce("leader", "ad"))
    groups = spans.groupBy("task", "leader").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    around = neardup.closed_edges(data.leader_pairs, groups.withColumnRenamed("leader", "ad")) \
        .join(groups.withColumnRenamed("leader", "dst"), ["task", "dst"]) \
        .groupBy("task", F.col("src").alias("leader")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return spans.select("task", "ad", "leader").join(around.where("lo = hi"), ["task", "leader"]) \
        .select("task", "ad", F.col("lo").alias("only_search"))


def search_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each search URL of a task is worth its crawl time.

    Per search: the ads it finds, those that no other search finds (not even as a near-duplicate), how the
    user labelled them, and the greatest depth of a liked ad, beyond which crawling has paid off for nobody yet.
    """
    data = AdData(spark, tables_dir)
    found = data.stored(
        data.relevant_lines.where("url IS NOT NULL AND search_url IS NOT NULL")
        .groupBy("task", "search_url", "url").agg(F.max("depth").alias("depth")).withColumn("ad", neardup.ad_key("url")))
    counts = (
        found.join(found_nowhere_else(found, data), ["task", "ad"], "left")
        .join(data.labels_compact.select("task", "url", "label_value"), ["task", "url"], "left")
        .groupBy("task", "search_url").agg(
            F.count(F.lit(1)).alias("ads"), F.count("only_search").alias("only_here"),
            F.count("label_value").alias("labeled"), F.avg("label_value").alias("mean_label"),
            F.max(F.when(F.col("label_value") == 1, F.col("depth"))).alias("liked_depth"))
    )
    planned = data.tasks.select("task", F.explode(F.array_distinct("search_urls")).alias("search_url")).where("search_url IS NOT NULL")
    return planned.join(counts, ["task", "search_url"], "full").select(
        "task", "search_url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ads", "only_here", "labeled")],
        "mean_label", "liked_depth")


def jobs_of_ads(data: AdData) -> DataFrame:
    """(task, ad, job): the job behind every ad with a link; near-duplicates, direct or through others, are one job.

    An ad without a link is no job and must not link others. Where it leads ads with equal vectors, these
    are alike themselves, so its links stay; where it stands alone they go.
    """
    ads = data.led_ads.where("ad != ''").select("task", "ad", "leader")
    leaders = ads.select("task", "leader").distinct()
    links = data.leader_pairs.select("task", F.col("ad_a").alias("a"), F.col("ad_b").alias("b"))
    for end in ("a", "b"):
        links = links.join(leaders.withColumnRenamed("leader", end), ["task", end], "left_semi")
    groups = components(links, ["task"]).select("task", F.col("node").alias("leader"), "component")
    return ads.join(groups, ["task", "leader"], "left").select("task", "ad", F.coalesce("component", "leader").alias("job"))


def monthly_trends(jobs: DataFrame) -> DataFrame:
    """Per task and month: jobs opened and closed, median days listed and median pay.

    ``jobs``: (task, first_seen, last_seen, salary, is_open). Months without an event have no row.
    """
    opened = F.struct(F.trunc("first_seen", "month").alias("month"), F.lit(True).alias("opens"),
                      F.lit(None).cast("int").alias("days"), F.col("salary").alias("salary"))
    closed = F.struct(F.when(~F.col("is_open"), F.trunc("last_seen", "month")).alias("month"), F.lit(False).alias("opens"),
                      F.date_diff("last_seen", "first_seen").alias("days"), F.lit(None).cast("double").alias("salary"))
    events = jobs.select("task", F.inline(F.array(opened, closed))).where("month IS NOT NULL")
    return events.groupBy("task", "month").agg(
        F.count_if("opens").alias("opened"), F.count_if(~F.col("opens")).alias("closed"),
        F.median("days").alias("median_days"), F.median("salary").alias("median_salary"))


def market_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly job-market report per task, with reposts counted as one job.

    A job is listed from the first to the last line of any of its ads. It counts as closed once the task's
    newest crawl no longer shows it.
    """
    data = AdData(spark, tables_dir)
    per_ad = data.relevant_lines.where("url IS NOT NULL").groupBy("task", neardup.ad_key("url").alias("ad")).agg(
        F.min("crawl_date").alias("first_seen"), F.max("crawl_date").alias("last_seen"),
        F.max(F.nullif(salary_high("salary"), F.lit(0.0))).alias("salary"))
    jobs = per_ad.join(jobs_of_ads(data), ["task", "ad"]).groupBy("task", "job").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("salary").alias("salary"))
    newest = data.latest.select("task", "crawl_date")
    return monthly_trends(jobs.join(newest, "task").withColumn("is_open", F.col("last_seen") == F.col("crawl_date")))


def with_phrases(df: DataFrame, text: str, stop_words, longest: int = 3) -> DataFrame:
    """Add ``phrases``: the different runs of one to ``longest`` tokens of a text, stop words left out."""
    out = df.withColumn("_tokens", F.coalesce(tokens(text, stop_words), F.array().cast("array<string>")))
    sizes = range(1, longest + 1)
    for n in sizes:
        out = with_ngrams(out, "_tokens", f"_grams_{n}", n)
    grams = [f"_grams_{n}" for n in sizes]
    return out.withColumn("phrases", F.array_distinct(F.concat(*grams))).drop("_tokens", *grams)


def telling_phrases(rows: DataFrame, tasks: DataFrame, stop_words, min_hits: int = 3) -> DataFrame:
    """Phrases that set liked ads apart from disliked ones and are in none of the task's keyword lists.

    ``rows``: labelled ads (task, title, description, label_value). Only ads that hold a phrase are looked
    at: what the others contribute follows from the task's totals. So does the rank correlation, because the
    ranks of a yes/no value are a linear function of it.
    """
    ranked = average_rank(rows.select("task", *SOURCES, "label_value"), ["task"], "label_value", "rank")
    totals = ranked.groupBy("task").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label_value").alias("all_labels"), F.sum("rank").alias("all_ranks"),
        F.sum(F.col("rank") * F.col("rank")).alias("all_squares"))
    texts = ranked.select("task", "label_value", "rank", F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).alias("text")) for s in SOURCES])).alias("_t")) \
        .select("task", "label_value", "rank", "_t.*")
    hits = with_phrases(texts, "text", stop_words).select("task", "source", "label_value", "rank", F.explode("phrases").alias("phrase")) \
        .groupBy("task", "source", "phrase").agg(
            F.count(F.lit(1)).alias("hits"), F.sum("label_value").alias("labels"), F.sum("rank").alias("ranks")) \
        .where(F.col("hits") >= min_hits)

    lists = F.array(*[F.struct(F.lit(k.split("_")[0]).alias("source"), F.col(k).alias("words")) for k in KEYWORD_LISTS])
    known = tasks.select("task", F.inline(lists)).select("task", "source", F.explode("words").alias("word")) \
        .select("task", "source", F.array_join(tokens("word", stop_words), " ").alias("phrase")).distinct()

    n, k = F.col("n"), F.col("hits")
    spread = F.sqrt((k - k * k / n) * (F.col("all_squares") - F.col("all_ranks") * F.col("all_ranks") / n))
    found = hits.join(totals, "task").where(k < n).join(known, ["task", "source", "phrase"], "left_anti").select(
        "task", "source", "phrase", "hits", (F.col("labels") / k).alias("label_with"),
        ((F.col("all_labels") - F.col("labels")) / (n - k)).alias("label_without"),
        F.try_divide(F.col("ranks") - k * F.col("all_ranks") / n, spread).alias("spearman"))
    side = F.when(F.col("label_with") > F.col("label_without"), "_positive").otherwise("_negative")
    return found.where(F.abs(F.col("label_with") - F.col("label_without")) >= 1e-9).select(
        "task", "source", "phrase", F.concat("source", side).alias("keyword_list"), "hits", "label_with", "label_without", "spearman")


def keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New keywords for each task with enough labels: words and short phrases that liked or disliked ads share."""
    data = AdData(spark, tables_dir)
    rows = training_rows(data).where(F.col("n_task") >= data.params.model.min_training_rows)
    return telling_phrases(rows, data.tasks, data.stop_words)


# ---- DuckDB reference SQL (tests compare each query with it) ------------------------------

SEARCH_YIELD_SQL = with_near_dups(f"""
, found AS (
  SELECT task, search_url, url, max(depth) AS depth FROM relevant
  WHERE url IS NOT NULL AND search_url IS NOT NULL GROUP BY ALL
),
copies AS (
  SELECT task, url, url AS copy FROM found
  UNION SELECT task, substr(src, 2), substr(dst, 2) FROM edges WHERE src <> '' AND dst <> ''
),
shared AS (
  SELECT DISTINCT f.task, f.search_url, f.url FROM found f
  JOIN copies c ON c.task = f.task AND c.url = f.url
  JOIN found o ON o.task = f.task AND o.url = c.copy AND o.search_url <> f.search_url
),
log AS ({LABEL_LOG_COMPACT_SQL}),
searches AS (
  SELECT task, search_url FROM (SELECT task, unnest(search_urls) AS search_url FROM tasks) WHERE search_url IS NOT NULL
  UNION SELECT task, search_url FROM found
)
SELECT s.task, s.search_url, count(f.url) AS ads, count(f.url) FILTER (h.url IS NULL) AS only_here,
  count(l.label_value) AS labeled, avg(l.label_value) AS mean_label,
  max(f.depth) FILTER (l.label_value = 1) AS liked_depth
FROM searches s
LEFT JOIN found f ON f.task = s.task AND f.search_url = s.search_url
LEFT JOIN shared h ON h.task = f.task AND h.search_url = f.search_url AND h.url = f.url
LEFT JOIN log l ON l.task = f.task AND l.url = f.url
GROUP BY s.task, s.search_url""")

MARKET_TRENDS_SQL = with_near_dups(f"""
, members AS ({NEAR_DUP_COMPONENTS_SQL}),
ad_jobs AS (
  SELECT a.task, a.url, coalesce('group ' || m.component, 'ad ' || a.url) AS job
  FROM task_ads a LEFT JOIN members m ON m.task = a.task AND m.url = a.url WHERE a.url IS NOT NULL
),
paid AS (SELECT scraped_file, row_idx, nullif(salary_high, 0) AS salary FROM ({SALARY_PARSE_SQL})),
jobs AS (
  SELECT j.task, j.job, min(r.crawl_date) AS first_seen, max(r.crawl_date) AS last_seen, max(p.salary) AS salary
  FROM ad_jobs j JOIN relevant r ON r.task = j.task AND r.url = j.url
  JOIN paid p ON p.scraped_file = r.scraped_file AND p.row_idx = r.row_idx GROUP BY j.task, j.job
),
newest AS (SELECT DISTINCT r.task, r.crawl_date FROM relevant r JOIN latest l ON r.task = l.task AND r.scraped_file = l.scraped_file),
events AS (
  SELECT task, date_trunc('month', first_seen) AS month, 1 AS opened, 0 AS closed, NULL AS days, salary FROM jobs
  UNION ALL
  SELECT j.task, date_trunc('month', last_seen), 0, 1, last_seen - first_seen, NULL
  FROM jobs j JOIN newest n ON n.task = j.task WHERE last_seen <> crawl_date
)
SELECT task, CAST(month AS DATE) AS month, sum(opened) AS opened, sum(closed) AS closed,
  median(days) AS median_days, median(salary) AS median_salary
FROM events GROUP BY ALL""")
