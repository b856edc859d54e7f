"""Shared frames of the ranking pipeline, built lazily once per load.

``AdData`` is what one load of the ranker sees: cleaned snapshot lines, the task config,
each task's url-unique ads, the near-duplicate graph, the newest snapshot, the label store
and the recent unlabelled ads. Every attribute is a lazy DataFrame; Spark reuses shared
sub-plans (exchange reuse) inside one query, and nothing is collected to the driver.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions import keywords as kw
from adrank.functions.text import (days_age, normalize_description, salary_high, salary_low, text_length,
                                   years_experience)
from adrank.operators import neardup
from adrank.operators.keep_last import keep_last, last_rows
from adrank.operators.ranks import value_ranks, avg_rank_col
from adrank.params import KEYWORD_LISTS, RankParams, english_stop_words
from adrank.session import reliable_checkpoint
from adrank.sources import labels as label_src
from adrank.sources.snapshots import LINE_KEY, clean_lines, is_header, scrape_order_rank, with_crawl_date
from adrank.sources.tables import read_table
from adrank.sources.tasks import task_config

FILE_ORDER = ["scraped_file", "row_idx"]
AD_COLUMNS = ["scraped_file", "row_idx", "title", "salary", "date", "company", "description",
              "search_url", "depth"]


class AdData:
    """Lazy frames of one load over a tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, params: RankParams | None = None,
                 stop_words: tuple[str, ...] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.params = params or RankParams()
        self.stop_words = stop_words if stop_words is not None else english_stop_words()

    def with_labels(self, log: DataFrame, tasks: DataFrame) -> AdData:
        """The same load with another label log, for the search tasks in ``tasks`` alone.

        Frames that don't depend on labels are shared, so only what follows from the labels is computed again.
        """
        other = copy(self)
        for name in ("labelled_urls", "labels_compact", "labelled_through_duplicates", "recent_unlabeled", "recent_features"):
            other.__dict__.pop(name, None)
        other.label_log = log
        other.recent = self.recent.join(tasks.select("task"), "task", "left_semi")
        return other

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialise a frame that several later steps read: checkpointed into the shared
        checkpoint folder, which also cuts its lineage."""
        return reliable_checkpoint(df)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # ---- snapshots -------------------------------------------------------------------
    @cached_property
    def raw_snapshots(self) -> DataFrame:
        return self.table("ad_snapshots")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per line (copies and header lines removed), with crawl_date."""
        return with_crawl_date(clean_lines(self.raw_snapshots, dedup=True))

    @cached_property
    def ranked_lines(self) -> DataFrame:
        """Lines with their scrape-order rank."""
        return scrape_order_rank(self.lines)

    @cached_property
    def line_ranks(self) -> DataFrame:
        return self.ranked_lines.select(*LINE_KEY, "scrape_order_rank")

    def line_ranks_for(self, frame: DataFrame) -> DataFrame:
        """Scrape-order ranks of the lines in the files ``frame`` refers to.

        The rank is relative to a whole file, so only the referenced files are read and ranked
        (for the recent ads that is mostly each task's newest file), not every file."""
        files = frame.select("scraped_file").distinct()
        lines = self.lines.join(files, "scraped_file", "left_semi")
        return scrape_order_rank(lines).select(*LINE_KEY, "scrape_order_rank")

    # ---- tasks -----------------------------------------------------------------------
    @cached_property
    def tasks(self) -> DataFrame:
        """Task config, one row per search task; Spark's own statistics decide how it is joined."""
        return task_config(self.table("search_tasks"))

    def relevant(self, lines: DataFrame) -> DataFrame:
        """Lines of listed tasks dated on or after the task's relevance date."""
        t = self.tasks.select("task", "relevance_date")
        return lines.join(t, "task").where(F.col("crawl_date") >= F.col("relevance_date")).drop("relevance_date")

    @cached_property
    def relevant_lines(self) -> DataFrame:
        return self.relevant(self.lines)

    @cached_property
    def file_lines(self) -> DataFrame:
        """(task, scraped_file, crawl_date, lines) for every file, relevant or not."""
        return self.lines.groupBy("task", "scraped_file", "crawl_date").agg(F.count(F.lit(1)).alias("lines"))

    @cached_property
    def latest(self) -> DataFrame:
        """(task, scraped_file, crawl_date, lines): each task's newest relevant snapshot."""
        rel = self.relevant(self.file_lines)
        pick = F.max_by(F.struct("scraped_file", "crawl_date", "lines"), "scraped_file")
        return self.stored(rel.groupBy("task").agg(pick.alias("_f")).select("task", "_f.scraped_file", "_f.crawl_date", "_f.lines"))

    # ---- url-unique ads and near duplicates --------------------------------------------
    @cached_property
    def task_ads(self) -> DataFrame:
        """Per task, the last relevant line with a description of every url, in file order.

        ``ad`` is the ad's key within its task; lines without a url make one ad."""
        place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
        lines = self.raw_snapshots.withColumns(place)
        lines = lines.where(F.col("description").isNotNull() & ~is_header(lines))
        ads = last_rows(self.relevant(with_crawl_date(lines)), ["task", "url"], FILE_ORDER, list(place)) \
            .select("task", "url", *AD_COLUMNS, neardup.ad_key("url").alias("ad"))
        # Spread the ads over all shuffle partitions before the text work (tokenising is CPU
        # heavy, and adaptive execution would otherwise merge small partitions into few).
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.stored(ads.repartition(parts, "task", "url"))

    @cached_property
    def ad_counts(self) -> DataFrame:
        return neardup.document_counts(self.task_ads)

    @cached_property
    def postings(self) -> DataFrame:
        # Read twice (frequencies and weights); deterministic, so a lost block recomputes the same.
        return neardup.trigram_postings(self.task_ads, self.stop_words, self.params.dedup).persist()

    @cached_property
    def gram_frequencies(self) -> DataFrame:
        return neardup.gram_frequencies(self.postings, self.ad_counts, self.params.dedup)

    @cached_property
    def weights(self) -> DataFrame:
        return self.stored(neardup.tfidf_weights(self.postings, self.gram_frequencies))

    @cached_property
    def numbered_ads(self) -> DataFrame:
        return neardup.numbered(self.task_ads)

    @cached_property
    def vectors(self) -> DataFrame:
        """What the pair search reads: weights of grams that several ads have, by number and hash."""
        return self.stored(neardup.shared_weights(self.numbered_ads, self.stop_words, self.params.dedup))

    @cached_property
    def numbered_twins(self) -> DataFrame:
        return self.stored(neardup.twins(self.vectors))

    @cached_property
    def twins(self) -> DataFrame:
        """(task, ad, leader): task ads with one ad that leads all with an equal vector; ads that share no gram are missing."""
        return self.stored(neardup.with_keys(self.numbered_twins, self.numbered_ads, ["ad", "leader"]).select("task", "ad", "leader"))

    def leaders_above(self, threshold: float) -> DataFrame:
        """(task, ad_a, ad_b, sim): pairs of leaders with a greater similarity than ``threshold``."""
        found = neardup.leader_pairs(self.vectors, self.numbered_twins, threshold, self.params.dedup.prefix_margin)
        a, b = F.least("ad_a", "ad_b").alias("ad_a"), F.greatest("ad_a", "ad_b").alias("ad_b")
        return neardup.with_keys(found, self.numbered_ads, ["ad_a", "ad_b"]).select("task", a, b, "sim")

    @cached_property
    def leader_pairs(self) -> DataFrame:
        """(task, ad_a, ad_b, sim): near-duplicate pairs of leaders, which stand for all ads with their vectors."""
        return self.stored(self.leaders_above(self.params.dedup.threshold))

    def pairs_above(self, threshold: float, band: float | None = None) -> DataFrame:
        """All pairs of task ads by key with a similarity above ``threshold``, and with ``band`` below their sum."""
        return neardup.pairs_of_all(self.leaders_above(threshold), self.twins, None if band is None else threshold + band)

    @cached_property
    def ad_pairs(self) -> DataFrame:
        """(task, ad_a, ad_b, sim): all near-duplicate pairs by ad key. Steps that need only groups use the leaders."""
        return neardup.pairs_of_all(self.leader_pairs, self.twins)

    @cached_property
    def led_ads(self) -> DataFrame:
        """(task, ad, leader) of every task ad; one without kept grams leads itself."""
        ads = self.task_ads.select("task", "ad", "scraped_file", "row_idx")
        return ads.join(self.twins, ["task", "ad"], "left").withColumn("leader", F.coalesce("leader", "ad"))

    @cached_property
    def pairs(self) -> DataFrame:
        """(task, url_a, url_b, sim): near-duplicate pairs of ads with a link."""
        return neardup.url_pairs(self.ad_pairs)

    @cached_property
    def closed_edges(self) -> DataFrame:
        return neardup.closed_edges(self.ad_pairs, self.task_ads)

    @cached_property
    def kept_ads(self) -> DataFrame:
        """Task ads kept by the neighbourhood rule."""
        # Ads with equal vectors have the same neighbours, so the last one stands for them.
        last = keep_last(self.led_ads, ["task", "leader"], FILE_ORDER, [*FILE_ORDER, "ad"]).withColumnsRenamed({"ad": "_last", "leader": "ad"})
        kept = last.join(neardup.representatives(self.leader_pairs, last), ["task", "ad"], "left_semi").select("task", F.col("_last").alias("ad"))
        return self.task_ads.join(kept, ["task", "ad"], "left_semi")

    # ---- recent ads and labels -------------------------------------------------------
    @cached_property
    def recent(self) -> DataFrame:
        """Kept ads whose kept line lies in the task's newest relevant snapshot."""
        newest = self.latest.select("task", "scraped_file")
        return self.kept_ads.join(newest, ["task", "scraped_file"], "left_semi")

    @cached_property
    def label_log(self) -> DataFrame:
        return self.table("ad_labels")

    @cached_property
    def labelled_urls(self) -> DataFrame:
        """(task, url) with any label line, valid or not."""
        return self.label_log.select("task", "url").distinct()

    @cached_property
    def labels_compact(self) -> DataFrame:
        return self.stored(label_src.compact_valid(self.label_log))

    @cached_property
    def labelled_through_duplicates(self) -> DataFrame:
        """(task, ad) of task ads labelled directly or through a direct neighbour."""
        labelled = self.led_ads.join(self.labelled_urls.select("task", neardup.ad_key("url").alias("ad")), ["task", "ad"], "left_semi")
        near = neardup.closed_edges(self.leader_pairs, self.led_ads.where("ad = leader"))
        near = near.join(labelled.select("task", F.col("leader").alias("dst")), ["task", "dst"], "left_semi")
        return self.led_ads.join(near.select("task", F.col("src").alias("leader")), ["task", "leader"], "left_semi").select("task", "ad")

    @cached_property
    def recent_unlabeled(self) -> DataFrame:
        return self.stored(self.recent.join(self.labelled_through_duplicates, ["task", "ad"], "left_anti"))

    # ---- features --------------------------------------------------------------------
    def with_keyword_counts(self, frame: DataFrame, hits: bool = False) -> DataFrame:
        """Add the four keyword counts (and hit lists) from each task's keyword lists."""
        pats = self.tasks.select("task", *[kw.pattern(k).alias(f"_p_{k}") for k in KEYWORD_LISTS])
        df = frame.join(pats, "task", "left")
        norm = normalize_description("description")
        for k in KEYWORD_LISTS:
            text = norm if k.startswith("description") else F.coalesce(F.col("title"), F.lit(""))
            df = df.withColumn(f"{k}_count", kw.count(text, F.col(f"_p_{k}")))
            if hits:
                df = df.withColumn(f"{k}_hits", kw.hits(text, F.col(f"_p_{k}")))
        return df.drop(*[f"_p_{k}" for k in KEYWORD_LISTS])

    @staticmethod
    def with_keyword_score(frame: DataFrame, keys: list[str]) -> DataFrame:
        """Add the four count percentiles and the keyword score, relative to ``frame``'s groups."""
        counts = [f"{k}_count" for k in KEYWORD_LISTS]
        stacked = frame.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(c).alias("_which"), F.col(c).cast("double").alias("_v")) for c in counts
        ])).alias("_s")).select(*keys, "_s._which", "_s._v")
        ranks = value_ranks(stacked, [*keys, "_which"], "_v").select(
            *keys, "_which", "_v", (avg_rank_col(F.col("_below"), F.col("_eq")) / F.col("_total")).alias("_pct")
        )
        ranks = reliable_checkpoint(ranks)
        df = frame
        for k in KEYWORD_LISTS:
            c = f"{k}_count"
            r = ranks.where(F.col("_which") == c).select(
                *keys, F.col("_v").alias("_jv"), F.col("_pct").alias(f"{k}_pct")
            )
            df = df.withColumn("_jv", F.col(c).cast("double")).join(r, [*keys, "_jv"], "left").drop("_jv")
        score = (F.col("description_positive_pct") + F.col("title_positive_pct")
                 - F.col("description_negative_pct") - F.col("title_negative_pct"))
        return df.withColumn("keyword_score", score)

    @staticmethod
    def with_numeric_features(frame: DataFrame) -> DataFrame:
        norm = normalize_description("description")
        return frame.select(
            "*",
            text_length(norm).alias("description_length"),
            salary_low("salary").alias("salary_low"),
            salary_high("salary").alias("salary_high"),
            days_age("date").alias("days_age"),
            years_experience(norm).alias("years_exp_max"),
        )

    def features(self, frame: DataFrame, hits: bool = True) -> DataFrame:
        """Feature frame of ``frame`` (rows of task ads): numeric, keyword and scrape-order columns."""
        df = self.with_numeric_features(frame)
        df = self.with_keyword_counts(df, hits=hits)
        df = self.with_keyword_score(df, ["task"])
        return df.join(self.line_ranks_for(frame), LINE_KEY, "left")

    @cached_property
    def recent_features(self) -> DataFrame:
        return self.stored(self.features(self.recent_unlabeled))
