"""Search tasks: the per-task configuration (start URLs, keyword lists, relevance date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.params import DEFAULT_RELEVANCE_DATE, KEYWORD_LISTS


def task_config(tasks: DataFrame) -> DataFrame:
    """One row per task with its relevance date parsed and keyword patterns ready.

    A missing keyword list counts as empty. ``relevance_date`` falls back to 2000-01-01 when
    the date is null, empty or unreadable. ``has_keywords`` is true when any list has a word.
    """
    rel = F.coalesce(
        F.try_to_date(F.col("past_scrapes_relevance_date"), "yyyy-MM-dd"),
        F.to_date(F.lit(DEFAULT_RELEVANCE_DATE)),
    )
    lists = [F.coalesce(F.col(k), F.array().cast("array<string>")).alias(k) for k in KEYWORD_LISTS]
    any_kw = None
    for k in KEYWORD_LISTS:
        term = F.size(F.coalesce(F.col(k), F.array())) > 0
        any_kw = term if any_kw is None else (any_kw | term)
    return tasks.select(
        "task",
        "search_urls",
        *lists,
        rel.alias("relevance_date"),
        any_kw.alias("has_keywords"),
    )
