"""Keyword matching of a task's patterns against ad texts.

A keyword list is used as one raw regular expression (its elements joined by '|'), exactly
as the user typed it: no escaping, no word boundaries, case-sensitive, leftmost-first
alternation, non-overlapping matches. A null or empty list never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pattern(keyword_list) -> Column:
    """The regex of a keyword list column; null when the list is null or empty."""
    lst = F.col(keyword_list) if isinstance(keyword_list, str) else keyword_list
    return F.when(F.size(F.coalesce(lst, F.array())) > 0, F.array_join(lst, "|"))


def count(text: Column, pat: Column) -> Column:
    """Number of non-overlapping matches; 0 for a null pattern."""
    return F.when(pat.isNull(), F.lit(0)).otherwise(F.regexp_count(F.coalesce(text, F.lit("")), pat)).cast("int")


def hits(text: Column, pat: Column) -> Column:
    """Distinct matched substrings sorted by code point; empty for a null pattern."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), pat, 0)
    return F.when(pat.isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(found)))
