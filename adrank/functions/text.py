"""Free-text parsing of ad columns, as built-in Spark expressions (no Python UDF).

Every function takes and returns a ``Column`` and is safe under ANSI mode: numbers are read
with ``try_cast`` so a long digit run gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII digits.
DIGITS = r"[0-9]+"
# 'N years' with any Unicode white space (Python's \s also counts \x1c-\x1f) between.
YEARS_PATTERN = r"([0-9]+)[\p{IsWhite_Space}\x{1C}-\x{1F}]*years"
# A token: a maximal run of two or more word characters of any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_description(c) -> Column:
    """Lower case letter by letter, each newline and tab replaced by one blank.

    Two capitals are replaced first, as ``lower`` would make two characters or a final form of them.
    """
    return F.translate(F.lower(F.translate(_col(c), "\u0130\u03a3", "i\u03c3")), "\n\t", "  ")


def text_length(c) -> Column:
    """Number of code points."""
    return F.length(_col(c))


def _contains(c: Column, word: str) -> Column:
    return F.when(F.instr(c, word) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def salary_unit(c) -> Column:
    """Yearly factor of a salary text: 1 for 'year', 200 for 'day', 1600 for 'hour', summed."""
    c = _col(c)
    return _contains(c, "year") * 1.0 + _contains(c, "day") * 200.0 + _contains(c, "hour") * 1600.0


def _salary_runs(c) -> Column:
    return F.regexp_extract_all(F.translate(_col(c), ",", ""), F.lit(DIGITS), 0)


def salary_low(c) -> Column:
    """First of exactly two digit runs (commas removed) times the unit; else null."""
    runs = _salary_runs(c)
    return F.when(F.size(runs) == 2, F.element_at(runs, 1).try_cast("double") * salary_unit(c))


def salary_high(c) -> Column:
    """Second of exactly two digit runs (commas removed) times the unit; else null."""
    runs = _salary_runs(c)
    return F.when(F.size(runs) == 2, F.element_at(runs, 2).try_cast("double") * salary_unit(c))


def age_unit(c) -> Column:
    c = _col(c)
    return _contains(c, "day") * 1.0 + _contains(c, "month") * 30.0 + _contains(c, "hour") * 0.04


def days_age(c) -> Column:
    """Whole days of an ad age text: exactly one digit run n, int(n x unit) truncated; else null."""
    runs = F.regexp_extract_all(_col(c), F.lit(DIGITS), 0)
    value = F.element_at(runs, 1).try_cast("double") * age_unit(c)
    return F.when(F.size(runs) == 1, value.try_cast("int"))


def years_experience(normalized) -> Column:
    """Smallest 'N years' figure of a normalised description; 12 or more, or none, gives 0."""
    found = F.regexp_extract_all(_col(normalized), F.lit(YEARS_PATTERN), 1)
    smallest = F.array_min(F.transform(found, lambda x: x.try_cast("bigint")))
    return F.when(smallest.isNull() | (smallest >= 12), F.lit(0)).otherwise(smallest).cast("int")


def tokens(c, stop_words) -> Column:
    """Lower-cased word tokens with stop words removed, in text order."""
    raw = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return raw
    # A literal IN list becomes a hash-set lookup (InSet) in the plan.
    return F.filter(raw, lambda t: ~t.isin(list(stop_words)))


def with_ngrams(df, tokens_col: str, out_col: str, n: int):
    """Add consecutive ``n``-token grams joined by one blank (empty below ``n`` tokens).

    Uses Spark ML's ``NGram`` transformer, a JVM-side row function.
    """
    from pyspark.ml.feature import NGram

    return NGram(n=n, inputCol=tokens_col, outputCol=out_col).transform(df)


def crawl_date(scraped_file) -> Column:
    """The date in the 10 characters before '.csv' of a snapshot file name."""
    day = F.regexp_extract(_col(scraped_file), r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1)
    return F.try_to_date(day, "yyyy-MM-dd")
