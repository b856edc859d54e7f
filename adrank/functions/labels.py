"""Validity and numeric value of a user label ('y', 'n', or a number in [0, 1])."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: ASCII digits, optionally a point and more digits; \z so a trailing newline fails.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def label_valid(c) -> Column:
    """True for exactly 'y' or 'n', or a plain decimal in [0, 1]; never null."""
    c = _col(c)
    num = _number(c)
    ok = (c == "y") | (c == "n") | (num.isNotNull() & (num >= 0.0) & (num <= 1.0))
    return F.coalesce(ok, F.lit(False))


def label_value(c) -> Column:
    """1.0 for 'y', 0.0 for 'n', the number for other valid labels, null when invalid."""
    c = _col(c)
    num = _number(c)
    return (
        F.when(c == "y", F.lit(1.0))
        .when(c == "n", F.lit(0.0))
        .when(num.isNotNull() & (num >= 0.0) & (num <= 1.0), num)
    )


def label_kind(c) -> Column:
    """'y', 'n', 'partial' (any other valid label) or 'invalid'."""
    c = _col(c)
    return (
        F.when(c == "y", F.lit("y"))
        .when(c == "n", F.lit("n"))
        .when(label_valid(c), F.lit("partial"))
        .otherwise(F.lit("invalid"))
    )


def wall_clock_utc(c) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS[.ffffff]' text read as a UTC timestamp, in any session time zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+00:00")))


# Choices of the labelling page mapped to stored labels: 'no' -> 'n', 'yes' -> 'y', 'so-so' -> '0.3'.
CHOICE_LABELS = {"no": "n", "yes": "y", "so-so": "0.3"}


def choice_label(c) -> Column:
    """The stored label of a labelling-page choice; any other text (a typed number) is kept."""
    c = _col(c)
    out = c
    for choice, label in CHOICE_LABELS.items():
        out = F.when(c == choice, F.lit(label)).otherwise(out)
    return out
