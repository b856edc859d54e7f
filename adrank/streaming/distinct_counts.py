"""Live counts of numbered lines that may land twice, late or in any order.

To count each line once, a stream must know which ones it has seen. Lines are numbered without large gaps,
so the state keeps ranges of numbers instead of the numbers: a file that has landed whole is one range. Lines
are grouped by block of a million numbers, so that neither a group nor its state grows with a long file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adrank.shipping import ship_by_value

ship_by_value(__name__)

BLOCK_LINES = 1 << 20
STATE = "starts array<bigint>, ends array<bigint>, kinds array<string>, counts array<bigint>"
COUNTS = "source string, block bigint, kind string, lines bigint"


def add_numbers(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join distinct ``numbers`` to sorted, separate ranges [start, end); also tells which numbers are new."""
    at = np.searchsorted(starts, numbers, side="right") - 1
    new = np.ones(len(numbers), bool) if not len(starts) else (at < 0) | (numbers >= ends[at])
    all_starts = np.concatenate([starts, numbers[new]])
    order = np.argsort(all_starts)
    all_starts, all_ends = all_starts[order], np.concatenate([ends, numbers[new] + 1])[order]
    apart = np.flatnonzero(all_starts[1:] != all_ends[:-1])
    first, last = np.concatenate([[0], apart + 1]), np.append(apart, len(all_starts) - 1)
    return (all_starts[first], all_ends[last], new) if len(all_starts) else (all_starts, all_ends, new)


def count_new_lines(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count each kind's lines seen for the first time, on top of what the state holds."""
    old = state.get if state.exists else ([], [], [], [])
    starts, ends = (np.array(c, np.int64) for c in old[:2])
    counts = dict(zip(old[2], old[3]))
    for lines in frames:
        lines = lines.drop_duplicates("number")
        starts, ends, new = add_numbers(starts, ends, lines["number"].to_numpy())
        for kind, n in lines["kind"][new].value_counts().items():
            counts[kind] = counts.get(kind, 0) + int(n)
    state.update((starts.tolist(), ends.tolist(), list(counts), list(counts.values())))
    yield pd.DataFrame({"source": key[0], "block": key[1], "kind": list(counts), "lines": list(counts.values())})


def distinct_counts(lines: DataFrame, number: str, by: list[str], source: str | None = None) -> DataFrame:
    """Stream of (source, block, kind, lines): the lines so far of each kind, every (``source``, ``number``) counted once.

    A kind is a combination of the columns ``by`` (as JSON, see ``totals``). Each row replaces the earlier one with
    its source, block and kind.
    """
    rows = lines.select((F.col(source) if source else F.lit("")).alias("source"), F.floor(F.col(number) / BLOCK_LINES).alias("block"),
                        F.to_json(F.struct(*by)).alias("kind"), F.col(number).alias("number"))
    return rows.groupBy("source", "block").applyInPandasWithState(count_new_lines, COUNTS, STATE, "update", GroupStateTimeout.NoTimeout)


def totals(counts: DataFrame, by: list[str]) -> DataFrame:
    """(by, lines) from the latest counts of all sources and blocks."""
    kind = F.from_json("kind", ", ".join(f"{c} string" for c in by))
    return counts.select(kind.alias("_k"), "lines").groupBy(*[F.col(f"_k.{c}").alias(c) for c in by]).agg(F.sum("lines").alias("lines"))
