"""Streams that count and re-rank: the same result for any batch split, replay and crash."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from adrank.streaming.distinct_counts import add_numbers


def test_ranges_grow_with_gaps_not_lines():
    random = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(200):
        numbers = np.unique(random.integers(0, 3000, 60))
        starts, ends, new = add_numbers(starts, ends, numbers)
        assert new.tolist() == [n not in seen for n in numbers.tolist()]
        seen |= set(numbers.tolist())
        assert [n for a, b in zip(starts, ends) for n in range(a, b)] == sorted(seen)
    starts, ends, _ = add_numbers(starts, ends, np.array(sorted(set(range(3000)) - seen), np.int64))
    assert (starts.tolist(), ends.tolist()) == ([0], [3000])
