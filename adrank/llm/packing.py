"""Packing documents into training sequences of a fixed length.

How documents share sequences depends only on how many pieces there are of each length, so the
plan is made from that histogram (at most one row per length), whatever the corpus' size:

1. Lengths above a sixteenth of a sequence fall into size classes, rounded up. A linear program
   chooses how often each configuration of classes that fits one sequence is used, at the least
   total. Multiplicative weights solve it: each class has a price that falls as the class is
   covered, and a knapsack dynamic program finds the configuration of the highest total price.
2. Whole uses of each configuration are filled with real lengths. What rounding leaves over, and
   the short pieces, go where they fit best, on a histogram of the room left.

Pieces are then numbered within their length, with running counts per stored partition, and each
looks its place up by that number. No group of pieces meets in one task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.llm.batches import map_slices, record, stored, table, texts_of
from adrank.llm.bpe import RankArrayBpe

CLASSES = 128  # size classes to a sequence
PRECISION = 0.4  # of the multiplicative weights
ROUNDINGS = (0.2, 0.6, 0.95)  # shares of the program's solution to try
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
PACKED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
Bins = tuple[int, list[tuple[int, int]]]  # number of equal sequences, (length, pieces of it) in each


def best_configuration(prices: np.ndarray, room: int) -> dict[int, int]:
    """The classes (class -> pieces) of highest total price whose sizes fit ``room``; class k has size k."""
    sizes = np.flatnonzero(prices)
    values, worth, pick = prices[sizes], np.zeros(room + 1), np.zeros(room + 1, int)
    for c in range(sizes[0], room + 1):
        fit = np.searchsorted(sizes, c, "right")
        total = worth[c - sizes[:fit]] + values[:fit]
        best = int(total.argmax())
        worth[c], pick[c] = total[best], sizes[best]
        if worth[c - 1] > worth[c]:
            worth[c], pick[c] = worth[c - 1], 0
    chosen: dict[int, int] = defaultdict(int)
    while room > 0:
        if pick[room]:
            chosen[int(pick[room])] += 1
        room -= max(int(pick[room]), 1)
    return chosen


def configuration_program(demand: np.ndarray, precision: float = PRECISION) -> list[tuple[dict[int, int], float]]:
    """Configurations and their (fractional) uses that cover ``demand`` pieces of each class."""
    wanted = np.flatnonzero(demand)
    if not len(wanted):
        return []
    target = np.log(len(wanted) + 1) / precision**2
    covered, uses, last, bar = np.zeros(len(demand)), defaultdict(float), None, 0.0
    while True:
        prices = np.zeros(len(demand))
        open_ = wanted[covered[wanted] < target]
        if not len(open_):
            break
        prices[open_] = (1 - precision) ** covered[open_] / demand[open_]
        if last is None or sum(prices[k] * n for k, n in last.items()) < bar * (1 - precision / 4):
            last = best_configuration(prices, len(demand) - 1)
            bar = sum(prices[k] * n for k, n in last.items())
        step = min(demand[k] / n for k, n in last.items())
        for k, n in last.items():
            covered[k] += step * n / demand[k]
        uses[tuple(sorted(last.items()))] += step
    share = covered[wanted].min()
    return [(dict(c), u / share) for c, u in uses.items()]


def filled(configuration: dict[int, int], uses: int, stock: dict[int, list[list[int]]]) -> list[Bins]:
    """Sequences of one configuration, filled from ``stock``: class -> [[length, pieces left], ...]."""
    out = []
    while uses:
        same = max(1, min([uses, *(stock[k][-1][1] // n for k, n in configuration.items())]))
        content: dict[int, int] = defaultdict(int)
        for k, n in configuration.items():
            while n:
                length, left = stock[k][-1]
                taken = n if same > 1 else min(n, left)
                content[length] += taken
                stock[k][-1][1] -= taken * same
                n -= taken
                if not stock[k][-1][1]:
                    stock[k].pop()
        out.append((same, list(content.items())))
        uses -= same
    return out


def best_fit(bins: list[Bins], left: dict[int, int], capacity: int) -> list[Bins]:
    """Add the pieces ``left`` (length -> number), longest first, to the fullest sequences with room for them."""
    rooms: dict[int, list[Bins]] = defaultdict(list)
    for n, content in bins:
        rooms[capacity - sum(length * k for length, k in content)].append((n, content))
    order = sorted(rooms)

    def put(room: int, group: Bins) -> None:
        if not rooms[room]:
            insort(order, room)
        rooms[room].append(group)

    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(order, length)
            room = order[at] if at < len(order) else capacity
            fit = room // length
            n, content = rooms[room].pop() if at < len(order) else (-(-todo // fit), [])
            if at < len(order) and not rooms[room]:
                order.pop(at)
            whole, rest = min(n, todo // fit), 0
            if whole:
                put(room - fit * length, (whole, [*content, (length, fit)]))
            todo -= whole * fit
            if todo and whole < n:
                rest, todo = todo, 0
                put(room - rest * length, (1, [*content, (length, rest)]))
            if n - whole - bool(rest):
                put(room, (n - whole - bool(rest), content))
    return [group for room in order for group in rooms[room]]


def rounded(program: list[tuple[dict[int, int], float]], share: float, histogram: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences for all pieces: whole numbers of ``share`` of each configuration's uses, then best fit."""
    stock, left = by_class(histogram, capacity)
    free = {k: sum(n for _, n in lengths) for k, lengths in stock.items()}
    bins: list[Bins] = []
    for configuration, uses in program:
        whole = min([int(uses * share), *(free[k] // n for k, n in configuration.items())])
        for k, n in configuration.items():
            free[k] -= whole * n
        bins += filled(configuration, whole, stock)
    return best_fit(bins, left | {length: n for lengths in stock.values() for length, n in lengths}, capacity)


def by_class(histogram: dict[int, int], capacity: int) -> tuple[dict[int, list[list[int]]], dict[int, int]]:
    """Class -> [[length, pieces], ...] of long pieces; length -> pieces of the others."""
    unit = -(-capacity // CLASSES)
    stock, left = defaultdict(list), {}
    for length, n in sorted(histogram.items()):
        size = -(-length // unit)
        if length * 16 > capacity and size * unit <= capacity:
            stock[size].append([length, n])
        else:
            left[length] = n
    return stock, left


def sequence_plan(histogram: dict[int, int], capacity: int) -> list[Bins]:
    """Contents of as few sequences as possible for ``histogram`` (length -> pieces); no length exceeds ``capacity``.

    Rounded-up classes waste room that only short pieces can fill, so how much of the program's
    solution is best kept depends on their number; the best of ``ROUNDINGS`` is taken.
    """
    stock, _ = by_class(histogram, capacity)
    demand = np.zeros(capacity // -(-capacity // CLASSES) + 1)
    for k, lengths in stock.items():
        demand[k] = sum(n for _, n in lengths)
    program = sorted(configuration_program(demand), key=lambda c: -c[1])
    plans = (rounded(program, share, histogram, capacity) for share in ROUNDINGS)
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def places(plan: list[Bins]) -> dict[int, np.ndarray]:
    """Per length, rows (first number, pieces to a sequence, first sequence, offset) in order of number."""
    out, sequence, seen = defaultdict(list), 0, defaultdict(int)
    for n, content in plan:
        offset = 0
        for length, k in content:
            out[length].append((seen[length], k, sequence, offset))
            seen[length] += n * k
            offset += length * k
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def pack(docs: DataFrame, vocabulary_file: str, capacity: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    Every document's ids are followed by ``end_id``, so that null and empty texts have one token.
    Only documents longer than ``capacity`` are cut. Repeated rows are packed each by itself. An
    empty table gives no rows. Offsets in a sequence have no gaps, from 0.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(open(vocabulary_file, encoding="utf-8").read())
    end = np.uint32(end_id).astype("<u4").tobytes()

    def start():
        bpe, part, count = RankArrayBpe(vocabulary.value), TaskContext.get().partitionId(), defaultdict(int)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), bpe.encode(texts_of(batch, 1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    length = len(cut) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, count[length]))
                    count[length] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return record(dict(zip("doc_id piece start length ids_crc32 part nth".split(), map(pa.array, zip(*rows), kinds))))

        return step

    pieces = stored(map_slices(docs.select("doc_id", text), start, PIECES), "pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    found = spark.sparkContext.broadcast(places(sequence_plan(histogram, capacity)))

    def assign():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length):
                rows, own = found.value[int(size)], length == size
                place = rows[np.searchsorted(rows[:, 0], number[own], "right") - 1]
                turn = number[own] - place[:, 0]
                sequence[own] = place[:, 2] + turn // place[:, 1]
                offset[own] = place[:, 3] + turn % place[:, 1] * size
            kept = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            return record(kept | {"sequence_id": sequence, "offset": offset})

        return step

    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    return map_slices(numbered, assign, PACKED)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens of the 49k word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, tables_dir, "documents", "doc_id", "text"), path)
