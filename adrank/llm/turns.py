"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A conversation is in order when it is empty, or has an optional system turn and then pairs of a user
and an assistant turn. The cheapest edits that lead there are found turn by turn: for each place in
that pattern, the best list of edits so far is kept. These lists share their beginnings as linked
nodes. Of equally cheap lists the one first in ASCII order wins; where they part is found by going up
both lists in doubling steps while rolling hashes of the beginnings differ, and what the hashes call
equal is compared character by character.

As soon as all lists that are still in the race share a beginning, it is decided: its turns are
written out and forgotten. Memory follows the undecided end of a conversation, not its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.batches import ROWS, record

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # what a turn that breaks off costs if it stays
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
AFTER = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}  # the place a user or assistant turn leads to
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
# Any list can go on like any other after at most this cost: one turn deleted, two inserted. Dearer ones are out of the race.
CATCH_UP = COST[DELETE] + 2 * COST[INSERT]
MODULUS, BASE = (1 << 61) - 1, 1_000_003
TIDY = 4096  # nodes after which what is decided is forgotten

BLANKS = r"\x20\x09-\x0D"


class Edits:
    """A list of edits: its last edit, the list before it, and its ancestors 1, 2, 4 ... edits back."""

    __slots__ = ("edit", "turn", "place", "length", "hash", "back")

    def __init__(self, before: Edits | None, edit: str, turn: int, place: int):
        self.edit, self.turn, self.place = edit, turn, place
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS if before else 0
        self.back: list[Edits] = [before] if before else []
        while before and len(before.back) >= len(self.back):
            before = before.back[len(self.back) - 1]
            self.back.append(before)

    def at_length(self, length: int) -> Edits:
        node = self
        while (over := node.length - length) > 0:
            node = node.back[min(over.bit_length(), len(node.back)) - 1]
        return node


def precedes(a: Edits, b: Edits) -> bool:
    """Is ``a`` before ``b`` in ASCII order? A list comes after its own beginning."""
    length = min(a.length, b.length)
    x, y = a.at_length(length), b.at_length(length)
    if x.hash != y.hash:
        for k in reversed(range(len(x.back))):
            if k < len(x.back) and x.back[k].hash != y.back[k].hash:
                x, y = x.back[k], y.back[k]
        u, v, answer = x.back[0], y.back[0], x.edit < y.edit
    else:
        u, v, answer = x, y, a.length < b.length
    # Equal hashes are a claim: walk to the shared node and see whether an earlier edit differs.
    while u is not v and u.length:
        if u.edit != v.edit:
            answer = u.edit < v.edit
        u, v = u.back[0], v.back[0]
    return answer


class Repair:
    """Cheapest edits of one conversation, turn by turn; ``done`` gets each decided edit once, in order."""

    def __init__(self, done):
        self.root = Edits(None, "", -1, START)
        self.best: dict[int, tuple[int, Edits]] = {START: (0, self.root)}
        self.done, self.turns = done, 0
        self.made, self.tidy_at = 0, TIDY
        self.insert(self.best)

    def offer(self, best: dict, place: int, cost: int, before: Edits, edit: str) -> None:
        if place in best and best[place][0] < cost:
            return
        self.made += 1
        node = Edits(before, edit, self.turns, place)
        if place not in best or cost < best[place][0] or precedes(node, best[place][1]):
            best[place] = cost, node

    def insert(self, best: dict) -> None:
        """Add the turns that may be missing here: up to a user turn, then up to an assistant turn."""
        for place in (START, SYSTEM, ASSISTANT, USER):
            if place in best:
                cost, node = best[place]
                self.offer(best, AFTER[place], cost + COST[INSERT], node, INSERT)

    def turn(self, initial: str, must_go: bool, cut_off: bool) -> None:
        stay = CUT_OFF if cut_off else 0
        best: dict[int, tuple[int, Edits]] = {}
        for place, (cost, node) in self.best.items():
            self.offer(best, place, cost + COST[DELETE], node, DELETE)
            if must_go:
                continue
            if place == START and initial == "s":
                self.offer(best, SYSTEM, cost + stay, node, KEEP)
            after = AFTER[place]
            same = initial == ROLE[after][0]
            self.offer(best, after, cost + stay + (0 if same else COST[REROLE]), node, KEEP if same else REROLE)
        self.turns += 1
        self.insert(best)
        least = min(cost for cost, _ in best.values())
        self.best = {place: b for place, b in best.items() if b[0] <= least + CATCH_UP}
        if self.made >= self.tidy_at:
            self.tidy()

    def written(self, node: Edits) -> list[Edits]:
        """The nodes after the root up to ``node``, in order."""
        out = []
        while node is not self.root:
            out.append(node)
            node = node.back[0]
        return out[::-1]

    def tidy(self) -> None:
        """Hand out the beginning that all lists share, and link their ends anew so that nothing holds it."""
        ends = {place: self.written(node) for place, (_, node) in self.best.items()}
        shared = 0
        for nodes in zip(*ends.values()):
            if any(n is not nodes[0] for n in nodes):
                break
            self.done(nodes[0])
            shared += 1
        self.root = Edits(None, "", -1, START)
        anew: dict[int, Edits] = {}
        for place, nodes in ends.items():
            node = self.root
            for old in nodes[shared:]:
                if id(old) not in anew:
                    anew[id(old)] = Edits(node, old.edit, old.turn, old.place)
                node = anew[id(old)]
            self.best[place] = self.best[place][0], node
        self.made, self.tidy_at = 0, max(TIDY, 4 * len(anew))

    def finish(self) -> int:
        """Hand out the rest of the cheapest list that ends in order, and return its cost."""
        whole = [self.best[p] for p in (START, ASSISTANT) if p in self.best]
        cost, node = whole[0]
        for other_cost, other in whole[1:]:
            if other_cost < cost or other_cost == cost and precedes(other, node):
                cost, node = other_cost, other
        for n in self.written(node):
            self.done(n)
        return cost


class Conversation:
    """Faults and repair of one conversation whose turns come in order."""

    def __init__(self):
        self.first = self.number = None
        self.numbers = 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last: str | None = None
        self.held: dict[int, tuple[str, str]] = {}
        self.audit: list[str] = []
        self.hash, self.empty = hashlib.sha256(), True
        self.repair = Repair(self.write)

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        if number is not None and number != self.number:
            self.first = number if self.first is None else self.first
            self.number, self.numbers = number, self.numbers + 1
        initial = role[:1]
        self.illegal += self.last is not None and self.last + initial not in LEGAL
        self.last = initial
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        must_go = fault in ("blank", "duplicate")
        self.held[self.repair.turns] = role, "" if must_go else text
        self.repair.turn(initial, must_go, fault == "truncated")

    def write(self, node: Edits) -> None:
        self.audit.append(node.edit)
        role, text = ("", "") if node.edit == INSERT else self.held.pop(node.turn)
        if node.edit != DELETE:
            if node.edit != KEEP:
                role = ROLE[node.place]
            self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def result(self) -> dict:
        cost = self.repair.finish()
        gaps = self.number - self.first + 1 - self.numbers if self.numbers else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
                "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of (conv_id, turn, role, text, fault) rows with one conv_id."""
    current, conv_id, made = None, None, []

    def out() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
        return record({n: pa.array([m[n] for m in made], kind) for n, kind in zip(names, kinds)})

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            for i, number, role, text, fault in zip(*(c.to_pylist() for c in batch.slice(at, ROWS).columns)):
                if current is None or i != conv_id:
                    if current is not None:
                        made.append({"conv_id": conv_id} | current.result())
                    current, conv_id = Conversation(), i
                current.add(number, role, text, fault)
            if len(made) >= ROWS:
                yield out()
                made = []
    if current is not None:
        made.append({"conv_id": conv_id} | current.result())
    if made:
        yield out()


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first ``fault`` of each: blank, duplicate (of an earlier turn), truncated, or null."""
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    end = F.regexp_extract("text", f"([^{BLANKS}])[{BLANKS}]*\\z", 1)
    return turns.withColumn("fault", F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as one blank, and a null
    conv_id is a conversation too. Turns go by ``turn`` (null first), equal ones by role and text.
    ``gaps`` counts the numbers missing between the first and the last turn; ``audit`` has a letter for
    each edit (K keep, R other role, D delete, I insert). A conversation is read by one task in one go,
    since its digest can't be split, but it may be longer than memory. No turns: no result.
    """
    columns = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *columns)
    # One shuffle: repeated turns are found where the conversation lies.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_faults(rows.repartition(parts, "conv_id")) \
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repaired, REPAIRED)


def with_emptied(found: DataFrame, conversations: DataFrame) -> DataFrame:
    """``found`` with a row of zeros for each of ``conversations`` (conv_id) that has no turn left."""
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    values = {**{c: F.lit(0).cast("bigint") for c in COUNTS}, "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left") \
        .select(F.col("_id").alias("conv_id"), *[F.coalesce(c, empty).alias(c) for c, empty in values.items()])
