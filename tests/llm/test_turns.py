"""Repair of conversations against a search through all edits, on short made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from adrank.llm import turns

BLANK = " \t\n\v\f\r"


def faults_by_hand(rows: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest_by_hand(rows: list[tuple]) -> tuple[int, str, str]:
    """All edit lists in order of cost, then ASCII: the first that leaves a conversation in order."""
    faults = faults_by_hand(rows)
    queue = [(0, "", 0, "")]  # the repaired text is a function of the edits, so it never decides
    while queue:
        cost, audit, at, text = heapq.heappop(queue)
        roles = "".join(line[0] for line in text.split("\x01")[1:])
        pairs = roles[1:] if roles[:1] == "s" else roles
        if at == len(rows) and (not roles or pairs and pairs == "ua" * (len(pairs) // 2)):
            return cost, audit, hashlib.sha256(text[1:].replace("\x01", "\n").encode()).hexdigest()
        due = "assistant" if pairs[-1:] == "u" else "user"
        if audit[-2:] != "II":
            heapq.heappush(queue, (cost + 3, audit + "I", at, f"{text}\x01{due}:"))
        if at < len(rows):
            _, role, said = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, text))
            if faults[at] not in ("blank", "duplicate"):
                stay = 3 if faults[at] else 0
                if role[:1] == due[0] or role[:1] == "s" and not roles:
                    heapq.heappush(queue, (cost + stay, audit + "K", at + 1, f"{text}\x01{role}:{said}"))
                if role[:1] != due[0]:
                    heapq.heappush(queue, (cost + stay + 3, audit + "R", at + 1, f"{text}\x01{due}:{said}"))
    raise AssertionError


def random_turns(pick: random.Random, n: int) -> list[tuple]:
    # Invented turns; some are empty, repeated or cut off on purpose.
    return [(i, pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
             pick.choice([f"Say {i}.", f"Say {i}!\n", f"Cut {i}", " \t", "Again."])) for i in range(n)]


@pytest.mark.parametrize("tidy_after", [1, 4096])
def test_repairs_equal_a_full_search(spark, monkeypatch, tidy_after):
    monkeypatch.setattr(turns, "TIDY", tidy_after)
    pick = random.Random(5)
    talks = {i: random_turns(pick, pick.randint(1, 6)) for i in range(300)}
    rows = [(i, *t) for i, talk in talks.items() for t in talk]
    pick.shuffle(rows)
    found = turns.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in found.collect()} \
        == {i: cheapest_by_hand(talk) for i, talk in talks.items()}


def test_counts_of_odd_rows(spark):
    # Invented turns: a null role, a null text, a null number, a gap and a null conversation.
    rows = [(1, None, "user", "Hi."), (1, 2, None, "Yes."), (1, 5, "assistant", None), (1, 5, "user", "Hi."), (None, 1, "system", "Be kind."),
            (None, 1, "system", "Be kind.")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, fault int")
    found = {r["conv_id"]: r for r in turns.repaired_conversations(docs).collect()}
    assert [found[1][c] for c in turns.COUNTS] == [2, 1, 1, 0, 2, 11] and found[1]["audit"] == "KRDD"
    assert found[None]["audit"] == "DD" and found[None]["duplicate"] == 1
    assert turns.repaired_conversations(docs.limit(0)).count() == 0
    emptied = turns.with_emptied(turns.repaired_conversations(docs.where("conv_id = 1")), docs).collect()
    assert {(r["conv_id"], r["cost"], r["audit"]) for r in emptied} == {(1, 11, "KRDD"), (None, 0, "")}


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(turns, "MODULUS", 1)  # every list has the same hash now
    root = turns.Edits(None, "", -1, 0)

    def chain(edits: str) -> turns.Edits:
        node = root
        for e in edits:
            node = turns.Edits(node, e, 0, 0)
        return node

    pick = random.Random(2)
    for _ in range(200):
        a, b = ("".join(pick.choices("DK", k=pick.randint(1, 6))) for _ in range(2))
        assert turns.precedes(chain(a), chain(b)) == (a < b)


def test_a_very_long_conversation_leaves_little_behind():
    talk = turns.Conversation()
    most = 0
    for i in range(30_000):
        talk.add(i, "user" if i % 2 else "assistant", f"Turn {i}.", None)
        most = max(most, len(talk.held))
    assert talk.result()["audit"] == "I" + "K" * 30_000 + "I" and most < 5000
