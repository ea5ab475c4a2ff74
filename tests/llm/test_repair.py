"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random

from runlytics.llm.repair import align, repair, repair_conversations


def cheapest_edits(turns):
    """The cheapest edits, and among these the first in ASCII order, over all possible repairs."""
    heap = [(0, "", 0, "start")]
    done = set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("start", "whole"):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        expected = "a" if state == "a" else "u"
        following = "a" if expected == "u" else "whole"
        heapq.heappush(heap, (cost + 2, audit + "I", i, following))
        if i < len(turns):
            turn, cut = turns[i], turns[i].isupper()
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            if turn != "-":
                if turn.lower() == expected:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, following))
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, following))
                if turn.lower() == "s" and state == "start":
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, "pair"))
    return None


def test_alignment_finds_the_cheapest_edits():
    short = ["".join(turns) for n in range(5) for turns in itertools.product("suaUoA-", repeat=n)]
    rng = random.Random(3)
    longer = ["".join(rng.choices("suaSUAo-", [1, 5, 5, 1, 2, 2, 1, 2], k=rng.randrange(5, 14))) for _ in range(1500)]
    for turns in short + longer:
        assert align(turns) == cheapest_edits(turns), turns


def test_long_conversations_stay_feasible():
    rng = random.Random(4)
    turns = "".join(rng.choice("ua-") if rng.random() < 0.05 else "ua"[i % 2] for i in range(4000))
    cost, audit = align(turns)
    assert len(audit) - audit.count("I") == 4000
    assert cost == 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D")


def test_repair_counts_faults_and_rebuilds_turns():
    turns = [
        {"turn": None, "role": "system", "text": "Be brief."},
        {"turn": 1, "role": "user", "text": "Hello?"},
        {"turn": 1, "role": "user", "text": "Hello?"},
        {"turn": 4, "role": "assistant", "text": "Yes and"},
        {"turn": 5, "role": "assistant", "text": " \n"},
        {"turn": 6, "role": "tool", "text": "3."},
    ]
    found = repair(turns)
    assert {k: found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3,
    }
    assert (found["cost"], found["audit"]) == (10, "KKDKDD")
    assert [(t["role"], t["text"]) for t in found["turns"]] == [
        ("system", "Be brief."), ("user", "Hello?"), ("assistant", "Yes and"),
    ]


def test_odd_conversations(spark):
    schema = "conv_id long, turn int, role string, text string, audit string"
    rows = [(1, 2, "assistant", "B.", "x"), (1, 1, "user", "A.", "x"), (2, None, None, None, "x"), (None, 1, "user", "C.", "x")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps) == ("KK", 0, 0)
    assert (found[2].audit, found[2].cost, found[2].turns) == ("D", 3, [])
    assert (found[None].audit, found[None].turns[1].role) == ("KI", "assistant")
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
