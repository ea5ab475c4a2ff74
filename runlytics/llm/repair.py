"""Repair of damaged conversations by alignment with the alternation of user and assistant.

A whole conversation is a possible system turn and then pairs of a user and an assistant turn. The
turns are aligned with every such target that the cheapest known repair leaves within reach. All
targets end alike, so one table of edit costs, filled from the last turn backwards in a band around
its diagonal, serves them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
TARGET = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, REROLE = 3, 2, 2
FAR = 1 << 29
REPAIRED = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def _reachable(turns: str) -> int:
    """The cost of a simple repair: insert the turn that is missing before one that does not fit."""
    cost, expected = 0, "u"
    for turn in turns.lower():
        if turn not in TARGET:
            cost += REROLE
        elif turn != expected:
            cost += INSERT
            continue
        expected = "a" if expected == "u" else "u"
    return cost + INSERT * (expected == "a")


class _Alignment:
    """Edit costs between the ends of a conversation and the ends of its targets.

    ``tail[i][r]`` is the least cost to turn all turns from ``i`` on into the last ``r`` of a target,
    and ``whole[i][r]`` the same with the system turn still to come. A truncated turn costs one in
    any case, which is left out here, so deleting it costs one less. ``r`` is stored as its
    distance from the number of turns left, up to what the incumbent cost can pay for.
    """

    def __init__(self, turns: str):
        self.turns, self.n = turns, len(turns)
        self.reach = _reachable(turns) // 2 + 1
        self.delete = [DELETE - turn.isupper() for turn in turns]
        offsets = np.arange(-self.reach, self.reach + 1)
        self.tail = np.full((self.n + 1, len(offsets) + 2), FAR, np.int32)
        self.whole = self.tail.copy()
        self.tail[self.n, 1:-1] = np.where(offsets >= 0, INSERT * offsets, FAR)
        for i in range(self.n - 1, -1, -1):
            left = self.n - i + offsets
            fits = (left % 2 == 0) if turns[i] in "uU" else (left % 2 == 1) if turns[i] in "aA" else False
            kept = self.tail[i + 1, 1:-1] + np.where(fits, 0, REROLE)
            best = np.minimum(kept, self.tail[i + 1, 2:] + self.delete[i])
            best = np.minimum.accumulate(best - INSERT * offsets) + INSERT * offsets
            self.tail[i, 1:-1] = np.where(left >= 0, np.minimum(best, FAR), FAR)
            start = np.where((left >= 2) & (left % 2 == 0), self.tail[i + 1, 2:], FAR) if turns[i] in "sS" else FAR
            self.whole[i, 1:-1] = np.minimum(self.whole[i + 1, 2:] + self.delete[i], start)

    def _at(self, table: np.ndarray, i: int, r: np.ndarray) -> np.ndarray:
        return table[i, np.clip(r - (self.n - i) + self.reach + 1, 0, table.shape[1] - 1)]

    def cheapest(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The least cost, and the lengths of all targets that need no more, without and with a
        system turn."""
        r = np.arange(0, self.n + self.reach + 1, 2)
        plain, system = self._at(self.tail, 0, r), self._at(self.whole, 0, r)
        cost = min(plain.min(), system.min())
        return int(cost), r[plain == cost], r[system == cost]

    def step(self, i: int, tails: np.ndarray, wholes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        """The next edit of the least audit, and the targets that go on with it."""
        cost, whole_cost = self._at(self.tail, i, tails), self._at(self.whole, i, wholes)
        none = wholes[:0]
        if i < self.n:
            drop = self._at(self.tail, i + 1, tails) + self.delete[i] == cost
            drop_whole = self._at(self.whole, i + 1, wholes) + self.delete[i] == whole_cost
            if drop.any() or drop_whole.any():
                return "D", tails[drop], wholes[drop_whole]
        insert = (tails > 0) & (self._at(self.tail, i, tails - 1) + INSERT == cost)
        if insert.any():
            return "I", tails[insert] - 1, none
        turn = self.turns[i].lower()
        keep = (self._at(self.tail, i + 1, tails - 1) == cost) & (turn == np.where(tails % 2, "a", "u"))
        start = self._at(self.tail, i + 1, wholes) == whole_cost if turn == "s" else np.zeros(len(wholes), bool)
        if keep.any() or start.any():
            return "K", np.concatenate([tails[keep] - 1, wholes[start]]), none
        return "R", tails - 1, none


@lru_cache(maxsize=100_000)
def align(turns: str) -> tuple[int, str]:
    """The least cost of a repair and its edits: Delete, Insert, Keep or Rerole.

    Each turn is given as the first letter of its role, in upper case if its text is truncated, or
    as ``-`` if it must be deleted. Of equally cheap repairs, over all targets, the one whose edits
    come first in ASCII order is chosen. The time and memory grow with the number of turns times
    the cost of the repair.
    """
    table = _Alignment(turns.replace("-", ""))
    cost, tails, wholes = table.cheapest()
    edits, i = [], 0
    for turn in [*turns, ""]:
        if turn == "-":
            edits.append("D")
            continue
        edit = ""
        while edit in ("", "I") and (turn or 0 not in tails):
            edit, tails, wholes = table.step(i, tails, wholes)
            edits.append(edit)
        i += 1
    return cost + sum(turn.isupper() for turn in turns) + DELETE * turns.count("-"), "".join(edits)


def repair(turns: list[dict]) -> dict:
    """Audit and repair the turns (``turn``, ``role``, ``text``) of one conversation, in order."""
    codes, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said = turn["text"].rstrip(BLANKS)
        fault = (
            "blank" if not said
            else "duplicate" if (turn["role"], turn["text"]) in seen
            else "truncated" if said[-1] not in SENTENCE_ENDS
            else None
        )
        seen.add((turn["role"], turn["text"]))
        if fault:
            faults[fault] += 1
        role = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else "o"
        codes.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
    cost, audit = align("".join(codes))

    repaired, rest = [], iter(turns)
    system = len([edit for edit in audit if edit != "D"]) % 2
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit != "D":
            role = TARGET["ua"[(len(repaired) - system) % 2]]
            repaired.append({"role": turn["role"] if edit == "K" else role, "text": turn["text"]})
    numbers = {turn["turn"] for turn in turns} - {None}
    roles = [turn["role"][:1] for turn in turns]
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "turns": repaired,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Bring each conversation into the form of a possible system turn and user-assistant pairs.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; further columns are not read.
    Turns are ordered by number, nulls first, then by role and text. A role counts by its first
    letter. Turns that are blank or repeat an earlier one are deleted. The other edits are chosen
    for the least cost: deleting a turn costs 3, changing its role or inserting an empty turn 2,
    and keeping a truncated one, which does not end a sentence, 1.

    Returns for each ``conv_id`` (null is one of them): ``gaps`` (missing turn numbers), the turns
    by their first fault as ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` (the first letters of all edits in order)
    and ``turns``, the repaired conversation. Null roles and texts count as empty. A conversation
    is one training example and is repaired in one task.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    names = [column.split()[0] for column in REPAIRED.split(", ")[:8]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [repair(chat) for chat in batch["turns"].to_pylist()]
            columns = {name: pa.array([row[name] for row in rows], kinds[name]) for name in names}
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"]} | columns)

    said = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = dict.fromkeys(names, pa.int64()) | {"audit": pa.string(), "turns": pa.list_(said)}
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {id_type}, {REPAIRED}")
