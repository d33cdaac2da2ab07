"""Conversation repair against a search without bounds or stretches."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from basketry.llm import conversation_repair
from basketry.llm.conversation_repair import ConversationRepair, Turn, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits by Dijkstra's algorithm, equal costs in the order of their edits."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, place = heapq.heappop(heap)
        if i == len(turns) and place in (0, 3):
            return cost, edits
        if (i, place) in seen:
            continue
        seen.add((i, place))
        due, after = "uuau"[place], (2, 2, 3, 2)[place]
        heapq.heappush(heap, (cost + 5, edits + "I", i, after))
        if i == len(turns):
            continue
        turn = turns[i]
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, place))
        if turn.fault in ("blank", "duplicate"):
            continue
        stays = cost + (5 if turn.fault else 0)
        heapq.heappush(heap, (stays + 1, edits + "R", i + 1, after))
        if turn.role[0] == due:
            heapq.heappush(heap, (stays, edits + "K", i + 1, after))
        if turn.role[0] == "s" and place == 0:
            heapq.heappush(heap, (stays, edits + "K", i + 1, 1))


@pytest.mark.parametrize("stretch", [1, 3, 12])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "_STRETCH", stretch)
    rng = random.Random(stretch)
    for case in range(400):
        roles = ["user", "assistant"] * 4 + ["system", " "] * (case % 2)
        turns = [Turn(rng.choice(roles), "x", rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randint(0, 40))]
        repair = ConversationRepair()
        out = [r for t in turns for r in repair.add(t)] + list(repair.finish())
        assert (repair.cost, "".join(repair.audit)) == cheapest(turns)
        initials = "".join(role[0] for role, _ in out)
        assert initials.removeprefix("s").replace("ua", "") == "" and initials != "s"


def test_long_conversations_are_not_held():
    repair, most = ConversationRepair(), 0
    for i in range(3000):
        list(repair.add(Turn("assistant" if i % 2 and i % 17 else "user", "x", "truncated" if i % 23 == 0 else "")))
        most = max(most, len(repair._held))
    assert most < 100


def test_reports_and_repaired_turns(spark):
    # invented chat turns
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello."),
            (2, 3, "assistant", "b."), (2, None, "user", "a!"), (2, 3, "assistant", "b."), (2, 6, None, None),
            (3, 0, "system", " \n"), (None, 5, "user", "what"), (4, 1, "system", "Be kind. "), (4, 2, "assistant", "No?"), (4, 4, "user", "q.")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)  # its fault column clashes with an inner name
    got = {r[0]: tuple(r[1:8]) for r in repair_report(frame).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 0, 2, 4, "KKDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   None: (0, 0, 0, 1, 0, 2, "D"), 4: (1, 0, 0, 0, 1, 2, "KRR")}
    repaired = {}
    for r in repair_conversations(frame).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[4] == ["system:Be kind. ", "user:No?", "assistant:q."] and set(repaired) == {1, 2, 4}
    for r in repair_report(frame).collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(r.conv_id, [])).encode()).hexdigest()
    assert repair_report(frame.limit(0)).count() == repair_conversations(frame.limit(0)).count() == 0
