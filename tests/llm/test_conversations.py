"""Conversation repair against a search through all edits. The turns are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from tablekit.llm import conversations

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def searched(turns):
    """The conversation's measures, trying every way to edit its turns with up to two new ones."""
    faults = []
    for at, (_, role, text) in enumerate(turns):
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        repeat = (role, text) in [turn[1:] for turn in turns[:at]]
        faults.append("blank" if not seen else "duplicate" if repeat else "" if seen[-1] in ".!?" else "truncated")
    ways = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for fault in faults]
    best = None
    for edits in product(*ways):
        for places in [(), *((i,) for i in range(len(turns) + 1)), *((i, j) for i in range(len(turns) + 1) for j in range(i, len(turns) + 1))]:
            for new in product("ua", repeat=len(places)):
                audit, roles, out, cost, left = "", "", [], 0, list(zip(places, new, strict=True))
                for at in range(len(turns) + 1):
                    while left and left[0][0] == at:
                        role = left.pop(0)[1]
                        audit, roles, cost = audit + "I", roles + role, cost + 5
                        out.append({"u": "user", "a": "assistant"}[role] + ":")
                    if at == len(turns):
                        break
                    edit, (_, role, text) = edits[at], turns[at]
                    audit, cost = audit + edit[0], cost + COSTS[edit[0]]
                    if edit != "D":
                        role = {"Ru": "user", "Ra": "assistant"}.get(edit, role)
                        roles, cost = roles + role[:1], cost + 5 * (faults[at] == "truncated")
                        out.append(f"{role}:{text}")
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
    numbers = [turn[0] for turn in turns if turn[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *best


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", " "], ["Yes.", "No!", "Well? ", "and then", " ", "", "é…", "Fine.\n"]
    made = {}
    for conv in range(150):
        turns = [(draw.choice([None, 1, 2, 3, 5, 9]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.7 else f"{draw.random()}.") for _ in range(draw.randrange(1, 6))]
        made[conv] = sorted(turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
    return made


@pytest.mark.parametrize("piece", [2048, 2])
def test_cheapest_repair(spark, chats, piece, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)  # long conversations are cut into pieces
    rows = [(conv, *turn, "x") for conv, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string").repartition(3)
    found = conversations.summarise_repairs(conversations.repair_conversations(table)).collect()
    assert len(found) == len(chats)
    for row in found:
        assert tuple(row)[1:] == searched(chats[row["conv_id"]]), chats[row["conv_id"]]


def test_odd_tables(spark):
    schema = "conv_id string, turn long, role string, text string"
    table = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hm."), ("a", 7, "assistant", None)], schema)
    found = {row["conv_id"]: row for row in conversations.summarise_repairs(conversations.repair_conversations(table)).collect()}
    assert (found[None]["audit"], found[None]["cost"], found["a"]["audit"], found["a"]["gaps"]) == ("DD", 4, "D", 0)
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def test_one_long_conversation(spark):
    """All turns of the table in one conversation, with its first half said again."""
    turns = [(1, at, ("user", "assistant")[at % 2], f"Turn {at % 4000}.") for at in range(6000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    repaired = conversations.repair_conversations(table)
    assert repaired.count() >= 3
    row = conversations.summarise_repairs(repaired).first()
    assert (row["duplicate"], row["cost"], row["audit"]) == (2000, 4000, "K" * 4000 + "D" * 2000)
    kept = "\n".join(f"{role}:{text}" for _, _, role, text in turns[:4000])
    assert row["repaired_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
