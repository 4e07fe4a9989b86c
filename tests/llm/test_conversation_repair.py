"""Conversation repair against an enumeration of all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from headway.llm.conversation_repair import (RepairGrammar, conversation_digests, learn_grammar, plan_repairs,
                                             repair_conversations)

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, pattern string"


def cheapest_by_enumeration(pattern: str) -> tuple[int, str]:
    """Tries every edit of every turn with up to two insertions before and after each."""
    choices = []
    for symbol in pattern:
        more = 1 if symbol.isupper() else 0
        edits = [("D", "", 3)]
        if symbol != "x":
            edits += [("K", symbol.lower(), more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        choices += [INSERTS, edits]
    found = []
    for way in itertools.product(*choices, INSERTS):
        if SOUND.match("".join(initial for _, initial, _ in way)):
            found.append((sum(cost for _, _, cost in way), "".join(letter for letter, _, _ in way)))
    return min(found)


INSERTS = [("I" * len(s), s, 2 * len(s)) for s in ("", "u", "a", "ua", "au")]


def test_cheapest_repair_equals_enumeration():
    grammar, rng = RepairGrammar(["ua", "xU", "\ue000\ue000", "sA"]), random.Random(3)
    patterns = ["", "s", "a", "aa", "uu", "o", "x", "uaua", *("".join(rng.choices("xsuaoSUAO", k=rng.randint(1, 3))) for _ in range(25))]
    for pattern in patterns:
        assert grammar.cheapest(pattern) == (cheapest_by_enumeration(pattern) if len(pattern) < 4 else (0, "KKKK"))


def test_grammar_shares_frequent_parts_and_changes_no_result(spark):
    rng = random.Random(5)
    patterns = ["ua" * 20, *("".join(rng.choices("suaUAx", k=rng.randint(0, 60))) for _ in range(80))]
    grammar = learn_grammar(spark.createDataFrame([(p,) for p in patterns], "pattern string").repartition(5))
    assert len(grammar.rules) > 20
    plain = RepairGrammar([])
    assert [grammar.cheapest(p) for p in patterns] == [plain.cheapest(p) for p in patterns]


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chats: sound, repeated, blank, cut off, without a number, without a key."""
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
            (2, 4, "user", "One."), (2, 4, "user", "One."), (2, 7, "assistant", "Two"), (2, None, "system", "Be kind."),
            (3, 0, "user", " \n"), (4, 0, None, None), (None, 0, "user", "Key?"),
            (5, 1, "user", "A."), (5, 2, "user", "B."), (5, 3, "assistant", "A."), (5, 9, "tool", "é" * 3000)]
    rows += [(6, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(spark, chats):
    plan = plan_repairs(chats)
    found = {r["conv_id"]: r.asDict() for r in plan.collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5, 6}
    values = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in found.items()}
    assert values[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert values[2] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert values[3] == (0, 1, 0, 0, 0, 3, "D")
    assert values[4] == (0, 1, 0, 0, 0, 3, "D")
    assert values[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert values[5] == (5, 0, 0, 1, 2, 5, "KIKKD")
    assert values[6] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    repaired = repair_conversations(chats, plan)
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    assert turns[2] == [("system", "Be kind.", "K"), ("user", "One.", "K"), ("assistant", "Two", "K")]
    assert turns[None] == [("user", "Key?", "K"), ("assistant", "", "I")]
    assert 3 not in turns and len(turns[6]) == 3000
    for rows in turns.values():
        assert SOUND.match("".join(role[0] for role, _, _ in rows))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t, _ in rows).encode()).hexdigest() for k, rows in turns.items()}


def test_no_turns(spark, chats):
    none = chats.limit(0)
    plan = plan_repairs(none)
    assert plan.count() == repair_conversations(none, plan).count() == 0
