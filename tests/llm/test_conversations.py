"""Repair of conversations, compared with trying all repairs.  All turns are made up for the test."""

import itertools
import random

import pytest

from salesmart.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, extra int"


def cheapest(rows):
    """Least (cost, edits) and its turns, from every way to treat each row with up to two inserted turns between them."""
    seen, choices = set(), []
    for _, role, text in rows:
        words = (text or "").split()
        must_go = not words or (role, text) in seen
        seen.add((role, text))
        extra = 5 if words and words[-1][-1] not in ".!?" else 0
        own = [(2, "D", ())]
        if not must_go:
            own += [(extra, "K", ((role, text),)), (1 + extra, "R", (("user", text),)), (1 + extra, "R", (("assistant", text),))]
        choices.append(own)
    new = [(5, "I", ((r, ""),)) for r in ("user", "assistant")]
    gap = [(0, "", ())] + new + [(a[0] + b[0], a[1] + b[1], a[2] + b[2]) for a in new for b in new]
    slots = [gap]
    for own in choices:
        slots += [own, [(0, "", ()), *new]]
    found = []
    for way in itertools.product(*slots):
        turns = sum((w[2] for w in way), ())
        order = "".join((r or " ")[0] for r, _ in turns)
        body = order.removeprefix("s")
        if not order or (body and body == "ua" * (len(body) // 2)):
            found.append((sum(w[0] for w in way), "".join(w[1] for w in way), turns))
    return min(found, key=lambda f: f[:2])


@pytest.mark.parametrize("block", [1024, 2])
def test_equals_the_best_of_all_repairs(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    random.seed(3)
    texts = ["Hello there.", "Well?", "cut off", " \t", None, "Bye!"]
    rows, chats = [], {}
    for c in range(60):
        chats[c] = [(None if t == 0 and c % 7 == 0 else t, random.choice(["system", "user", "assistant", "user", "assistant", None]), random.choice(texts)) for t in range(random.randint(1, 4))]
        rows += [(c, *row, 1) for row in chats[c]]
    state, turns = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    got = {r.conv_id: r for r in state.collect()}
    kept = {c: [] for c in chats}
    for r in turns.orderBy("conv_id", "part", "step").collect():
        kept[r.conv_id].append((r.role, r.text))
    assert got.keys() == chats.keys()
    for c, chat in chats.items():
        cost, audit, repaired = cheapest(chat)
        assert (got[c].cost, got[c].audit, kept[c]) == (cost, audit, list(repaired)), chat


def test_faults_and_gaps(spark):
    rows = [
        (1, 5, "user", "Is it late?", 0), (1, 6, "user", "Is it late?", 0), (1, 9, "assistant", "It is", 0), (1, 9, "assistant", "", 0),
        (2, None, "user", "Hm.", 0), (2, None, "tool", "Result.", 0),
    ]
    state, _ = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for r in state.collect()}
    assert got == {1: (2, 1, 1, 1, 2), 2: (0, 0, 0, 0, 1)}


def test_empty_table(spark):
    state, turns = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert state.collect() == [] and turns.collect() == []
