import hashlib
import itertools
import random
import re

import pytest

from pricetide.llm import conversation_repair
from pricetide.llm.conversation_repair import RepairPlan, repair_report, repair_turns, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, copy int, kind string"


def apply_edits(letters, turns):
    """Cost and outcome of an edit string, or None where it isn't allowed; turns are (role, text, fault)."""
    cost, out, left = 0, [], list(turns)
    for letter in letters:
        follows = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if letter == "I":
            cost, out = cost + 5, [*out, (follows, "")]
            continue
        if not left:
            return None
        role, text, fault = left.pop(0)
        if letter == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += 5 * (fault == "truncated") + (letter == "R")
        out.append((follows if letter == "R" else role, text))
    if left or not re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
        return None
    return cost, out


def brute_force(turns):
    """The cheapest of all edit strings, the first in letter order."""
    strings = ("".join(s) for n in range(len(turns) + 4) for s in itertools.product("DIKR", repeat=n))
    cost, letters, out = min((found[0], s, found[1]) for s in strings if (found := apply_edits(s, turns)))
    return cost, letters, out


@pytest.mark.parametrize("digits", [256, 7])
def test_cheapest_edits(monkeypatch, digits):
    monkeypatch.setattr(conversation_repair, "DIGITS", digits)
    monkeypatch.setattr(conversation_repair, "COST_PLACE", 3 * (digits + 1))
    draw = random.Random(3)
    for _ in range(120):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", " ", ""]), "x", draw.choice([None, None, None, "blank", "truncated"])) for _ in range(draw.randint(0, 4))]
        plan = RepairPlan()
        for role, _, fault in turns:
            plan.add(role[:1], fault == "blank", fault == "truncated")
        assert plan.result() == brute_force(turns)[:2], turns


def expected(rows):
    """The report of one conversation, worked out from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [sum(fault == name for _, _, fault in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, out = brute_force(turns)
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest()


def test_report_equals_brute_force(spark):
    """Invented turns with nulls, repeats, ties, strange roles and a conversation without id."""
    draw = random.Random(5)
    texts = [None, "", " \n", "Well.", "Well", "So?  ", "é!", "long " * 3000 + "."]
    roles = [None, "", "system", "user", "user", "assistant", "assistant", "tool"]
    rows = [(c if c else None, draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(roles), draw.choice(texts), 1, "x") for c in range(60) for _ in range(draw.randint(1, 5))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {row[0]: tuple(row[1:]) for row in repair_report(turns).collect()}
    by_conversation = {}
    for conv_id, turn, role, text, *_ in rows:
        by_conversation.setdefault(conv_id, []).append((turn, role, text))
    assert found == {conv_id: expected(own) for conv_id, own in by_conversation.items()}


def test_one_very_long_conversation(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", 1, "x") for t in range(5000)]
    rows[2001] = (1, 2001, "user", "Turn 2001.", 1, "x")
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    plan = plans.first()
    assert (plan.gaps, plan.illegal, plan.cost, plan.audit) == (0, 2, 1, "K" * 2001 + "R" + "K" * 2998)
    repaired = repair_turns(turns, plans).collect()
    assert [r.position for r in repaired] == list(range(5000)) and repaired[2001].role == "assistant"


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
