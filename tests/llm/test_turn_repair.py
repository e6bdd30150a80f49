from __future__ import annotations

import random
import re
from itertools import product

from postpulse.llm import turn_repair
from postpulse.llm.turn_repair import Repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, cost string"
TITLES = {"u": "user", "a": "assistant"}


def plans(rows: list[tuple[str, str, str]]):
    """Every way to edit the turns with at most two insertions in a row: (cost, audit, repaired turns)."""
    inserted = ["".join(x) for n in range(3) for x in product("ua", repeat=n)]
    for gaps in product(inserted, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 2:
            continue
        for edits in product("DKua", repeat=len(rows)):
            cost, audit, turns = 0, "", []
            for gap, edit, (role, text, fault) in zip(gaps, (*edits, ""), (*rows, ("", "", "")), strict=True):
                cost, audit = cost + 5 * len(gap), audit + "I" * len(gap)
                turns += [(TITLES[x], "") for x in gap]
                if not edit:
                    break
                cost += {"D": 2, "K": 0}.get(edit, 1)
                if edit != "D":
                    cost += 1000 * (fault in ("blank", "duplicate")) + 5 * (fault == "truncated")
                    turns.append((TITLES.get(edit, role), text))
                audit += edit if edit in "DK" else "R"
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in turns)):
                yield cost, audit, turns


def faults(turns: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    rows = []
    for at, (role, text) in enumerate(turns):
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in turns[:at] else "truncated" if end[-1] not in ".!?" else ""
        rows.append((role, text, fault))
    return rows


def repaired(repair: Repair) -> dict:
    turns: dict = {}
    for r in repair.turns().orderBy("conv_id", "place", "part").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: (r, turns.get(r["conv_id"], [])) for r in repair.report().collect()}


def test_least_cost_of_all_plans(spark):
    rng = random.Random(8)
    # made-up turns, many of them damaged
    pick = lambda: (rng.choice(["user", "user", "assistant", "assistant", "system", "", "tool"]), rng.choice(["a.", "b!\n", "c", "", " \t", "d?", "e."]))
    convs = {i: [pick() for _ in range(rng.randint(1, 4))] for i in range(50)}
    rows = [(i, t, r, x, 1, "k") for i, turns in convs.items() for t, (r, x) in enumerate(turns)]
    got = repaired(Repair(spark.createDataFrame(rows, SCHEMA)))
    assert got.keys() == convs.keys()
    for i, turns in convs.items():
        report, result = got[i]
        marked = faults(turns)
        assert (report["cost"], report["audit"], result) == min(plans(marked), key=lambda p: p[:2])
        assert [report[k] for k in ("blank", "duplicate", "truncated")] == [sum(f == k for *_, f in marked) for k in ("blank", "duplicate", "truncated")]
        assert report["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))


def test_long_conversation_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    turns = [(rng.choice(["user", "assistant"]), rng.choice([f"{i}.", f"{i}.", f"{i}", ""])) for i in range(700)]
    rows = [(1, t, r, x, 1, "k") for t, (r, x) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = repaired(Repair(table))
    monkeypatch.setattr(turn_repair, "BLOCK", 7)
    assert repaired(Repair(table)) == whole
    assert re.fullmatch("(ua)+", "".join(r[0] for r, _ in whole[1][1]))


def test_odd_rows(spark):
    # made-up turns without a number, role, text or conversation
    rows = [(None, 1, "user", "x."), (None, 2, "assistant", "y."), (1, None, None, None), (2, None, "user", "x."), (2, None, "user", "x."),
            (2, 5, "assistant", "é" * 100_000 + "!"), (2, 9, "assistant", None), (3, 4, "system", "only.")]
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], SCHEMA)
    got = {i: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"], len(turns)) for i, (r, turns) in repaired(Repair(table)).items()}
    assert got == {None: (0, 0, 0, 0, "KK", 2), 1: (0, 1, 0, 2, "D", 0), 2: (3, 1, 1, 4, "KDKD", 2), 3: (0, 0, 0, 2, "D", 0)}
    empty = Repair(table.limit(0))
    assert empty.report().count() == empty.turns().count() == 0
