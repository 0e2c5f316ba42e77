"""Repairs against a search over all edits. The conversations are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from wardline.llm import turn_repair

TARGET = re.compile("(s?(ua)+)?")


def audit_by_search(turns):
    """Least (cost, audit, repaired turns) over all edits; turns are (role, text, fault)."""
    @lru_cache(None)
    def best(at, state, inserts):
        """The cheapest way on; ``state`` is the last initial and at most ``inserts`` empty turns may come next."""
        found = [(0, "", ())] if at == len(turns) and state in ("", "a") else []
        new = "a" if state == "u" else "u"
        other = {"u": "user", "a": "assistant"}[new]
        if at < len(turns):
            role, text, fault = turns[at]
            found.append(add(2, "D", (), best(at + 1, state, 2)))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role[:1] == new or (role[:1] == "s" and state == ""):
                    found.append(add(more, "K", ((role, text),), best(at + 1, role[:1], 2)))
                found.append(add(more + 1, "R", ((other, text),), best(at + 1, new, 2)))
        if inserts:
            found.append(add(5, "I", ((other, ""),), best(at, new, inserts - 1)))
        return min(found, default=(10**9, "", ()))

    def add(cost, edit, made, rest):
        return cost + rest[0], edit + rest[1], made + rest[2]

    return best(0, "", 2)


def expected(rows):
    """Figures of one conversation given as (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit, made = audit_by_search(tuple((r, t, f) for (_, r, t), f in zip(rows, faults)))
    initials = "".join(role[0] for role, _ in made)
    assert TARGET.fullmatch(initials)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    own, conversations = random.Random(7), {}
    for conv in range(300):
        rows, turn = [], own.choice([None, 0, 3])
        for i in range(own.randint(1, 9)):
            row = (turn, own.choice(["user", "assistant", "user", "assistant", "system", "tool", "ü"]), own.choice([f"text {i}.", f"text {i}", "same!", "", " \n", "é? "]))
            rows += [row] * own.choice([1, 1, 1, 2])
            turn = (turn or 0) + own.choice([1, 1, 1, 2])
        conversations[conv] = rows
    conversations[300] = [(i, "assistant" if i % 2 else "user", "long. " * 20000 + f"{i}.") for i in range(6)]
    conversations[None] = [(1, "user", "a?"), (2, "assistant", "b.")]
    table = [(c, *row, 1) for c, rows in conversations.items() for row in rows]
    own.shuffle(table)
    turns = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, audit int")
    repair = turn_repair.Repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repair.digests().collect()}
    assert got == {c: expected(rows) for c, rows in conversations.items()}
    assert repair.turns().where("conv_id is null").count() == 2


def test_long_runs_cost_what_their_turns_cost():
    for symbols in ["u+", "a-", "*!", "s+", "*+"]:
        for count in (1, 2, 3, 9, 10, 40):
            role, fault = {"u": "user", "a": "assistant", "s": "system", "*": "tool"}[symbols[0]], {"+": None, "-": "truncated", "!": "blank"}[symbols[1]]
            want = audit_by_search(tuple([(role, "x", fault)] * count))
            assert turn_repair.cheapest_edits([(symbols, count)]) == want[:2]
    cost, audit = turn_repair.cheapest_edits([("u+", 100_001)])
    assert cost == 50_002 and len(audit) == 100_001


def test_nulls_and_no_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, None, "user", None), (2, 4, None, "x.")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in turn_repair.Repair(turns).digests().collect()}
    assert got == {1: (0, 2, 4, "DD"), 2: (0, 0, 2, "D")}
    assert turn_repair.Repair(turns.limit(0)).digests().isEmpty()
