"""The repair of conversations against trying every repair. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from caretrail.llm import conversations
from caretrail.llm.conversations import Costs, cheapest_edits, edit_table, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def every_repair(signs, costs):
    """(cost, letters, roles) of all edits, one insertion a turn and one more at most, that give a well-formed conversation."""
    found = []

    def go(i, cost, letters, roles, left):
        if i == len(signs):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, letters, roles))
        else:
            more = costs.truncated if signs[i].isupper() else 0
            go(i + 1, cost + costs.delete, letters + "D", roles, left)
            if signs[i] != "d":
                go(i + 1, cost + more, letters + "K", roles + signs[i].lower(), left)
                for role in "ua":
                    go(i + 1, cost + costs.rerole + more, letters + "R", roles + role, left)
        if left:
            for role in "ua":
                go(i, cost + costs.insert, letters + "I", roles + role, left - 1)

    go(0, 0, "", "", len(signs) + 1)
    return found


def cheapest(signs, costs=Costs()):
    return min(edit_table(signs, costs=costs)[0, end] for end in (0, 3))


@pytest.mark.parametrize("costs", [Costs(), Costs(2, 3, 1, 1), Costs(1, 1, 1, 0), Costs(3, 3, 1, 2)])
def test_repairs_are_the_cheapest_and_least_of_all(monkeypatch, costs):
    rng = random.Random(1)
    short = ["".join(p) for n in range(3) for p in product("suaxUd", repeat=n)]
    longer = ["".join(rng.choice("ssuuuaaaxSUAd") for _ in range(n)) for n in [3] * 40 + [4] * 3]
    for signs in short + longer:
        expected = min(every_repair(signs, costs))[:2]
        assert cheapest(signs, costs) == expected, signs
    # In parts of one turn the repairs are the same.
    whole = {signs: cheapest(signs, costs) for signs in longer}
    monkeypatch.setattr(conversations, "_PART", 1)
    assert {signs: cheapest(signs, costs) for signs in longer} == whole


def test_long_conversations_equal_a_plain_search():
    rng = random.Random(2)
    signs = "".join(rng.choice("suuuuaaaaxUAd") for _ in range(300))
    best = {0: (0, "")}
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    for sign in signs:
        step = {}
        for state, (cost, letters) in best.items():
            options = [(state, 2, "D")]
            if sign != "d":
                more = 5 * sign.isupper()
                options += [(to, more, "K") for (of, role), to in after.items() if of == state and role == sign.lower()]
                options += [(to, more + 1, "R") for (of, role), to in after.items() if of == state and role != "s"]
            for to, price, letter in options:
                step[to] = min(step.get(to, (10**9, "")), (cost + price, letters + letter))
        best = step
    assert cheapest(signs) == min(best[0], best[3])
    assert cheapest_edits("", 0, 0) == (0, "") and cheapest_edits("u", 2, 0)[0] == float("inf")


def plain_report(turns):
    """The same report for one conversation, straight from the definitions."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, faults, signs = set(), [], ""
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        sign = role[:1] if role[:1] and role[:1] in "sua" else "x"
        signs += "d" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
    cost, audit = cheapest(signs)
    lines, rest = [], iter(turns)
    for letter in audit:
        _, role, text = next(rest) if letter != "I" else (0, "", "")
        if letter != "D":
            if letter != "K":
                role = "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("tasks", [1, 7])
def test_faults_and_repairs_of_odd_conversations(spark, tasks):
    rng = random.Random(3)
    lines = ["Hello.", "Why?", "It depends", "", None, " \x0b", "é à", "Yes!", "x" * 5000 + "."]
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", None, ""]),
             rng.choice(lines), "kept") for _ in range(150)]
    # One conversation holds most rows, so several tasks share it.
    rows += [(5, i // 2, "user" if i % 3 else "assistant", rng.choice(lines[:3]) + f" {i % 90}.", "kept") for i in range(1200)]
    rows += rows[:20]
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    grouped = {}
    for conversation, *turn, _ in rows:
        grouped.setdefault(conversation, []).append(turn)
    assert found == {conversation: plain_report(turns) for conversation, turns in grouped.items()}


def test_conversations_without_turns_are_listed(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "")], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {1: (0, 0, 0, 0, 0, 2, "D", nothing[-1]), 2: nothing, None: nothing}
    assert repair_conversations(turns.limit(0)).count() == 0
