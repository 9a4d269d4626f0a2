"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns can be kept, given the other
speaker's role, deleted or inserted. Every (turns read, last role) is a node of
a lattice, every edit an edge, and the cheapest repair a shortest path: two
Dijkstra searches, from the start and from the end, meet in the middle; they go
on until every crossing of equal cost is known, and of these the one whose
edits spell the least string is taken.

A very long conversation is repaired in parts. A part's table holds the
cheapest edits from each last role before it to each after it; tables of
neighbouring parts combine at the role between them. So a conversation may
spread over many tasks: the driver gets one small table for each task that
holds only a part of one, and tells the task where its part begins and ends.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# The last role so far (none, system, user, assistant) as a number, and the number that each next role leads to.
START = 0
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SPEAKER = ("u", "u", "a", "u")
_STATES = range(4)
_ENDS = (0, 3)
_PART = 32


class Costs(NamedTuple):
    """What the edits cost, and what a truncated turn adds unless it is deleted. An insertion must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Turn(NamedTuple):
    at: int | None
    role: str
    text: str
    is_new: bool


def fault_of(turn: Turn, before: Turn | None) -> str:
    """"blank", "duplicate", "truncated" or "": the first fault of a turn."""
    said = turn.text.strip(WHITE_SPACE)
    if not said:
        return "blank"
    if not turn.is_new or turn == before:
        return "duplicate"
    return "" if said[-1] in ".!?" else "truncated"


def sign_of(turn: Turn, fault: str) -> str:
    """A turn as one letter: d if it must go, else its role's initial (x: no known role), a capital if truncated."""
    if fault in ("blank", "duplicate"):
        return "d"
    initial = turn.role[:1] if turn.role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault else initial


def _edits(signs: str, i: int, state: int, is_last: bool, costs: Costs) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost and following node of each edit at a node.

    Turns are inserted before others, and at the end of the last part only, so
    that no repair can be split into parts in two ways.
    """
    speaker = _NEXT[state][_SPEAKER[state]]
    if i < len(signs):
        sign = signs[i]
        yield "D", costs.delete, i + 1, state
        if sign != "d":
            extra = costs.truncated if sign.isupper() else 0
            if sign.lower() in _NEXT[state]:
                yield "K", extra, i + 1, _NEXT[state][sign.lower()]
            yield "R", costs.rerole + extra, i + 1, speaker
    if i < len(signs) or is_last:
        yield "I", costs.insert, i, speaker


@lru_cache(100_000)
def cheapest_edits(signs: str, start: int, end: int, is_last: bool = True, costs: Costs = Costs()) -> tuple[float, str]:
    """Cost and least letters of the cheapest edits between two last roles; infinite if there are none."""
    into = defaultdict(list)
    for i in range(len(signs) + 1):
        for state in _STATES:
            for letter, price, j, after in _edits(signs, i, state, is_last, costs):
                into[j, after].append((letter, price, i, state))
    labels = {(0, start): (0, "")}, {(len(signs), end): (0, "")}
    # Edits without cost read a turn, so among equal costs fewer turns come first.
    heaps = [(0, 0, start)], [(0, 0, end)]
    settled = set(), set()
    best = 0 if labels[0].keys() == labels[1].keys() else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = int(heaps[1][0] < heaps[0][0])
        _, read, state = heappop(heaps[back])
        node = (len(signs) - read if back else read, state)
        if node in settled[back]:
            continue
        settled[back].add(node)
        cost, letters = labels[back][node]
        for letter, price, i, other in into[node] if back else _edits(signs, *node, is_last, costs):
            label = (cost + price, letter + letters if back else letters + letter)
            if label < labels[back].get((i, other), (inf, "")):
                labels[back][i, other] = label
                heappush(heaps[back], (label[0], len(signs) - i if back else i, other))
                best = min(best, label[0] + labels[1 - back].get((i, other), (inf,))[0])
    return min((_joined(labels[0][node], labels[1][node]) for node in labels[0].keys() & labels[1].keys()),
               default=(inf, ""))


def _joined(before: tuple[float, str], after: tuple[float, str]) -> tuple[float, str]:
    return before[0] + after[0], before[1] + after[1]


def edit_table(signs: str, is_last: bool = True, costs: Costs = Costs(),
               starts: Iterable[int] = _STATES) -> dict[tuple[int, int], tuple[float, str]]:
    """The cheapest edits from each of ``starts`` to every last role."""
    if len(signs) <= _PART:
        return {(a, b): cheapest_edits(signs, a, b, is_last, costs) for a in starts for b in _STATES}
    middle = len(signs) // 2
    left = edit_table(signs[:middle], False, costs, starts)
    right = edit_table(signs[middle:], is_last, costs)
    return {(a, b): min(_joined(left[a, m], right[m, b]) for m in _STATES) for a in starts for b in _STATES}


def repaired_turns(turns: list[Turn], letters: str, state: int = START) -> Iterator[str]:
    """``role:text`` of every turn that the edits leave or insert."""
    rest = iter(turns)
    for letter in letters:
        turn = next(rest) if letter != "I" else None
        if letter == "D":
            continue
        role = turn.role if letter == "K" else ROLES[_SPEAKER[state]]
        state = _NEXT[state][role[0]]
        yield f"{role}:{turn.text if turn else ''}"


class _Share(NamedTuple):
    """What a task needs to know of the other parts of a conversation."""

    start: int = START
    end: int | None = None
    is_first: bool = True
    is_last: bool = True
    initial_before: str = ""
    turn_before: int | None = None


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         costs: Costs = Costs()) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    Turns are taken in the order of ``turn_col`` (null first), then role and
    text. Null roles and texts are read as one space; a null id is a
    conversation, too. Returns the id, ``gaps`` (numbers missing between the
    first and last turn), the turns whose first fault is to be ``blank``, a
    ``duplicate`` of an earlier role and text, or ``truncated`` (no final mark),
    ``illegal`` neighbours, and of the repair its ``cost``, ``audit`` (Keep,
    Rerole, Delete, Insert, an initial each) and ``repaired_sha256``, the digest
    of the ``role:text`` lines it leaves. Ids of ``conversations`` without a
    turn get zeros and the empty repair.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("at"), F.coalesce(role_col, space).alias("role"),
        F.coalesce(text_col, space).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # With the turn among the keys, a line said in many turns spreads over all tasks.
    first = rows.groupBy("id", "role", "digest").agg(F.min(F.struct("at")).alias("first")).select(
        F.col("id").alias("id2"), F.col("role").alias("role2"), F.col("digest").alias("digest2"),
        F.col("first.at").alias("at2"), F.lit(True).alias("is_new"))
    same = (rows.id.eqNullSafe(first.id2) & (rows.role == first.role2) & (rows.digest == first.digest2)
            & rows["at"].eqNullSafe(first.at2))
    # Equal rows always share a task; the beginning of the text keeps the sampled bounds small.
    order = [F.asc_nulls_first("id"), F.asc_nulls_first("at"), F.asc("role")]
    ordered = (rows.join(first, same, "left").select("id", "at", "role", "text", F.coalesce("is_new", F.lit(False)).alias("is_new"))
               .repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
               .withColumn("part", F.spark_partition_id()).select("part", "id", "at", "role", "text", "is_new").checkpoint())
    id_type = ordered.schema["id"].dataType.simpleString()
    shares = _shares(ordered, id_type, costs)

    fields = (f"id {id_type}, part int, first_turn long, last_turn long, n_turns long, "
              + ", ".join(f"{name} long" for name in _COUNTS) + ", audit string, repaired_sha256 string, lines binary")

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, conversation, own in _runs(batches):
            yield {"id": conversation, "part": part, **_repair(own, shares.get((part, conversation), _Share()), costs)}

    found = _map_rows(ordered, repairs, fields)
    if shares:
        found = found.checkpoint()
        cut = found.where("lines is not null").repartition("id").sortWithinPartitions("id", "part")
        found = found.where("lines is null").union(_map_rows(cut, _rejoined, fields))
    result = found.select(
        F.col("id").alias(id_col), F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0)).alias("gaps"),
        *_COUNTS, "audit", "repaired_sha256")
    if conversations is None:
        return result
    ids = conversations.select(F.col(id_col).alias("any_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(result, ids.any_id.eqNullSafe(result[id_col]), "left").select(
        F.col("any_id").alias(id_col), *(F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in result.columns[1:]))


def _map_rows(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], fields: str) -> DataFrame:
    """mapInArrow with a function that yields single rows."""
    arrow = to_arrow_schema(StructType.fromDDL(fields))

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(batches)
        while some := list(islice(found, 256)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return rows.mapInArrow(batched, fields)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, list[Turn]]]:
    """Part, id and turns of every conversation, or part of one, in a task's sorted rows."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (part, conversation), own in groupby(rows, lambda row: row[:2]):
        yield part, conversation, [Turn(*row[2:]) for row in own]


def _signs(turns: list[Turn]) -> tuple[str, list[str]]:
    faults = [fault_of(turn, before) for turn, before in zip(turns, [None, *turns])]
    return "".join(map(sign_of, turns, faults)), faults


def _repair(turns: list[Turn], share: _Share, costs: Costs) -> dict:
    """Counts and repair of a conversation, or of a task's part of it."""
    signs, faults = _signs(turns)
    table = edit_table(signs, share.is_last, costs, (share.start,))
    cost, audit = min(table[share.start, end] for end in (_ENDS if share.end is None else (share.end,)))
    initials = [share.initial_before] * (not share.is_first) + [turn.role[:1] for turn in turns]
    numbers = {turn.at for turn in turns} - {None}
    text = "\n".join(repaired_turns(turns, audit, share.start)).encode()
    whole = share.is_first and share.is_last
    return {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
        "n_turns": len(numbers - {share.turn_before}), **{name: faults.count(name) for name in _COUNTS[:3]},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256(text).hexdigest() if whole else None,
        "lines": None if whole else text}


def _shares(ordered: DataFrame, id_type: str, costs: Costs) -> dict[tuple[int, object], _Share]:
    """Where each part of a conversation that spreads over several tasks begins and ends.

    Only the first and the last conversation of a task can, so at most two
    small rows a task reach the driver.
    """
    edges = defaultdict(set)
    for row in ordered.groupBy("part").agg(F.min(F.struct("id")).alias("a"), F.max(F.struct("id")).alias("b")).collect():
        for edge in (row["a"]["id"], row["b"]["id"]):
            edges[edge].add(row["part"])
    spread = {conversation: max(parts) for conversation, parts in edges.items() if len(parts) > 1}
    if not spread:
        return {}
    fields = f"part int, id {id_type}, prices array<double>, ranks array<int>, initial string, turn long"

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, conversation, turns in _runs(batches):
            if conversation in spread:
                table = edit_table(_signs(turns)[0], part == spread[conversation], costs)
                places = {letters: i for i, letters in enumerate(sorted({letters for _, letters in table.values()}))}
                yield {"part": part, "id": conversation, "prices": [float(price) for price, _ in table.values()],
                       "ranks": [places[letters] for _, letters in table.values()],
                       "initial": turns[-1].role[:1], "turn": turns[-1].at}

    parts = defaultdict(list)
    for row in sorted(_map_rows(ordered, tables, fields).collect(), key=lambda row: row["part"]):
        parts[row["id"]].append(row)
    shares = {}
    for conversation, rows in parts.items():
        # Backwards, the cost from each last role to the end; forwards, the way that costs least.
        ahead, ways = [0 if state in _ENDS else inf for state in _STATES], []
        for row in reversed(rows):
            options = [[(row["prices"][4 * a + b] + ahead[b], row["ranks"][4 * a + b], b) for b in _STATES] for a in _STATES]
            ways.append([min(of)[2] for of in options])
            ahead = [min(of)[0] for of in options]
        state, before = START, None
        for row, way in zip(rows, reversed(ways)):
            shares[row["part"], conversation] = _Share(
                state, way[state], before is None, row is rows[-1], before["initial"] if before else "",
                before["turn"] if before else None)
            state, before = way[state], row
    return shares


def _rejoined(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Whole conversations from their sorted parts, whose lines are hashed one part at a time."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    for _, parts in groupby(rows, lambda row: row["id"]):
        digest, audit, total, is_begun = hashlib.sha256(), [], None, False
        for row in parts:
            if row["audit"].strip("D"):
                digest.update(b"\n" * is_begun + row["lines"])
                is_begun = True
            audit.append(row["audit"])
            if total is None:
                total = row
                continue
            for name in ("n_turns", *_COUNTS):
                total[name] += row[name]
            for name, choose in (("first_turn", min), ("last_turn", max)):
                total[name] = choose((x for x in (total[name], row[name]) if x is not None), default=None)
        yield {**total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(), "lines": None}
