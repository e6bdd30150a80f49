"""Conversation repair: the cheapest edits that make a damaged dialogue well formed.

A well-formed conversation is empty, or an optional system turn and then user
and assistant turns in turn, the assistant's last. Each turn is kept, given
another role or deleted, and empty turns can be inserted, each at a cost.

The cheapest edits are found by depth-first branch and bound: an explicit stack
of partial repairs, a lower bound of what the turns still ahead cost, the best
repair so far as (cost, audit), and for each place and role a table of the best
way to it, which drops every worse one. Search ends when the stack is empty, so
the result is proved.

Turns are searched in blocks of at most ``BLOCK`` neighbours, for every role that
can come before and after a block; a short pass over a conversation's blocks then
picks the best chain. So a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import staged
from postpulse.llm.words import slices

BLOCK = 256

RETITLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: First faults of a turn, by code.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

_WHITE = " \t\n\x0b\x0c\r"
# What stands before a turn: nothing, or the initial of the last role.
_START, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"
_STATES = (_START, _SYSTEM, _USER, _ASSISTANT)
_MAY_FOLLOW = {_START: "su", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_TITLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}

_LEG = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])


def _insert(state: str) -> str:
    return _MAY_FOLLOW[state][-1]


@lru_cache(1024)
def _edits(state: str, initial: str, fault: int) -> tuple[tuple[str, int, str], ...]:
    """(edit, cost, role after it) of each edit that takes a turn, in the edits' ASCII order."""
    delete = ("D", DELETE_COST, state)
    if fault in (BLANK, DUPLICATE):
        return (delete,)
    extra = TRUNCATED_COST * (fault == TRUNCATED)
    retitle = ("R", RETITLE_COST + extra, _insert(state))
    if initial and initial in _MAY_FOLLOW[state]:
        return delete, ("K", extra, initial), retitle
    return delete, retitle


def _bounds(turns: Sequence[tuple[str, int]], after: str) -> list[dict[str, float]]:
    """For each place and role before it, the least that the turns from there on can cost."""
    ahead = {s: 0.0 if s == after else inf for s in _STATES}
    bounds = [ahead]
    for initial, fault in reversed(turns):
        taken = {s: min(cost + ahead[to] for _, cost, to in _edits(s, initial, fault)) for s in _STATES}
        once = {s: min(taken[s], INSERT_COST + taken[_insert(s)]) for s in _STATES}
        ahead = {s: min(taken[s], INSERT_COST + once[_insert(s)]) for s in _STATES}
        bounds.append(ahead)
    return bounds[::-1]


def cheapest(turns: Sequence[tuple[str, int]], before: str, bounds: list[dict[str, float]]) -> tuple[int, str] | None:
    """The least (cost, audit) that takes (initial, fault) turns from one role to the role the bounds are for."""
    if bounds[0][before] == inf:
        return None
    best: tuple[float, str] = (inf, "")
    reached: dict[tuple[int, str], tuple[float, str]] = {}
    stack = [(0, before, 0, "")]
    while stack:
        place, state, cost, audit = stack.pop()
        least = cost + bounds[place][state]
        if least > best[0] or (least == best[0] and audit > best[1][: len(audit)]) or least == inf:
            continue
        if reached.get((place, state), (inf, "")) <= (cost, audit):
            continue
        reached[place, state] = (cost, audit)
        if place == len(turns):
            best = min(best, (cost, audit))
            continue
        onward = [(place + 1, to, cost + more, audit + edit) for edit, more, to in _edits(state, *turns[place])]
        onward.insert(1, (place, _insert(state), cost + INSERT_COST, audit + "I"))
        stack.extend(reversed(onward))
    return int(best[0]), best[1]


@lru_cache(4096)
def _legs(turns: tuple[tuple[str, int], ...]) -> list[dict]:
    """A block's best edits for every pair of roles around it; many conversations share their roles and faults."""
    legs = []
    for after in _STATES:
        bounds = _bounds(turns, after)
        for before in _STATES:
            if found := cheapest(turns, before, bounds):
                legs.append({"before": before, "after": after, "cost": found[0], "audit": found[1]})
    return legs


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            initials = [t["initial"] for t in row["turns"]]
            legs = _legs(tuple((t["initial"], t["fault"]) for t in row["turns"]))
            illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False))
            rows.append({"conv_id": row["conv_id"], "first": row["first"], "head": initials[0], "tail": initials[-1],
                         "illegal": illegal, "legs": legs})
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS)


_BLOCKS = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("head", pa.string()), ("tail", pa.string()),
                     ("illegal", pa.int64()), ("legs", pa.list_(_LEG))])
_BLOCKS_DDL = ("conv_id long, first long, head string, tail string, illegal long, "
               "legs array<struct<before:string,after:string,cost:long,audit:string>>")


def chained(blocks: list[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost of a conversation, and each block's (role before it, audit) that give it."""
    ending = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
    ahead = [{s: float(INSERT_COST * len(end)) for s, end in ending.items()}]
    for legs in reversed(blocks):
        costs = dict.fromkeys(_STATES, inf)
        for leg in legs:
            costs[leg["before"]] = min(costs[leg["before"]], leg["cost"] + ahead[-1][leg["after"]])
        ahead.append(costs)
    ahead.reverse()
    state, path = _START, []
    for legs, here, there in zip(blocks, ahead, ahead[1:], strict=False):
        # every audit of a block ends with the edit of its last turn, so none is the beginning of another
        leg = min((x for x in legs if x["before"] == state and x["cost"] + there[x["after"]] == here[state]), key=lambda x: x["audit"])
        path.append((state, leg["audit"]))
        state = leg["after"]
    if path:
        path[-1] = (path[-1][0], path[-1][1] + ending[state])
    return int(ahead[0][_START]), path


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            blocks = sorted(row["blocks"], key=lambda b: b["first"])
            cost, path = chained([b["legs"] for b in blocks])
            joints = sum(a["tail"] + b["head"] not in _LEGAL_PAIRS for a, b in zip(blocks, blocks[1:], strict=False))
            rows.append({
                "conv_id": row["conv_id"], "cost": cost, "audit": "".join(audit for _, audit in path),
                "illegal": joints + sum(b["illegal"] for b in blocks),
                "plan": [{"first": b["first"], "before": s, "audit": a} for b, (s, a) in zip(blocks, path, strict=True)],
            })
        yield pa.RecordBatch.from_pylist(rows, _REPAIRS)


_STEP = pa.struct([("first", pa.int64()), ("before", pa.string()), ("audit", pa.string())])
_REPAIRS = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("plan", pa.list_(_STEP))])
_REPAIRS_DDL = "conv_id long, cost long, audit string, illegal long, plan array<struct<first:long,before:string,audit:string>>"


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a block's edits leave: the turn each belongs to, and its role where it is not the turn's own."""
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            place, state, inserted = row["first"], row["before"], []
            for edit in row["audit"]:
                if edit in "IR":
                    state = _insert(state)
                if edit == "I":
                    inserted.append(state)
                    continue
                rows += ({"place": place, "part": i, "title": _TITLES[s], "own": False} for i, s in enumerate(inserted))
                if edit == "R":
                    rows.append({"place": place, "part": len(inserted), "title": _TITLES[state], "own": True})
                elif edit == "K":
                    rows.append({"place": place, "part": len(inserted), "title": None, "own": True})
                    state = row["initials"][place - row["first"]]
                place, inserted = place + 1, []
            # inserted behind the conversation's last turn
            rows += ({"place": place - 1, "part": 3 + i, "title": _TITLES[s], "own": False} for i, s in enumerate(inserted))
        yield pa.RecordBatch.from_pylist(rows, _PARTS)


_PARTS = pa.schema([("place", pa.int64()), ("part", pa.int32()), ("title", pa.string()), ("own", pa.bool_())])
_PARTS_DDL = "place long, part int, title string, own boolean"


def _fault(text: Column, copy: Column) -> Column:
    end = F.rtrim(text, F.lit(_WHITE))
    return (
        F.when(end == "", BLANK).when(copy, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


class Repair:
    """The repair of a table of conversations (conv_id, turn, role, text).

    ``report()`` has a row for each conversation: turn numbers missing between the
    least and the greatest (``gaps``), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbouring roles that may not follow each
    other (``illegal``), the least ``cost`` and its ``audit``, one letter an edit:
    Delete, Insert, Keep, Rename the role; equal costs take the ASCII-least audit.
    ``turns()`` has the repaired turns in order: conv_id, place, part, role, text.

    Turns go by number, null first, equal numbers by role and text. Null roles and
    texts are empty, so such turns are blank or need a role. Repeated rows are
    repeated turns. A null conv_id is a conversation of its own. Other columns are
    left out.
    """

    def __init__(self, conversations: DataFrame):
        text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
        turns = conversations.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text")
        )
        ordered = turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(
            "conv_id", "turn", "role", "text"
        )
        whole = F.concat_ws(":", F.col("conv_id"), F.length("role"), "role", "text")
        # numbers grow along the order and have no gap within a partition
        self._turns = staged(
            ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("copy_of", F.sha2(whole, 256)), "turns"
        )
        first = self._turns.groupBy("copy_of").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1")
        marked = self._turns.join(staged(first.drop("n"), "repeated-turns"), "copy_of", "left")
        self._codes = staged(
            marked.select(
                "conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
                _fault(F.col("text"), F.coalesce(F.col("place") > F.col("first_place"), F.lit(False))).alias("fault"),
            ),
            "turn-faults",
        )
        by_place = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
        # a fixed number of partitions: the rows are few bytes but much work, so none may be merged
        tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        in_blocks = self._codes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition(tasks, "conv_id", "block")
        self._blocks = in_blocks.groupBy("conv_id", "block").agg(F.min("place").alias("first"), by_place.alias("turns"))
        searched = self._blocks.select("conv_id", "first", "turns").mapInArrow(_search, _BLOCKS_DDL)
        whole_conversations = searched.groupBy("conv_id").agg(
            F.collect_list(F.struct("first", "head", "tail", "illegal", "legs")).alias("blocks")
        )
        self._repairs = staged(whole_conversations.mapInArrow(_chain, _REPAIRS_DDL), "turn-repairs")

    def report(self) -> DataFrame:
        gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        counts = self._codes.groupBy("conv_id").agg(
            F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.col("fault") == code).alias(name)
              for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        )
        costs = self._repairs.select(F.col("conv_id").alias("repaired_id"), "illegal", "cost", "audit")
        return counts.join(costs, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")

    def turns(self) -> DataFrame:
        steps = self._repairs.select(F.inline("plan"))
        initials = self._blocks.select("first", F.col("turns.initial").alias("initials"))
        parts = steps.join(initials, "first").select("first", "before", "audit", "initials").mapInArrow(_apply, _PARTS_DDL)
        return self._turns.join(parts, "place").select(
            "conv_id", "place", "part", F.coalesce("title", "role").alias("role"), F.when(F.col("own"), F.col("text")).otherwise("").alias("text")
        )
