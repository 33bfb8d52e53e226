"""Repairs the structure of conversations at the least cost.

A training conversation is an optional system turn, then user and assistant in
turn.  Rows may be kept, given another role or deleted, and turns inserted.  The
cheapest repair is a lightest derivation: an item says how far the rows are
repaired and whose turn came last, a deduction leads to the next item for a
price, and Knuth's agenda finishes items in the order of their (cost, audit)
until it reaches the goal.

Long conversations are cut into blocks of neighbouring rows.  Each block is
solved for every state in which it can be entered, so that blocks run in
parallel, and the conversation is then derived from its blocks in the same way.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import materialize

BLOCK = 1024
START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
COMPLETE = (START, ASSISTANT)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "BDT."
SPACE = r"\x20\x09-\x0D"

Value = tuple[int, str]  # cost, and the initials of the edits: Delete, Insert, Keep, Rerole


def lightest(start: tuple, deductions: Callable[[tuple], Iterable[tuple[tuple, int, str]]], goals: set[tuple]) -> dict[tuple, Value]:
    """Least (cost, audit) of all goals that can be derived from `start`.

    `deductions` gives what follows from an item, with the cost and the edits
    to add.  A conclusion is never lighter than its premise, so an item is
    final when it leaves the agenda.
    """
    agenda, final, open_goals = [(0, "", start)], {}, set(goals)
    while agenda and open_goals:
        cost, audit, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit
        open_goals.discard(item)
        for conclusion, more, edits in deductions(item):
            if conclusion not in final:
                heapq.heappush(agenda, (cost + more, audit + edits, conclusion))
    return {goal: final[goal] for goal in goals if goal in final}


def repairs_of(initial: str, fault: str, state: int) -> Iterator[tuple[int, int, str]]:
    """What can be done with a row after `state`: the new state, cost and edit."""
    yield state, DELETE_COST, "D"
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if state in NEXT.get(initial, {}):
            yield NEXT[initial][state], extra, "K"
        for role in "ua":
            if state in NEXT[role]:
                yield NEXT[role][state], ROLE_COST + extra, "R"


@functools.lru_cache(100_000)
def block_repairs(initials: str, faults: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of the best repairs of neighbouring rows; many conversations share them."""
    n = len(initials)

    def deductions(item: tuple) -> Iterator[tuple]:
        row, state = item
        for role in "ua":
            if state in NEXT[role]:
                yield (row, NEXT[role][state]), INSERT_COST, "I"
        if row < n:
            for after, cost, edit in repairs_of(initials[row], faults[row], state):
                yield (row + 1, after), cost, edit

    return [(before, after, *value) for before in range(4) for (_, after), value in lightest((0, before), deductions, {(n, s) for s in range(4)}).items()]


def conversation_repair(blocks: list[list[tuple[int, int, int, str]]]) -> Value:
    """Cost and edits of the best repair of a whole conversation, from the repairs of its blocks."""
    n = len(blocks)

    def deductions(item: tuple) -> Iterator[tuple]:
        i, state = item
        if i < n:
            yield from (((i + 1, after), cost, edits) for before, after, cost, edits in blocks[i] if before == state)
        elif i == n and state in COMPLETE:
            yield (n + 1, START), 0, ""

    return lightest((0, START), deductions, {(n + 1, START)})[n + 1, START]


def replay(initials: str, edits: str, state: int) -> Iterator[tuple[int, str, str | None, int]]:
    """(row, edit, new role, state after it) for each edit; inserted turns have the number of the next row, kept and deleted ones no new role."""
    row = 0
    for edit in edits:
        role = None
        if edit in "RI":
            role = "assistant" if state == USER else "user"
            state = ASSISTANT if state == USER else USER
        elif edit == "K":
            state = NEXT[initials[row]][state]
        yield row, edit, role, state
        row += edit != "I"


def by_block(initials: list[str], audit: str) -> list[tuple[int, str]]:
    """For each block, the state before it and its part of the edits; turns inserted between two blocks go to the later one."""
    parts, at, state = [], 0, START
    for number, block in enumerate(initials, 1):
        begin, left = at, len(block)
        while left or number == len(initials) and at < len(audit):
            left -= audit[at] != "I"
            at += 1
        parts.append((state, audit[begin:at]))
        state = next((s for *_, s in reversed(list(replay(block, audit[begin:at], state)))), state)
    return parts


def in_order(rows: DataFrame) -> DataFrame:
    """Stores the rows with `place`, a number that rises by 1 from row to row of a conversation within a file, and marks blank and truncated ones."""
    last = F.regexp_extract("text", f"([^{SPACE}])[{SPACE}]*\\z", 1)
    fault = F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(~last.rlike("[.!?]"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise(" ")
    digest = F.md5(F.to_json(F.struct("role", "text")))
    keyed = rows.select("conv_id", "turn", "role", "text", initial.alias("initial"), fault.alias("fault"), digest.alias("digest"))
    keyed = keyed.withColumn("read", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "read"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("read")
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()))


def blocks_of(placed: DataFrame) -> DataFrame:
    """A row for each conversation and block of places: the first place, and the initials and faults of its rows in order."""
    rows = placed.select("conv_id", "place", "initial", "fault", "digest")
    repeated = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = rows.join(repeated, ["conv_id", "digest"], "left")
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    row = F.struct("place", "initial", fault.alias("fault"))
    grouped = judged.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))  # BLOCK at most
    return grouped.select("conv_id", F.col("rows.place")[0].alias("place"), F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"))


REPAIRED = "cost long, audit string, illegal long, blank long, duplicate long, truncated long, parts array<struct<place:long,initials:string,state:int,edits:string>>"


def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best repair of each conversation, given as its blocks."""
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(batch["conv_id"], batch["blocks"], strict=True):
            initials, faults = [b["initials"] for b in blocks], [b["faults"] for b in blocks]
            cost, audit = conversation_repair([block_repairs(*b) for b in zip(initials, faults, strict=True)])
            every, marks = "".join(initials), "".join(faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(every, every[1:], strict=False))
            parts = [(b["place"], b["initials"], *part) for b, part in zip(blocks, by_block(initials, audit), strict=True)]
            rows.append((conv_id, cost, audit, illegal, *(marks.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), parts))
        yield pd.DataFrame(rows, columns=["conv_id", "cost", "audit", "illegal", "blank", "duplicate", "truncated", "parts"])


def turns_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that remain, numbered by `part` and `step`; inserted ones have no place."""
    for batch in batches:
        rows = [
            (conv_id, place, step, edit, role, None if edit == "I" else place + row)
            for conv_id, place, initials, state, edits in batch.itertuples(index=False)
            for step, (row, edit, role, _) in enumerate(replay(initials, edits, state)) if edit != "D"
        ]
        yield pd.DataFrame(rows, columns=["conv_id", "part", "step", "edit", "new_role", "place"]).astype({"place": "Int64"})


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The state of every conversation in `rows` (conv_id, turn, role, text), and its repaired turns.

    Rows of a conversation go by turn (NULL first), those of one turn as they are
    read; other columns are ignored.  The first fault of a row counts: `blank` (NULL or white space
    only), `duplicate` (role and text seen earlier), `truncated` (the last
    character is not one of .!?).  Blank and duplicate rows must be deleted.
    The first result has, by conv_id, the number of each fault, `illegal` (rows
    that may not follow the one before), `gaps` (turn numbers missing between
    the first and the last), `cost` and `audit`, the initials of the edits; of
    equally cheap repairs the one that comes first in ASCII order is taken.
    The second has conv_id, part, step (in this order), edit, role and text of
    every turn that is kept or inserted.  No rows give no conversations.
    """
    placed = in_order(rows)
    blocks = F.array_sort(F.collect_list(F.struct("place", "initials", "faults")))
    kind = dict(placed.dtypes)["conv_id"]
    repairs = materialize(blocks_of(placed).groupBy("conv_id").agg(blocks.alias("blocks")).mapInPandas(solved, f"conv_id {kind}, {REPAIRED}"))
    turns = placed.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).cast("long").alias("gaps"))
    state = repairs.drop("parts").join(turns, "conv_id", "left").withColumn("gaps", F.coalesce("gaps", F.lit(0)))
    parts = repairs.select("conv_id", F.explode("parts").alias("p")).select("conv_id", "p.*")
    kept = parts.mapInPandas(turns_of, f"conv_id {kind}, part long, step int, edit string, new_role string, place long")
    texts = placed.select("place", "role", "text")
    repaired_turns = kept.join(texts, "place", "left").select(
        "conv_id", "part", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return state, repaired_turns
