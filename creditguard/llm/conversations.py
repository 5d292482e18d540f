"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by one or more pairs of
a user and an assistant turn. Rows go missing, arrive twice, lose their text or their role. The
cheapest edits that put this right are found by dynamic programming over the sorted rows: keep a
row, give it the role that is due, delete it, or insert an empty turn.

Rows are partitioned by conversation and sorted by turn, and each task reads its partition as a
stream. All that it keeps of a conversation is the best way to each of four states, and one byte
for each state and row to trace the way back, which goes to disk for very long conversations.
Texts stay out of this pass. A second one, sorted alike, applies the edits to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditguard.llm.storage import share_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEPT_IN_MEMORY = 1 << 22

# What the rows so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER_ROLE = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL_NEIGHBOURS = {("s", "u"), ("u", "a"), ("a", "u")}
DUE = {NOTHING: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
# Turns to insert after the last row, by the state it leaves.
MISSING_AT_END = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
EDITS = [inserted * "I" + edit for inserted in range(3) for edit in "DKR"]

PLAN = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "conversation string, place long, role string, text string"


@lru_cache(maxsize=None)
def _ways(initial: str, fault: int) -> list[tuple[int, int, int, int]]:
    """Every way over one row: state before, number of the edits in ``EDITS``, state after, cost."""
    found = []
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in range(4):
        state = before
        for inserted in range(3):
            cost = inserted * INSERT_COST
            found.append((before, inserted * 3, state, cost + DELETE_COST))
            if fault not in (BLANK, DUPLICATE):
                if (state, initial) in AFTER_ROLE:
                    found.append((before, inserted * 3 + 1, AFTER_ROLE[state, initial], cost + extra))
                found.append((before, inserted * 3 + 2, DUE[state][0], cost + REROLE_COST + extra))
            state = DUE[state][0]
    return found


@lru_cache(maxsize=1 << 16)
def _step(initial: str, fault: int, reached: tuple) -> tuple[tuple, int, bytes]:
    """Take one more row. ``reached`` lists the states in the order of their edits so far, each with
    its cost above the cheapest one.

    Returns the new list, by how much the cheapest cost grew, and for each new state where it came
    from. Edits of equal cost are compared as texts: two lists of edits over the same rows that
    both end with a row's own edit differ before either ends, so their order never changes.
    """
    rank = {state: (place, cost) for place, (state, cost) in enumerate(reached)}
    best = {}
    for before, edit, after, cost in _ways(initial, fault):
        if before in rank:
            place, so_far = rank[before]
            way = (so_far + cost, place, EDITS[edit], before * len(EDITS) + edit)
            best[after] = min(best.get(after, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda state: best[state][1:3])
    return (tuple((state, best[state][0] - least) for state in order), least,
            bytes(best[state][3] if state in best else 255 for state in range(4)))


class _Conversation:
    """The repair of one conversation, row by row."""

    def __init__(self):
        self.reached, self.cost, self.rows = ((NOTHING, 0),), 0, 0
        self.came_from = SpooledTemporaryFile(max_size=KEPT_IN_MEMORY)
        self.faults, self.illegal, self.last_initial = [0, 0, 0, 0], 0, None
        self.first_turn, self.last_turn, self.turns = None, None, 0

    def add(self, has_turn: bool, turn: int, initial: str, fault: int) -> None:
        if has_turn and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += self.last_initial is not None and (self.last_initial, initial) not in LEGAL_NEIGHBOURS
        self.last_initial = initial
        self.reached, more, pointers = _step(initial, fault, self.reached)
        self.cost, self.rows = self.cost + more, self.rows + 1
        self.came_from.write(pointers)

    def plan(self) -> tuple:
        more, _, state = min((cost + MISSING_AT_END[state] * INSERT_COST, place, state)
                             for place, (state, cost) in enumerate(self.reached))
        edits, row, block = ["I" * MISSING_AT_END[state]], self.rows, 1 << 16
        while row:
            first = max(0, row - block)
            self.came_from.seek(first * 4)
            pointers = self.came_from.read((row - first) * 4)
            for place in range(row - first - 1, -1, -1):
                state, edit = divmod(pointers[place * 4 + state], len(EDITS))
                edits.append(EDITS[edit])
            row = first
        self.came_from.close()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return gaps, *self.faults[1:], self.illegal, self.cost + more, "".join(reversed(edits))


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A plan for each conversation of a sorted partition."""
    names = [field.split()[0] for field in PLAN.split(", ")]
    current, name = None, None
    for batch in batches:
        plans = []
        for key, *row in zip(*[batch[c] for c in ("conversation", "has_turn", "turn", "initial", "fault")]):
            if current is None or key != name:
                if current:
                    plans.append((name, *current.plan()))
                current, name = _Conversation(), key
            current.add(*row)
        yield pd.DataFrame(plans, columns=names)
    if current:
        yield pd.DataFrame([(name, *current.plan())], columns=names)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns of a sorted partition, in which each conversation's edits come first."""
    audit, at, state, place, name, turns = "", 0, NOTHING, 0, None, []

    def put(role: str, text: str, after: int) -> None:
        nonlocal state, place
        turns.append((name, place, role, text))
        state, place = after, place + 1

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            put(DUE[state][1], "", DUE[state][0])
            at += 1

    names = [field.split()[0] for field in TURN.split(", ")]
    for batch in batches:
        for key, edits, role, text in zip(batch["conversation"], batch["audit"], batch["role"], batch["text"]):
            if edits is not None:
                insert()
                audit, at, state, place, name = edits, 0, NOTHING, 0, key
                continue
            insert()
            if audit[at] == "K":
                put(role, text, AFTER_ROLE[state, role[:1]])
            elif audit[at] == "R":
                put(DUE[state][1], text, DUE[state][0])
            at += 1
        yield pd.DataFrame(turns, columns=names)
        turns.clear()
    insert()
    yield pd.DataFrame(turns, columns=names)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of ``role:text`` of each conversation's turns, one to a line."""
    digest, name = None, None
    for batch in batches:
        found = []
        for key, place, role, text in zip(batch["conversation"], batch["place"], batch["role"], batch["text"]):
            if place == 0:
                if digest:
                    found.append((name, digest.hexdigest()))
                digest, name = hashlib.sha256(), key
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pd.DataFrame(found, columns=["conversation", "digest"])
    if digest:
        yield pd.DataFrame([(name, digest.hexdigest())], columns=["conversation", "digest"])


def _turns(rows: DataFrame, *others: Column) -> DataFrame:
    """The rows with what puts them in order; of equal turns, role and text decide."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select(
        F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.substring(text, 1, 32).alias("begin"),
        F.md5(text).alias("text_key"), *others)


ORDER = ["conversation", "turn", "role", "begin", "text_key"]


def planned_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``): its faults, the
    cost of the cheapest repair and ``audit``, the edits in order: K(eep), R(erole), D(elete), I(nsert).

    A null role or text counts as one space. Rows without a turn come first, and all rows without
    a ``conv_id`` are one conversation. Blank rows and copies of earlier ones (same role and text)
    are always deleted; a text that doesn't end with a full stop, question or exclamation mark
    is kept at a cost. Of equally cheap repairs the first in the order of letters is taken.
    """
    share_package(rows.sparkSession)
    end = F.right(F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(WHITE_SPACE)), F.lit(1))
    turns = _turns(rows, end.alias("end")).repartition("conversation")
    # The copies of a text in a conversation are numbered within the same partition.
    number = "row_number() over (partition by conversation, role, text_key order by turn)"
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("number") > 1, DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    turns = turns.withColumn("number", F.expr(number)).select(
        *ORDER, "number", F.col("turn").isNotNull().alias("has_turn"), F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    ordered = turns.sortWithinPartitions(*ORDER, "number").select(
        "conversation", "has_turn", F.coalesce("turn", F.lit(0)).alias("turn"), "initial", "fault")
    return ordered.mapInPandas(_plan, PLAN)


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its plan: ``conversation``, ``place`` (from 0),
    ``role`` and ``text``. They are in order within each partition."""
    turns = _turns(rows, F.lit(None).cast("string").alias("audit"), F.coalesce("text", F.lit(" ")).alias("text"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               (("turn", "long"), ("role", "string"), ("begin", "string"), ("text_key", "string"))]
    edits = plans.select("conversation", *nothing, "audit", F.lit(None).cast("string").alias("text"))
    ordered = edits.union(turns).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("audit").isNull(), *ORDER[1:])
    return ordered.select("conversation", "audit", "role", "text").mapInPandas(_repair, TURN)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan and the SHA-256 of the repaired turns for every ``conv_id`` of ``conversations``, also for
    those without rows. Further columns of ``rows`` are ignored."""
    plans = planned_repairs(rows)
    digests = repaired_turns(rows, plans).mapInPandas(_digest, "conversation string, digest string")
    known = conversations.select("conv_id").distinct().withColumn("conversation", F.col("conv_id").cast("string"))
    found = plans.join(digests.withColumnRenamed("conversation", "repaired"),
                       F.col("conversation").eqNullSafe(F.col("repaired")), "left").withColumnRenamed("conversation", "planned")
    joined = known.join(found, F.col("conversation").eqNullSafe(F.col("planned")), "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
