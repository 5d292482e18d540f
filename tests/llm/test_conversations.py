"""Repaired conversations against a search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from creditguard.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"
ROLE = {"s": "system", "u": "user", "a": "assistant"}


def _cheapest(rows):
    """All edits in the order of cost and letters, until some give a legal conversation."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, turns = heapq.heappop(queue)
        roles = "".join((role or "x")[0] for role, _ in turns)
        if not re.fullmatch("s?(u(au)*a?)?", roles):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, turns
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, turns))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*turns, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, (*turns, (other, text))))


def _expected(rows):
    rows = [(turn, *[" " if value is None else value for value in row]) for turn, *row in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for role, _, _ in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, repaired = _cheapest(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, edits, digest)


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "Yes.\n", "Ж. "]
    given = {}
    for conv in range(250):
        given[conv] = [(rng.choice([None, *range(7)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                        rng.choice(texts[:3] * 2 + texts)) for _ in range(rng.randrange(0, 7))]
    rows = [(conv, *row, "clash", "clash") for conv, turns in given.items() for row in turns]
    ids = spark.createDataFrame([(conv,) for conv in given], "conv_id long")
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert len(found) == len(given)
    for row in found:
        assert tuple(row)[1:] == _expected(given[row.conv_id]), (row, given[row.conv_id])


def test_no_rows_and_rows_without_a_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(empty, empty).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "", ""), (None, 2, "assistant", "Hello.", "", "")], SCHEMA)
    assert [(r.conv_id, r.cost, r.audit) for r in conversations.repair_report(rows, rows).collect()] == [(None, 0, "KK")]


@pytest.mark.parametrize("kept", [64, 1 << 22])
def test_a_giant_conversation_goes_through_many_batches(spark, monkeypatch, kept):
    monkeypatch.setattr(conversations, "KEPT_IN_MEMORY", kept)
    rows = spark.range(30_001).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        plan = conversations.planned_repairs(rows).first()
        turns = conversations.repaired_turns(rows, conversations.planned_repairs(rows)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (plan.cost, plan.audit, plan.gaps) == (3, "K" * 30_001 + "I", 0)
    assert [t.place for t in turns] == list(range(30_002)) and turns[-1].role == "assistant" and turns[-1].text == ""
