"""Groups of debtors with names in common equal a union-find over made-up names."""

from __future__ import annotations

import random

from creditguard.config import RunSettings
from creditguard.operators.groups import debtor_groups
from creditguard.operators.report import credit_report

ITEM = "customer_id bigint, customer_name string, due_date date, amount decimal(18,2)"
LIMIT = "line_no bigint, customer_id bigint, credit_limit bigint"


def _groups(spark, names):
    """``{debtor: (group, debtors in it)}`` for (debtor, name) pairs."""
    items = spark.createDataFrame([(c, n) for c, n in names], "customer_id bigint, customer_name string").selectExpr(
        "*", "date'2026-01-01' AS due_date", "cast(10 AS decimal(18,2)) AS amount")
    report = credit_report(items, spark.createDataFrame([], LIMIT), RunSettings())
    rows = debtor_groups(items, report).collect()
    assert all(r.Blocked == 1 and r.group_blocked == r.group_debtors for r in rows)
    assert len({r.KdNr for r in rows}) == len(rows)
    return {r.KdNr: (r.group_id, r.group_debtors) for r in rows}


def _union_find(names):
    parent = {c: c for c, _ in names}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    first = {}
    for c, name in names:
        key = " ".join(name.split()).casefold() if name else ""
        if key:
            a, b = root(c), root(first.setdefault(key, c))
            parent[max(a, b)] = min(a, b)
    members = {}
    for c in parent:
        members.setdefault(root(c), []).append(c)
    return {c: (group, len(of)) for group, of in members.items() for c in of if len(of) > 1}


def test_groups_equal_a_union_find(spark):
    rng = random.Random(7)
    names = [(rng.randrange(400), rng.choice(["Firma {}", "FIRMA  {}", " firma {} ", "Firma {}"]).format(rng.randrange(260)))
             for _ in range(450)]
    names += [(900, None), (901, None), (902, "  "), (903, " ")]
    assert _groups(spark, names) == _union_find(names)


def test_a_chain_and_a_name_that_very_many_share(spark):
    chain = [(k, f"Kette {k + d}") for k in range(60) for d in (0, 1)]
    shared = [(1000 + k, "Straße GmbH" if k % 2 else "STRASSE gmbh") for k in range(5000)]
    found = _groups(spark, chain + shared)
    assert {found[k] for k in range(60)} == {(0, 60)}
    assert {found[1000 + k] for k in range(5000)} == {(1000, 5000)}


def test_no_shared_name_gives_no_group(spark):
    assert _groups(spark, [(1, "A"), (2, "B"), (3, None)]) == {}
