"""Properties of the report: order and partitioning never matter, parts equal the whole."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.functions.rounding import round2
from creditguard.operators import limits, measures, report
from creditguard.sources import tables
from creditguard.sources.tables import CREDIT_LIMITS, OPEN_ITEMS, SCHEMAS

SETTINGS = RunSettings()


def _sorted(df):
    return sorted(df.collect())


def test_report_ignores_order_and_partitioning(spark, sf0001):
    items = tables.open_items(spark, sf0001)
    lim = tables.credit_limits(spark, sf0001)
    base = _sorted(report.credit_report(items, lim, SETTINGS))
    shuffled = items.orderBy(F.rand(7)).repartition(13)
    assert _sorted(report.credit_report(shuffled, lim.repartition(5), SETTINGS)) == base


def test_report_shape_and_bounds(spark, sf001):
    r = report.credit_report(tables.open_items(spark, sf001), tables.credit_limits(spark, sf001), SETTINGS)
    customers = tables.open_items(spark, sf001).select("customer_id").distinct().count()
    assert r.count() == customers == r.select("KdNr").distinct().count()
    assert r.where("Total_Due < 0 OR Oldest_Invoice < 0").count() == 0
    assert r.where("Credit_Limit = 0").count() == 0


def test_report_equals_its_parts(spark, sf001):
    items, lim = tables.open_items(spark, sf001), tables.credit_limits(spark, sf001)
    whole = report.credit_report(items, lim, SETTINGS)
    parts = (measures.total_open(items)
             .join(measures.total_due(items, SETTINGS.today), "customer_id")
             .join(measures.due_share(items, SETTINGS.today), "customer_id")
             .join(measures.oldest_overdue_days(items, SETTINGS.today), "customer_id")
             .join(limits.credit_limit_exhaustion(items, lim), "customer_id")
             .join(limits.attach_credit_limit(items, lim), "customer_id"))
    joined = whole.join(parts.withColumnRenamed("customer_id", "KdNr"), "KdNr")
    for col in ["Total_Open", "Total_Due", "Due_In_Percent_Of_Total", "Oldest_Invoice",
                "Credit_Limit_Exhaustion", "Credit_Limit"]:
        assert joined.where(~whole[col].eqNullSafe(parts[col])).count() == 0, col
    assert joined.count() == whole.count()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_round2_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


def test_round2_pins_thresholds(spark):
    values = [0.305, 1.205, 0.125, 2.675, -0.001, 0.3, 1.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.3, 1.21, 0.12, 2.67, 0.0, 0.3, 1.2]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(-50000, 50000), st.integers(-60, 60)), min_size=1,
                max_size=60),
       st.lists(st.tuples(st.integers(1, 8), st.integers(0, 3000)), max_size=12))
def test_report_against_brute_force(spark, items, limit_lines):
    """A direct Python computation of the report on random small inputs (odd rows:
    zero and negative amounts, repeated rows, debtors without limits)."""
    today = SETTINGS.today
    rows = [(i, "X", c, None, None, today + dt.timedelta(days=d), Decimal(a) / 100, dt.datetime(2026, 1, 1))
            for i, (c, a, d) in enumerate(items)]
    random.Random(1).shuffle(rows)
    lim_rows = [(n, c, v, None) for n, (c, v) in enumerate(limit_lines)]
    df = spark.createDataFrame(rows, SCHEMAS[OPEN_ITEMS])
    lf = spark.createDataFrame(lim_rows, SCHEMAS[CREDIT_LIMITS])
    got = {r.KdNr: r for r in report.credit_report(df, lf, SETTINGS).collect()}
    latest = {}
    for n, c, v, _ in sorted(lim_rows):
        latest[c] = v
    for c in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == c]
        total = sum(r[6] for r in mine)
        due = sum(r[6] for r in mine if r[6] >= 0 and r[5] <= today)
        share = None if total == 0 else round(float(due) / float(total), 2) + 0.0
        positives = [r[5] for r in mine if r[6] > 0]
        days = max((today - min(positives)).days, 0) if positives else 0
        lim = latest.get(c)
        exhaustion = -10.0 if not lim else round(float(total) / float(lim), 2) + 0.0
        blocked = int(exhaustion > 1.2 or (days > 30 and share is not None and share > 0.3))
        r = got[c]
        assert (r.Total_Open, r.Total_Due, r.Due_In_Percent_Of_Total, r.Oldest_Invoice) == (total, due, share, days)
        assert (r.Credit_Limit_Exhaustion, r.Credit_Limit, r.Blocked) == (exhaustion, lim or -10, blocked)
    assert len(got) == len({r[2] for r in rows})


def test_previous_row_with_a_key_spanning_partitions(spark):
    """A debtor holding most lines is split over several range partitions; the
    previous row must still be the one just before in line order."""
    import random as rnd

    gen = rnd.Random(3)
    rows = [(n, 7, gen.choice([0, 100, 200]), None) for n in range(1, 3001)]
    rows += [(5000 + n, c, gen.choice([1, 2]), None) for n, c in enumerate([1, 2, 3, 9, 9, 9, 12] * 20)]
    gen.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMAS[CREDIT_LIMITS])
    got = sorted((r.customer_id, r.line_no, r.previous_limit, r.credit_limit)
                 for r in limits.limit_change_history(df, partitions=16).collect())
    expected, last = [], {}
    for line_no, c, v, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if c not in last or last[c] != v:
            expected.append((c, line_no, last.get(c), v))
        last[c] = v
    assert got == sorted(expected)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]), st.integers(-3, 3)), min_size=1,
                max_size=300),
       st.integers(1, 40))
def test_with_previous_against_brute_force(spark, pairs, partitions):
    """Random keys (one of them hot) and partition counts, more than rows included."""
    rows = [(n, key, value) for n, (key, value) in enumerate(pairs)]
    random.Random(partitions).shuffle(rows)
    df = spark.createDataFrame(rows, "o bigint, k bigint, v bigint")
    got = {(r.k, r.o): r.previous_v for r in limits.with_previous(df, "k", "o", "v", partitions).collect()}
    expected, last = {}, {}
    for o, k, v in sorted(rows):
        expected[(k, o)] = last.get(k)
        last[k] = v
    assert got == expected
