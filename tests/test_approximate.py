"""Approximate and Unicode-aware queries, checked against direct computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import portfolio, report
from creditguard.sources import tables
from creditguard.sources.tables import OPEN_ITEMS, SCHEMAS


def test_quantiles_within_rank_tolerance(spark, sf001):
    rows = report.credit_report(tables.open_items(spark, sf001), tables.credit_limits(spark, sf001), RunSettings())
    values = sorted(r[0] for r in rows.select("Oldest_Invoice").collect())
    n = len(values)
    got = portfolio.overdue_days_quantiles(rows).collect()[0]
    assert got.customers == n
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n, (q, v)


def test_distinct_debtors_within_five_percent(spark, sf001):
    items = tables.open_items(spark, sf001)
    exact = {r.ledger: r.n for r in items.groupBy("ledger").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.ledger: r.debtors for r in portfolio.distinct_debtors_by_ledger(items).collect()}
    assert set(approx) == set(exact)
    for ledger, n in exact.items():
        assert abs(approx[ledger] - n) <= 0.05 * n, ledger


def _brute_force_conflicts(rows):
    names = {}
    for customer_id, name in rows:
        if name is not None:
            names.setdefault(customer_id, set()).add(" ".join(name.split()).casefold())
    return {c: len(v) for c, v in names.items() if len(v) >= 2}


def test_name_conflicts_match_brute_force(spark, sf001):
    items = tables.open_items(spark, sf001)
    got = {r.customer_id: r.distinct_names for r in portfolio.customer_name_conflicts(items).collect()}
    rows = [(r.customer_id, r.customer_name) for r in items.select("customer_id", "customer_name").collect()]
    assert got == _brute_force_conflicts(rows)


def test_name_conflicts_ignore_case_and_spacing(spark):
    # Made-up debtor names for the test.
    names = [(1, "Straße AG"), (1, "  STRASSE   ag "), (1, None), (2, "Alpha"), (2, "Beta"), (2, "beta"),
             (3, ""), (3, "   "), (3, "x")]
    rows = [(i, "DE01", c, n, None, None, 1, None) for i, (c, n) in enumerate(names)]
    df = spark.createDataFrame(rows, SCHEMAS[OPEN_ITEMS].replace("amount decimal(18,2)", "amount int"))
    got = {r.customer_id: r.distinct_names for r in portfolio.customer_name_conflicts(df).collect()}
    assert got == {2: 2, 3: 2}


def test_normalised_names_equal_python_casefold(spark):
    # Made-up names with every kind of white space Python recognises and awkward letters.
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
    names = [f"{spaces}Straße{s}AG{spaces}" for s in spaces] + [
        "STRASSE  AG", "STRAẞE AG", "ﬁrma", "ΣΊΣΥΦΟΣ", "İstanbul",
        "", "   ", "x​y", "Müller　und  Söhne"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(portfolio.normalise_name(F.col("name"))).collect()]
    assert got == [" ".join(n.split()).casefold() for n in names]


def test_name_conflicts_plan_stays_in_the_jvm(spark, sf001):
    df = portfolio.customer_name_conflicts(tables.open_items(spark, sf001))
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
