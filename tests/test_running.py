"""Running totals over groups that span many ranges."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from creditguard.operators.running import with_running_totals


def test_totals_of_a_large_group_are_carried_over_ranges(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.7 else rng.randrange(2, 30), k, rng.randrange(-5, 50)) for k in range(3000)]
    df = spark.createDataFrame(rows, "debtor int, place int, amount int")
    found = with_running_totals(df, ["debtor"], [F.col("place").desc()],
                                {"rank": F.lit(1), "total": F.col("amount")}, partitions=13)
    got = {(r.debtor, r.place): (r["rank"], r.total) for r in found.collect()}
    expected = {}
    for debtor in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == debtor), key=lambda r: -r[1])
        for rank, (row, total) in enumerate(zip(own, accumulate(r[2] for r in own)), 1):
            expected[row[:2]] = (rank, total)
    assert got == expected


def test_one_total_over_all_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    found = with_running_totals(df, [], [F.col("n")], {"total": F.col("n")}, partitions=7).collect()
    assert {r.n: r.total for r in found} == {n: n * (n + 1) // 2 for n in range(100)}
