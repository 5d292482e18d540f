"""Decisions on incoming orders, one by one and as a stream. Orders and debtors are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from creditguard.config import CreditPolicy
from creditguard.operators.orders import order_credit_check
from creditguard.streaming.order_stream import order_decisions, start_order_release_stream

ORDER = "order_id bigint, customer_id bigint, ordered_on date, value decimal(18,2)"
REPORT = "KdNr bigint, Total_Open decimal(28,2), Blocked int"


def test_orders_are_checked_one_after_another(spark):
    rng = random.Random(2)
    day = dt.date(2026, 1, 1)
    orders = [(k, rng.choice([None, 1, 1, 1, *range(2, 12)]), rng.choice([None, day, day + dt.timedelta(days=k % 9)]),
               rng.choice([None, Decimal(rng.randrange(1, 40000)) / 100])) for k in range(900)]
    report = [(k, Decimal(k * 100), int(k == 4)) for k in range(1, 9)]
    limits = {k: limit for k, limit in zip(range(1, 12), [5000, 0, 300, 9000, 410, 1000, 650, 1, 200])}
    found = {r.order_id: (r.KdNr, r.held, r.exposure) for r in order_credit_check(
        spark.createDataFrame(orders, ORDER), spark.createDataFrame(report, REPORT),
        spark.createDataFrame(list(limits.items()), "customer_id bigint, credit_limit bigint"), CreditPolicy()).collect()}
    exposure = {k: balance for k, balance, _ in report}
    expected = {}
    for order, debtor, _, value in sorted(orders, key=lambda o: (o[2] is None, o[2] or day, o[0])):
        if debtor is None:
            expected[order] = (None, False, None)
            continue
        then = exposure.get(debtor, Decimal(0)) + (value or 0)
        limit = limits.get(debtor, 0)
        held = debtor == 4 or (limit != 0 and round(float(then) / limit, 2) > 1.2)
        if not held:
            exposure[debtor] = then
        expected[order] = (debtor, held, exposure.get(debtor, Decimal(0)))
    assert found == expected
    assert {held for _, held, _ in found.values()} == {True, False}


def test_a_stopped_stream_goes_on_without_losing_or_repeating_orders(spark, scratch):
    report = spark.createDataFrame([(1, Decimal(5), 1), (2, Decimal(5), 0)], REPORT)
    for part in range(3):
        rows = [(part * 10 + k, [1, 2, 3, None][k % 4]) for k in range(10)]
        spark.createDataFrame(rows, "order_id bigint, customer_id bigint").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        orders = spark.readStream.schema("order_id bigint, customer_id bigint").option(
            "maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
        start_order_release_stream(orders, report, f"{scratch}/out").awaitTermination()
    found = order_decisions(spark, f"{scratch}/out").collect()
    assert sorted(r.order_id for r in found) == list(range(30))
    assert all(r.held == (r.KdNr == 1) for r in found)
