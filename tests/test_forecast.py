"""The forecast equals the report rerun day by day; payments release a debtor no sooner than stated."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from creditguard.config import RunSettings
from creditguard.operators.forecast import block_forecast, release_payments
from creditguard.operators.report import credit_report

NOON = dt.datetime(2026, 6, 30, 12)
ITEM = "item_id bigint, customer_id bigint, due_date date, amount decimal(18,2)"
LIMIT = "line_no bigint, customer_id bigint, credit_limit bigint"


def _made_up_items(spark, seed, copies=False):
    rng = random.Random(seed)
    rows = []
    for item in range(260):
        row = (item, rng.randrange(40), dt.date(2026, 6, 30) + dt.timedelta(days=rng.randrange(-60, 50)),
               Decimal(rng.choice([-300, -50, 0, 40, 100, 305, 695])))
        rows += [row] * (2 if copies and rng.random() < 0.1 else 1)
    limits = [(k, k, rng.choice([0, 500, 2000, 100000])) for k in range(0, 40, 2)]
    return rows, spark.createDataFrame(rows, ITEM), spark.createDataFrame(limits, LIMIT)


def test_forecast_equals_the_report_of_each_day(spark):
    _, items, limits = _made_up_items(spark, 5, copies=True)
    items, limits = items.cache(), limits.cache()
    found = {r.KdNr: tuple(r)[1:] for r in block_forecast(items, limits, RunSettings(as_of=NOON)).collect()}
    open_now = {r.KdNr for r in credit_report(items, limits, RunSettings(as_of=NOON)).where("Blocked = 0").collect()}
    expected = {}
    for days in range(1, 95):
        day = NOON + dt.timedelta(days=days)
        for r in credit_report(items, limits, RunSettings(as_of=day)).where("Blocked = 1").collect():
            if r.KdNr in open_now and r.KdNr not in expected:
                expected[r.KdNr] = (day.date(), r.Due_In_Percent_Of_Total, r.Oldest_Invoice, r.Total_Open, r.Total_Due)
    assert found == expected and len(found) > 5


def test_payments_release_at_the_first_chance(spark):
    rows, items, limits = _made_up_items(spark, 11, copies=True)
    settings = RunSettings(as_of=NOON)
    report = credit_report(items, limits, settings).cache()
    found = {r.KdNr: r for r in release_payments(items, limits, report, settings).collect()}
    blocked = {r.KdNr for r in report.where("Blocked = 1").collect()}
    assert found and set(found) <= blocked
    for debtor in blocked:
        queue = sorted({(r[2], r[0], r[3]) for r in rows if r[1] == debtor and r[3] > 0})
        state, paid = 1, 0
        left = [r for r in rows if r[1] == debtor]
        # Only the steps around the stated release are rerun.
        steps = [found[debtor].invoices_to_pay - 1, found[debtor].invoices_to_pay] if debtor in found else [len(queue)]
        for paid in steps:
            gone = {item for _, item, _ in queue[:paid]}
            left = [r for r in rows if r[1] == debtor and r[0] not in gone]
            after = credit_report(spark.createDataFrame(left, ITEM), limits, settings).collect()
            state = after[0].Blocked if after else 0
            assert state == (0 if debtor in found and paid == found[debtor].invoices_to_pay else 1)
        if debtor in found:
            assert found[debtor].last_item_id == queue[paid - 1][1]
            assert found[debtor].amount_to_pay == sum(amount for _, _, amount in queue[:paid])
            assert found[debtor].open_after == sum(r[3] for r in left)
