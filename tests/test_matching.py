"""Cleared credit notes, invoices issued twice, invoices despite a block, and reconciled balances."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditguard.operators import clean, exports, history, matching, portfolio
from creditguard.plans import jobs
from creditguard.sources import tables

ITEM = ("item_id bigint, ledger string, customer_id bigint, invoice_date date, due_date date, amount decimal(18,2)")


def _items(spark, rows):
    return spark.createDataFrame([(i, "L", c, day, day, Decimal(a)) for i, c, day, a in rows], ITEM)


def test_clearing_changes_no_balance_and_uses_no_item_twice(spark, sf001, scratch):
    pairs = jobs.clear_credit_notes(spark, sf001, scratch).collect()
    used = Counter(item for p in pairs for item in (p.invoice_id, p.credit_note_id))
    assert pairs and max(used.values()) == 1
    once = tables.open_items(spark, sf001).dropDuplicates(["item_id"])
    left = spark.read.parquet(f"{scratch}/open_items")
    assert left.count() == once.count() - 2 * len(pairs)
    balance = [{r[0]: r[1] for r in rows.groupBy("customer_id").agg(F.sum("amount")).collect() if r[1]}
               for rows in (once, left)]
    assert balance[0] == balance[1]


def test_one_debtor_with_one_amount_only(spark):
    day = dt.date(2026, 1, 1)
    rows = [(k, 1, day + dt.timedelta(days=k % 7), "9.90" if k % 3 else "-9.90") for k in range(3000)]
    pairs = matching.cleared_pairs(matching.with_clearing_partner(_items(spark, rows + rows[:50]))).collect()
    order = [sorted((day, item) for item, _, day, amount in rows if amount.startswith("-") == credit)
             for credit in (False, True)]
    assert {(p.invoice_id, p.credit_note_id) for p in pairs} == {(a[1], b[1]) for a, b in zip(*order)}


def test_three_equal_invoices_of_a_day_are_three_pairs(spark):
    day = dt.date(2026, 2, 27)
    rows = [(5, 1, day, "10"), (3, 1, day, "10"), (4, 1, day, "10"), (9, 1, day + dt.timedelta(days=3), "10"),
            (10, 1, day + dt.timedelta(days=4), "10"), (11, 1, None, "10"), (12, 2, day, "10"), (13, 1, day, "-10")]
    found = matching.possible_double_invoices(_items(spark, rows + rows[:2])).collect()
    assert sorted(tuple(r)[:2] + (r.days_apart,) for r in found) == [
        (3, 4, 0), (3, 5, 0), (3, 9, 3), (4, 5, 0), (4, 9, 3), (5, 9, 3), (9, 10, 1)]


def test_an_invoice_at_the_very_time_of_a_run(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5), 1), (1, dt.datetime(2026, 1, 5), 1), (1, dt.datetime(2026, 1, 7, 6), 0),
         (1, dt.datetime(2026, 1, 7, 9), 1), (2, dt.datetime(2026, 1, 1), 0)],
        "KdNr bigint, Import_Date timestamp_ntz, Blocked int")
    days = {k: dt.date(2026, 1, k) for k in range(1, 12)}
    rows = [(k, 1, day, "5") for k, day in days.items()] + [(50, 2, days[3], "5"), (51, 3, days[3], "5"), (52, 1, days[6], "-5")]
    found = history.invoices_despite_block(_items(spark, rows + rows[:7]), runs).collect()
    five, seven = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 7, 9)
    assert {r.item_id: r.Import_Date for r in found} == {5: five, 6: five, 7: five, 8: seven, 9: seven, 10: seven, 11: seven}
    assert len(found) == 7


@pytest.mark.parametrize("known", [True, False])
def test_reconciled_differences_add_up(spark, sf001, known):
    files, lines, items = (read(spark, sf001) for read in (tables.export_files, tables.export_lines, tables.open_items))
    if not known:
        files = files.where("export_id % 2 = 0")
    rows = exports.reconcile_exports(files, lines, items)
    difference = rows.agg(F.sum("exported_balance") - F.sum("loaded_balance")).first()[0]
    totals = [df.agg(F.sum("amount")).first()[0] for df in (clean.clean_invoices(lines), items)]
    assert difference == totals[0] - totals[1]
    assert (rows.where("ledger is null").count() > 0) == (not known)


def test_concentration_without_a_positive_balance(spark):
    day = dt.date(2026, 1, 1)
    assert portfolio.exposure_concentration(_items(spark, [(1, 1, day, "-5"), (2, 2, day, "0")])).collect() == []
    rows = portfolio.exposure_concentration(_items(spark, [(1, 1, day, "80"), (2, 2, day, "20"), (3, 3, day, "-70")])).collect()
    assert [(r["rank"], r.KdNr, r.running_share) for r in rows] == [(1, 1, 0.8)]
