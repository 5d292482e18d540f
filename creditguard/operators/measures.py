"""Per-item and per-debtor measures of open items.

Inputs are open items with at least ``customer_id``, ``due_date`` and ``amount``
(decimal(18,2); negative for credit notes). Every repeated row counts, as the
ledgers deliver it. Sums are exact decimals, so the order in which partitions are
combined never changes a cent.

All per-debtor measures come out of one ``groupBy().agg()``: Spark plans a
partial aggregate before the shuffle, so a debtor holding a large share of all
items costs one partial row per input partition, not one shuffled row per item.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditguard.functions import rules

ITEM_COLUMNS = ["item_id", "customer_id", "due_date", "amount"]
TOTAL = "decimal(28,2)"


def _today(today: date | Column) -> Column:
    return today if isinstance(today, Column) else F.lit(today.isoformat()).cast("date")


def with_due_amount(items: DataFrame, today: date | Column) -> DataFrame:
    """Every item with ``due_amount``: the amount when due (due today counts) and not a
    credit note, else 0.00."""
    t = _today(today)
    return items.select(*ITEM_COLUMNS, rules.due_amount(F.col("amount"), F.col("due_date"), t).alias("due_amount"))


def positive_invoices(items: DataFrame) -> DataFrame:
    """Real invoices only: drops credit notes and zero amounts (the input of ageing)."""
    return items.where(F.col("amount") > 0).select(*ITEM_COLUMNS)


def overdue_invoices(items: DataFrame, today: date | Column) -> DataFrame:
    """Items whose due date has been reached, whatever the sign of the amount."""
    return items.where(F.col("due_date") <= _today(today)).select(*ITEM_COLUMNS)


def measure_aggregates(today: date | Column) -> list[Column]:
    """The aggregate expressions behind every per-debtor measure."""
    t = _today(today)
    amount, due_date = F.col("amount"), F.col("due_date")
    return [
        F.sum(amount).alias("Total_Open"),
        F.sum(rules.due_amount(amount, due_date, t)).alias("Total_Due"),
        F.min(rules.positive_due_date(amount, due_date)).alias("oldest_due_date"),
    ]


def dated_totals(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key (default: debtor) and due date, the sum of all amounts and that of real invoices. They
    hold for any ``today``, so a running total of them never has to be recomputed."""
    amount = F.col("amount")
    return items.groupBy(*(keys or ["customer_id"]), "due_date").agg(
        F.sum(amount).alias("open_amount"), F.sum(F.when(amount > 0, amount).otherwise(0)).cast(TOTAL).alias("invoiced"))


def sums_of_dated_totals(totals: DataFrame, today: date | Column, keys: list[str] | None = None) -> DataFrame:
    """The aggregates of ``measure_aggregates`` per key (default: debtor), from ``dated_totals``."""
    due = F.when(F.col("due_date") <= _today(today), F.col("invoiced")).otherwise(0)
    return totals.groupBy(*(keys or ["customer_id"])).agg(
        F.sum("open_amount").cast(TOTAL).alias("Total_Open"), F.sum(due).cast(TOTAL).alias("Total_Due"),
        F.min(rules.positive_due_date(F.col("invoiced"), F.col("due_date"))).alias("oldest_due_date"))


def customer_measures(items: DataFrame, today: date | Column, keys: list[str] | None = None) -> DataFrame:
    """One row per key (default: debtor) with Total_Open, Total_Due, the due share and
    the overdue age."""
    keys = keys or ["customer_id"]
    t = _today(today)
    return measures_from_sums(items.groupBy(*keys).agg(*measure_aggregates(t)), t, keys)


def measures_from_sums(sums: DataFrame, today: date | Column, keys: list[str] | None = None) -> DataFrame:
    """The measures from the aggregates of ``measure_aggregates`` (a batch result or
    the running totals of a stream)."""
    keys = keys or ["customer_id"]
    t = _today(today)
    return sums.select(
        *keys,
        "Total_Open",
        "Total_Due",
        rules.due_share(F.col("Total_Due"), F.col("Total_Open")).alias("Due_In_Percent_Of_Total"),
        rules.overdue_days(F.col("oldest_due_date"), t).alias("Oldest_Invoice"),
    )


def total_open(items: DataFrame) -> DataFrame:
    """Net open balance per debtor, credit notes included."""
    return items.groupBy("customer_id").agg(F.sum("amount").alias("Total_Open"))


def total_due(items: DataFrame, today: date | Column) -> DataFrame:
    """Due balance per debtor: due items only, credit notes excluded; never negative."""
    t = _today(today)
    return items.groupBy("customer_id").agg(
        F.sum(rules.due_amount(F.col("amount"), F.col("due_date"), t)).alias("Total_Due"))


def due_share(items: DataFrame, today: date | Column) -> DataFrame:
    """Due share of each debtor's balance, two places, not clamped; NULL for a zero balance."""
    return customer_measures(items, today).select("customer_id", "Due_In_Percent_Of_Total")


def oldest_overdue_days(items: DataFrame, today: date | Column) -> DataFrame:
    """Days from the earliest due date of a debtor's real invoices to ``today``; 0 when
    nothing is past due or the debtor has no positive invoice."""
    t = _today(today)
    oldest = items.groupBy("customer_id").agg(
        F.min(rules.positive_due_date(F.col("amount"), F.col("due_date"))).alias("oldest_due_date"))
    return oldest.select("customer_id", rules.overdue_days(F.col("oldest_due_date"), t).alias("Oldest_Invoice"))
