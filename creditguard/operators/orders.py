"""Deciding on incoming orders by the credit report, the purpose that it is made for."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy
from creditguard.functions import rules


def held_orders(orders: DataFrame, report_rows: DataFrame) -> DataFrame:
    """``orders`` (``order_id``, ``customer_id``) with ``held``: whether the debtor is blocked. Orders
    without a debtor, or of one without a report row, are released."""
    blocked = report_rows.where("Blocked = 1").select(F.col("KdNr").alias("customer_id"), F.lit(True).alias("blocked"))
    return orders.join(blocked, "customer_id", "left").select(
        "order_id", F.col("customer_id").alias("KdNr"), F.coalesce("blocked", F.lit(False)).alias("held"))


def order_credit_check(orders: DataFrame, report_rows: DataFrame, latest_limits: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Decide on waiting orders one after another, so that a debtor can't exceed its limit with many
    orders that would each fit.

    ``orders`` has ``order_id``, ``customer_id``, ``ordered_on`` and ``value``; a debtor's orders are
    checked by date (nulls last) and number. An order is held if its debtor is blocked, or if the
    open balance with the orders released so far and its own value exhausts the limit beyond the
    policy. ``exposure`` is the balance after the decision. Orders without a debtor are released.

    Each decision depends on the one before it, so a debtor's orders pass through one task. They are
    sorted by Spark and read in batches, of which only the running balance is kept.
    """
    value = F.coalesce(F.col("value"), F.lit(0)).cast(rules.MONEY)
    facts = report_rows.select(F.col("KdNr").alias("customer_id"), "Total_Open", "Blocked")
    waiting = (orders.where("customer_id is not null").join(facts, "customer_id", "left")
               .join(latest_limits.select("customer_id", "credit_limit"), "customer_id", "left")
               .select("order_id", "customer_id", "ordered_on", (value * 100).cast("bigint").alias("cents"),
                       (F.coalesce("Total_Open", F.lit(0)) * 100).cast("bigint").alias("open_cents"),
                       (F.coalesce("Blocked", F.lit(0)) == 1).alias("blocked"),
                       F.coalesce("credit_limit", F.lit(0)).alias("credit_limit")))
    in_turn = waiting.repartition("customer_id").sortWithinPartitions(
        "customer_id", F.col("ordered_on").asc_nulls_last(), "order_id")
    most = float(policy.max_exhaustion)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        debtor, exposure = None, 0
        for batch in batches:
            held, exposures = [], []
            for row in batch.itertuples(index=False):
                if row.customer_id != debtor:
                    debtor, exposure = row.customer_id, row.open_cents
                then = exposure + row.cents
                hold = row.blocked or (row.credit_limit != 0 and round(then / 100 / row.credit_limit, 2) > most)
                exposure = exposure if hold else then
                held.append(hold)
                exposures.append(exposure)
            yield pd.DataFrame({"order_id": batch["order_id"], "KdNr": batch["customer_id"], "held": held, "cents": exposures})

    decided = in_turn.mapInPandas(decide, "order_id bigint, KdNr bigint, held boolean, cents bigint").select(
        "order_id", "KdNr", "held", (F.col("cents").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("exposure"))
    free = orders.where("customer_id is null").select(
        "order_id", F.col("customer_id").alias("KdNr"), F.lit(False).alias("held"), F.lit(None).cast("decimal(28,2)").alias("exposure"))
    return decided.union(free)
