"""What will block a debtor, and what would release it.

``block_forecast`` looks ahead: invoices fall due one after another, and with nothing paid the
overdue rule blocks a debtor on a day that follows from its due dates. ``release_payments``
looks the other way: which of its oldest invoices must a blocked debtor pay to order again?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.functions import rules
from creditguard.operators import measures
from creditguard.operators.limits import latest_credit_limit
from creditguard.operators.running import with_running_totals


def _latest_limits(limits: DataFrame) -> DataFrame:
    return latest_credit_limit(limits).select("customer_id", F.col("credit_limit").alias("latest_limit"))


def block_forecast(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """The first day after the run's on which the report blocks each debtor that it doesn't block
    now, if nothing is paid, with that day's measures.

    The exhaustion of the limit doesn't change with the day. The age of the oldest invoice and,
    for a positive balance, the due share only grow. So a debtor is blocked from the later of two
    days on: the one on which its oldest invoice is too old, and the due date with which its
    share gets too large. Items are first summed per debtor and due date, so the window over a
    debtor has one row per date, however many items it holds. The due-share threshold must not
    be negative.
    """
    policy, today = settings.policy, settings.today_column()
    debtor = Window.partitionBy("customer_id")
    due_so_far = debtor.orderBy("due_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = rules.due_share(F.col("due_then"), F.col("Total_Open"))
    days = (measures.dated_totals(items)
            .withColumn("Total_Open", F.sum("open_amount").over(debtor).cast(measures.TOTAL))
            .withColumn("oldest", F.min(rules.positive_due_date(F.col("invoiced"), F.col("due_date"))).over(debtor))
            .withColumn("due_then", F.sum("invoiced").over(due_so_far)).where("Total_Open > 0")
            .withColumn("share_day", F.min(F.when(share > float(policy.max_due_share), F.col("due_date"))).over(debtor))
            .withColumn("block_date", F.greatest("share_day", F.date_add("oldest", policy.max_overdue_days + 1)))
            .where(F.col("share_day").isNotNull() & (F.col("block_date") > today)))
    due = F.sum(F.when(F.col("due_date") <= F.col("block_date"), F.col("invoiced")).otherwise(0))
    blocked = days.groupBy("customer_id", "block_date", "oldest", "Total_Open").agg(due.cast(measures.TOTAL).alias("Total_Due"))
    exhaustion = rules.limit_exhaustion(F.col("Total_Open"), F.col("latest_limit"))
    return (blocked.join(_latest_limits(limits), "customer_id", "left").where(~rules.over_limit(exhaustion, policy))
            .select(F.col("customer_id").alias("KdNr"), "block_date",
                    rules.due_share(F.col("Total_Due"), F.col("Total_Open")).alias("Due_In_Percent_Of_Total"),
                    rules.overdue_days(F.col("oldest"), F.col("block_date")).alias("Oldest_Invoice"),
                    "Total_Open", "Total_Due"))


def release_payments(items: DataFrame, limits: DataFrame, report_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """The oldest invoices that each blocked debtor must pay in full, by due date and item number,
    until the report no longer blocks it; ``report_rows`` is the report of the same items.

    An item counts once for the payment, but all its copies leave the balance. Before the n-th
    invoice is paid, those from the n-th on are left, so its own due date is the oldest one; an end
    row per debtor stands for having paid everything. A debtor that is blocked even then gives
    no row.
    """
    today = settings.today_column()
    totals = report_rows.where("Blocked = 1").select(F.col("KdNr").alias("customer_id"), "Total_Open", "Total_Due")
    totals = totals.join(_latest_limits(limits), "customer_id", "left")
    invoices = items.where("amount > 0").groupBy("item_id").agg(
        F.first("customer_id").alias("customer_id"), F.first("due_date").alias("due_date"),
        F.first("amount").alias("amount"), F.sum("amount").cast(measures.TOTAL).alias("with_copies"))
    invoices = invoices.join(totals.select("customer_id"), "customer_id", "left_semi")
    nothing = F.lit(0).cast(measures.TOTAL)
    end = totals.select(F.lit(None).cast("bigint").alias("item_id"), "customer_id",
                        F.lit(None).cast("date").alias("due_date"), nothing.alias("amount"), nothing.alias("with_copies"))
    due = F.when(F.col("due_date") <= today, F.col("with_copies")).otherwise(nothing)
    steps = with_running_totals(
        invoices.unionByName(end), ["customer_id"], [F.col("due_date").asc_nulls_last(), F.col("item_id").asc_nulls_last()],
        {"place": F.lit(1), "paid": F.col("amount"), "paid_balance": F.col("with_copies"), "paid_due": due})
    open_then = F.col("Total_Open") - (F.col("paid_balance") - F.col("with_copies"))
    due_then = F.col("Total_Due") - (F.col("paid_due") - due)
    states = steps.join(totals, "customer_id").withColumn("open_after", open_then)
    blocked = rules.blocked_flag(
        rules.limit_exhaustion(F.col("open_after"), F.col("latest_limit")),
        rules.overdue_days(F.col("due_date"), today),
        rules.due_share(due_then, F.col("open_after")), settings.policy)
    released = states.where(blocked == 0).groupBy("customer_id").agg(
        F.min("place").alias("place"), F.min_by("open_after", "place").alias("open_after"))
    last_paid = released.withColumn("place", F.col("place") - 1)
    return last_paid.join(steps, ["customer_id", "place"]).select(
        F.col("customer_id").alias("KdNr"), F.col("place").cast("bigint").alias("invoices_to_pay"),
        F.col("item_id").alias("last_item_id"), F.col("paid").cast(measures.TOTAL).alias("amount_to_pay"),
        F.col("open_after").cast(measures.TOTAL).alias("open_after"))
