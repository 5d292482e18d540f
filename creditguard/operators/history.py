"""Operators over the append-only report history.

Every run appends one row per debtor stamped with its ``Import_Date``; retried
runs may have appended the same rows twice. (KdNr, Import_Date) is the natural
key of a report row, and rows equal in it are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy
from creditguard.functions import rules
from creditguard.operators.report import REPORT_COLUMNS

NATURAL_KEY = ["KdNr", "Import_Date"]


def distinct_report_rows(history: DataFrame) -> DataFrame:
    """One row per (KdNr, Import_Date); copies collapse."""
    return history.select(*REPORT_COLUMNS).dropDuplicates(NATURAL_KEY)


def latest_report_rows(history: DataFrame) -> DataFrame:
    """Each debtor's most recent report row, all nine columns unchanged."""
    others = [c for c in REPORT_COLUMNS if c != "KdNr"]
    row = F.struct(*[F.col(c) for c in others])
    latest = history.groupBy("KdNr").agg(F.max_by(row, F.col("Import_Date")).alias("row"))
    # KdNr comes from the grouping key, so the result stays hash-partitioned by it
    # and a following join on KdNr needs no further shuffle.
    return latest.select("KdNr", *[F.col("row")[c].alias(c) for c in others])


def report_log_duplicates(history: DataFrame) -> DataFrame:
    """Natural keys appended more than once, with the number of copies."""
    return (history.groupBy(*NATURAL_KEY).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def blocked_flag_mismatches(history: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Stored rows whose Blocked flag disagrees with the rule applied to their measures."""
    rule = rules.blocked_flag(F.col("Credit_Limit_Exhaustion"), F.col("Oldest_Invoice"),
                              F.col("Due_In_Percent_Of_Total"), policy)
    checked = history.select(*NATURAL_KEY, F.col("Blocked").alias("stored_blocked"), rule.alias("rule_blocked"))
    return (checked.where(F.col("stored_blocked") != F.col("rule_blocked"))
            .dropDuplicates(NATURAL_KEY))


def report_history_summary(history: DataFrame) -> DataFrame:
    """Per stored run: debtors, blocked debtors and balances, copies counted once."""
    rows = distinct_report_rows(history)
    return rows.groupBy("Import_Date").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("Blocked") == 1).alias("blocked"),
        F.sum("Total_Open").alias("total_open"),
        F.sum("Total_Due").alias("total_due"),
    )


def blocked_status_changes(previous_rows: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Debtors whose Blocked status differs between their last stored row and a new
    run (absence counts as not blocked)."""
    prev = previous_rows.select("KdNr", F.col("Blocked").alias("previous_blocked"),
                                F.col("Import_Date").alias("previous_import"))
    cur = current_rows.select("KdNr", F.col("Blocked").alias("current_blocked"))
    both = prev.join(cur, "KdNr", "full")
    changed = F.coalesce(F.col("previous_blocked"), F.lit(0)) != F.coalesce(F.col("current_blocked"), F.lit(0))
    return both.where(changed).select(
        "KdNr", "previous_blocked", "current_blocked", "previous_import",
        F.when(F.col("current_blocked") == 1, F.lit("blocked")).otherwise(F.lit("released")).alias("change"),
    )


def blocked_duration(history: DataFrame) -> DataFrame:
    """Debtors blocked in their latest stored run, with the first run of the current
    unbroken blocked streak (``blocked_since``), its length in runs and the latest run.

    Two aggregations instead of a window per debtor: the first finds each debtor's
    latest run, its flag there and its last unblocked run; the streak is then the
    debtor's runs after that one, counted by a second aggregation.
    """
    runs = history.select(*NATURAL_KEY, "Blocked").dropDuplicates(NATURAL_KEY)
    latest = runs.groupBy("KdNr").agg(
        F.max("Import_Date").alias("last_import"),
        F.max_by("Blocked", "Import_Date").alias("last_blocked"),
        F.max(F.when(F.col("Blocked") == 0, F.col("Import_Date"))).alias("last_clear"),
    ).where(F.col("last_blocked") == 1)
    streak = runs.join(latest, "KdNr").where(
        F.col("last_clear").isNull() | (F.col("Import_Date") > F.col("last_clear")))
    return streak.groupBy("KdNr", "last_import").agg(
        F.min("Import_Date").alias("blocked_since"), F.count("*").alias("blocked_runs"),
    ).select("KdNr", "blocked_since", "blocked_runs", "last_import")


def merge_status(status_rows: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Merge a run into a current-status table keyed by debtor: the run's rows replace
    or insert, debtors absent from the run keep their row, nothing is deleted.
    Applying the same run again gives the same table."""
    run = run_rows.select(*REPORT_COLUMNS)
    kept = status_rows.select(*REPORT_COLUMNS).join(run.select("KdNr"), "KdNr", "left_anti")
    return kept.unionByName(run)


def invoices_despite_block(items: DataFrame, history: DataFrame) -> DataFrame:
    """Invoices issued while their debtor was blocked, with the run that blocked it.

    A run's row holds from its time until the debtor's next row; an invoice counts as issued at
    midnight of its date. So the status can only change from day to day, and it is looked up
    for the days on which a debtor was invoiced, not for every invoice: a window over a debtor
    has one row per day at most. Each item counts once.
    """
    run_day = F.to_date("Import_Date")
    at_midnight = F.col("Import_Date") == run_day.cast("timestamp_ntz")
    statuses = history.select(
        F.col("KdNr").alias("customer_id"), F.when(at_midnight, run_day).otherwise(F.date_add(run_day, 1)).alias("day"),
        F.struct("Import_Date", "Blocked").alias("status"), F.lit(False).alias("invoiced"))
    invoices = items.where((F.col("amount") > 0) & F.col("invoice_date").isNotNull()).select(
        "item_id", "customer_id", "invoice_date", "amount")
    invoiced = invoices.select("customer_id", F.col("invoice_date").alias("day"),
                               F.lit(None).cast(statuses.schema["status"].dataType).alias("status"),
                               F.lit(True).alias("invoiced"))
    days = statuses.union(invoiced).groupBy("customer_id", "day").agg(
        F.max("status").alias("status"), F.bool_or("invoiced").alias("invoiced"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = days.withColumn("status", F.last("status", ignorenulls=True).over(so_far))
    blocked = in_force.where(F.col("invoiced") & (F.col("status.Blocked") == 1)).select(
        "customer_id", F.col("day").alias("invoice_date"), "status.Import_Date")
    return (invoices.join(blocked, ["customer_id", "invoice_date"]).dropDuplicates(["item_id"])
            .select("item_id", "customer_id", "invoice_date", "amount", "Import_Date"))
