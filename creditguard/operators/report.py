"""The credit report: per debtor, the five measures, the limit, the run time and
the Blocked flag.

``credit_report`` reads the open items once: one aggregation computes every
measure, one left join adds the latest limit, and the rest is projection. The
plan has two shuffles (items and limits, both partially aggregated first) and no
Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy, RunSettings
from creditguard.functions import rules
from creditguard.operators import limits as limit_ops
from creditguard.operators import measures

# Columns of the report table, in table order.
REPORT_COLUMNS = [
    "KdNr",
    "Due_In_Percent_Of_Total",
    "Oldest_Invoice",
    "Credit_Limit_Exhaustion",
    "Credit_Limit",
    "Total_Open",
    "Total_Due",
    "Import_Date",
    "Blocked",
]


def combine_customer_metrics(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """The five measures in one wide row per invoiced debtor."""
    measured = limit_ops.customers_measured_with_limit(items, limits, settings.today_column())
    return measured.select(
        "customer_id",
        "Due_In_Percent_Of_Total",
        "Oldest_Invoice",
        rules.limit_exhaustion(F.col("Total_Open"), F.col("latest_limit")).alias("Credit_Limit_Exhaustion"),
        "Total_Open",
        "Total_Due",
    )


def _formatted(measured: DataFrame, as_of: Column, keys: list[str]) -> DataFrame:
    """Report columns (without Blocked) from measures joined to ``latest_limit``."""
    extra = [k for k in keys if k != "customer_id"]
    return measured.select(
        *extra,
        F.col("customer_id").alias("KdNr"),
        "Due_In_Percent_Of_Total",
        "Oldest_Invoice",
        rules.limit_exhaustion(F.col("Total_Open"), F.col("latest_limit")).alias("Credit_Limit_Exhaustion"),
        rules.report_limit(F.col("latest_limit")).alias("Credit_Limit"),
        "Total_Open",
        "Total_Due",
        as_of.alias("Import_Date"),
        "latest_limit",
    )


def format_report(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """The report columns without Blocked, stamped with the run time."""
    measured = limit_ops.customers_measured_with_limit(items, limits, settings.today_column())
    return _formatted(measured, settings.as_of_column(), ["customer_id"]).select(*REPORT_COLUMNS[:-1])


def flag_blocked(report_rows: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Recompute Blocked from a report row's own (already rounded) measures; every
    other column is kept as it is."""
    blocked = rules.blocked_flag(F.col("Credit_Limit_Exhaustion"), F.col("Oldest_Invoice"),
                                 F.col("Due_In_Percent_Of_Total"), policy)
    return report_rows.withColumn("Blocked", blocked)


def credit_report_detail(items: DataFrame, limits: DataFrame, settings: RunSettings,
                         keys: list[str] | None = None, today: Column | None = None,
                         as_of: Column | None = None) -> DataFrame:
    """The report rows per key plus ``latest_limit`` (the raw latest limit, NULL when
    the debtor has no limit line) for reports that need to tell the two apart.

    ``keys`` adds grouping columns besides the debtor (a ledger, an export file).
    ``today`` and ``as_of`` default to the run's; runs that differ per key pass
    expressions over the key columns instead.
    """
    keys = keys or ["customer_id"]
    today = settings.today_column() if today is None else today
    as_of = settings.as_of_column() if as_of is None else as_of
    measured = limit_ops.customers_measured_with_limit(items, limits, today, keys)
    return flag_blocked(_formatted(measured, as_of, keys), settings.policy)


def report_from_sums(sums: DataFrame, latest_limits: DataFrame, settings: RunSettings, keys: list[str] | None = None,
                     today: Column | None = None, as_of: Column | None = None) -> DataFrame:
    """Report rows from aggregates per key (``measure_aggregates``) and the latest limits
    (``customer_id``, ``latest_limit``). ``keys``, ``today`` and ``as_of`` are those of
    ``credit_report_detail``."""
    keys = keys or ["customer_id"]
    today = settings.today_column() if today is None else today
    as_of = settings.as_of_column() if as_of is None else as_of
    measured = measures.measures_from_sums(sums, today, keys).join(latest_limits, "customer_id", "left")
    return flag_blocked(_formatted(measured, as_of, keys), settings.policy)


def credit_report(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """Decide per debtor whether further orders are blocked, as of ``settings.as_of``."""
    return credit_report_detail(items, limits, settings).select(*REPORT_COLUMNS)


def credit_report_by_ledger(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """The report computed separately per company code, with the shared limits."""
    detail = credit_report_detail(items, limits, settings, keys=["ledger", "customer_id"])
    return detail.select("ledger", *REPORT_COLUMNS)
