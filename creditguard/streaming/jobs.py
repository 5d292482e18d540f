"""Streaming jobs over the tables of a folder, run until every available row has
been consumed, returning the table they maintain.

Each job keeps its checkpoint and output under ``output`` (default: a new folder
below the session's checkpoint directory). Running a job again with the same
``output`` resumes from its checkpoint: rows already consumed are neither lost
nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditguard.config import RunSettings, settings_from_conf
from creditguard.session import work_folder
from creditguard.sources import tables
from creditguard.streaming import report_stream as rs


def stream_credit_report(spark: SparkSession, folder: str, output: str | None = None,
                         settings: RunSettings | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The credit report kept current while open items stream in."""
    out = _run_report_stream(spark, folder, output, settings, max_files_per_trigger)
    return rs.current_report(spark, out)


def stream_blocked_alerts(spark: SparkSession, folder: str, output: str | None = None,
                          settings: RunSettings | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts raised whenever a debtor's Blocked flag flips while open items stream in."""
    out = _run_report_stream(spark, folder, output, settings, max_files_per_trigger)
    return rs.blocked_alerts(spark, out)


def _run_report_stream(spark, folder, output, settings, max_files_per_trigger) -> str:
    s = settings or settings_from_conf(spark)
    out = output or work_folder(spark, "credit-report-stream")
    items = rs.table_stream(spark, folder, tables.OPEN_ITEMS, max_files_per_trigger)
    query = rs.start_credit_report_stream(items, tables.credit_limits(spark, folder), s, out, f"{out}/_checkpoint")
    query.awaitTermination()
    return out


def stream_latest_limits(spark: SparkSession, folder: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest credit limit per debtor kept current while assignments stream in."""
    out = output or work_folder(spark, "latest-limits-stream")
    limits = rs.table_stream(spark, folder, tables.CREDIT_LIMITS, max_files_per_trigger)
    rs.start_latest_limits_stream(limits, out, f"{out}/_checkpoint").awaitTermination()
    return rs.current_limits(spark, out)


def stream_export_ingest(spark: SparkSession, folder: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed invoices ingested from streaming export lines (rejects are quarantined)."""
    out = output or work_folder(spark, "export-ingest-stream")
    lines = rs.table_stream(spark, folder, tables.EXPORT_LINES, max_files_per_trigger)
    rs.start_export_ingest_stream(lines, out, f"{out}/_checkpoint").awaitTermination()
    return rs.ingested_invoices(spark, out)
