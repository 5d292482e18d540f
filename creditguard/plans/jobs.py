"""Runnable jobs: each reads the tables of a folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds one ``<table>.parquet``
dataset per table. Run settings (as-of time, thresholds) come from the keyword
arguments, else from the ``creditguard.*`` Spark configuration keys, else from the
defaults in ``creditguard.config``. Jobs that write tables (report history,
quarantine, status) write under ``output`` or, when it is not given, under a new
folder below the session's checkpoint directory; they return what they wrote,
read back from the written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy, InvoiceLayout, RunSettings, settings_from_conf
from creditguard.operators import (clean, exports, forecast, groups, history, limits, matching, measures, portfolio,
                                   report)
from creditguard.session import work_folder
from creditguard.sinks import tables as sinks
from creditguard.sinks.intermediate import stored
from creditguard.sources import files, tables


def _settings(spark: SparkSession, settings: RunSettings | None) -> RunSettings:
    return settings or settings_from_conf(spark)


def _report(spark: SparkSession, folder: str, settings: RunSettings) -> DataFrame:
    return report.credit_report(tables.open_items(spark, folder), tables.credit_limits(spark, folder), settings)


# --- the report and its parts ---------------------------------------------------------

def credit_report(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Per debtor: measures, limit, run time and whether further orders are blocked."""
    return _report(spark, folder, _settings(spark, settings))


def credit_report_by_ledger(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The credit report per company code, each ledger judged on its own items."""
    s = _settings(spark, settings)
    return report.credit_report_by_ledger(tables.open_items(spark, folder), tables.credit_limits(spark, folder), s)


def with_due_amount(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Every open item with the amount due as of the run date."""
    return measures.with_due_amount(tables.open_items(spark, folder), _settings(spark, settings).today)


def positive_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Open items that are real invoices (amount > 0)."""
    return measures.positive_invoices(tables.open_items(spark, folder))


def overdue_invoices(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Open items whose due date has been reached."""
    return measures.overdue_invoices(tables.open_items(spark, folder), _settings(spark, settings).today)


def total_open(spark: SparkSession, folder: str) -> DataFrame:
    """Net open balance per debtor."""
    return measures.total_open(tables.open_items(spark, folder))


def total_due(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Due balance per debtor."""
    return measures.total_due(tables.open_items(spark, folder), _settings(spark, settings).today)


def due_share(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Due share of each debtor's open balance."""
    return measures.due_share(tables.open_items(spark, folder), _settings(spark, settings).today)


def oldest_overdue_days(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Days overdue per debtor."""
    return measures.oldest_overdue_days(tables.open_items(spark, folder), _settings(spark, settings).today)


def latest_credit_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The last limit assignment per debtor."""
    return limits.latest_credit_limit(tables.credit_limits(spark, folder))


def limit_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of each debtor's effective credit limit, in assignment order."""
    return limits.limit_change_history(tables.credit_limits(spark, folder))


def credit_limit_exhaustion(spark: SparkSession, folder: str) -> DataFrame:
    """Open balance as a fraction of each debtor's limit."""
    return limits.credit_limit_exhaustion(tables.open_items(spark, folder), tables.credit_limits(spark, folder))


def attach_credit_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoiced debtor's reported limit."""
    return limits.attach_credit_limit(tables.open_items(spark, folder), tables.credit_limits(spark, folder))


def combine_customer_metrics(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The five measures in one row per invoiced debtor."""
    s = _settings(spark, settings)
    return report.combine_customer_metrics(tables.open_items(spark, folder), tables.credit_limits(spark, folder), s)


def format_report(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The report columns without the Blocked flag."""
    s = _settings(spark, settings)
    return report.format_report(tables.open_items(spark, folder), tables.credit_limits(spark, folder), s)


def flag_blocked(spark: SparkSession, folder: str, policy: CreditPolicy | None = None) -> DataFrame:
    """Stored report rows with Blocked recomputed by the rule."""
    p = policy or _settings(spark, None).policy
    return report.flag_blocked(tables.report_log(spark, folder), p)


# --- raw export and limit files ---------------------------------------------------------

def read_invoice_export(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """Export lines without headers, split into fields."""
    return clean.read_invoice_export(tables.export_lines(spark, folder), layout or InvoiceLayout())


def select_invoice_fields(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """The five raw fields of each export data line."""
    return clean.select_invoice_fields(tables.export_lines(spark, folder), layout or InvoiceLayout())


def clean_invoices(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """Typed invoices from the valid export lines."""
    return clean.clean_invoices(tables.export_lines(spark, folder), layout or InvoiceLayout())


def invoice_export_errors(spark: SparkSession, folder: str, output: str | None = None,
                          settings: RunSettings | None = None, layout: InvoiceLayout | None = None) -> DataFrame:
    """Invalid export lines with the failing field, written to a quarantine table."""
    s = _settings(spark, settings)
    target = output or work_folder(spark, "invoice-export-errors")
    errors = clean.invoice_export_errors(tables.export_lines(spark, folder), layout or InvoiceLayout())
    sinks.write_quarantine(errors, target, s.run_id())
    return sinks.read_runs(spark, target, errors.schema, s.run_id())


def export_file_checks(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """Line counts by kind per export file."""
    return exports.export_file_checks(tables.export_files(spark, folder), tables.export_lines(spark, folder),
                                      layout or InvoiceLayout())


def repeated_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines repeated within a file."""
    return exports.repeated_export_lines(tables.export_lines(spark, folder))


def read_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Limit lines without headers and blank lines, split into raw fields."""
    return clean.read_credit_limits(tables.limit_lines(spark, folder)).select(
        "line_no", "file_name", "customer_text", "limit_text")


def clean_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed limit lines."""
    return clean.clean_credit_limits(tables.limit_lines(spark, folder))


def credit_limit_errors(spark: SparkSession, folder: str, output: str | None = None,
                        settings: RunSettings | None = None) -> DataFrame:
    """Limit lines that cannot be typed, written to a quarantine table."""
    s = _settings(spark, settings)
    target = output or work_folder(spark, "credit-limit-errors")
    errors = clean.credit_limit_errors(tables.limit_lines(spark, folder))
    sinks.write_quarantine(errors, target, s.run_id())
    return sinks.read_runs(spark, target, errors.schema, s.run_id())


def latest_limits_from_file(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid limit line per debtor."""
    return clean.latest_limits_from_file(tables.limit_lines(spark, folder))


def recover_shifted_lines(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """Invoices from export lines that are invalid only because the debtor's name contains ``;``."""
    return clean.recover_shifted_lines(tables.export_lines(spark, folder), layout or InvoiceLayout())


def reconcile_exports(spark: SparkSession, folder: str, layout: InvoiceLayout | None = None) -> DataFrame:
    """Ledgers and debtors whose exported and loaded balances differ."""
    return exports.reconcile_exports(tables.export_files(spark, folder), tables.export_lines(spark, folder),
                                     tables.open_items(spark, folder), layout or InvoiceLayout())


# --- whole runs from raw files ------------------------------------------------------------

def credit_report_from_exports(spark: SparkSession, folder: str, output: str | None = None,
                               settings: RunSettings | None = None, layout: InvoiceLayout | None = None) -> DataFrame:
    """The whole job: validate and type the raw export and limit lines, quarantine the
    rejects, compute the report and append it to the report table.

    The lines are parsed once into a compact typed table, from which both the quarantine
    and the report are made. The append is keyed by the run, so a restarted run leaves
    each of its rows exactly once.
    """
    s = _settings(spark, settings)
    out = output or work_folder(spark, "credit-report-from-exports")
    return _report_from_lines(spark, tables.export_lines(spark, folder), tables.limit_lines(spark, folder), out, s,
                              s.run_id(), layout)


def credit_report_from_files(spark: SparkSession, exports: str | list[str], limits: str | list[str],
                             output: str, settings: RunSettings | None = None, encoding: str | None = None,
                             layout: InvoiceLayout | None = None) -> DataFrame:
    """The whole job from raw text files: export files and limit files in, the report
    appended to ``output/report`` and the rejects to ``output/*_errors``.

    The files are read into line tables first (see ``creditguard.sources.files``), so
    the validation, quarantine and report are exactly those of
    ``credit_report_from_exports``.
    """
    s = _settings(spark, settings)
    _, lines = files.read_export_files(spark, exports, encoding)
    limit_lines = files.read_limit_files(spark, limits, encoding)
    return _report_from_lines(spark, lines, limit_lines, output, s, s.run_id(), layout)


def load_export_lines(spark: SparkSession, source: str, table: str, encoding: str = "windows-1252") -> DataFrame:
    """Load all export files in the folder ``source``, and in those below it, into the line table
    ``table`` and return their lines.

    A load replaces an earlier one of the same folder, so each line is in the table exactly
    once; the lines of other folders stay. Files are told apart by their path in ``source``.
    """
    lines = files.folder_lines(spark, source, encoding)
    load = "folder-" + hashlib.sha256(files.qualified_path(spark, source).encode()).hexdigest()[:16]
    sinks.append_run(lines, table, load)
    return sinks.read_runs(spark, table, lines.schema, load)


def _report_from_lines(spark: SparkSession, lines: DataFrame, limit_lines: DataFrame, out: str,
                       s: RunSettings, run_id: str, layout: InvoiceLayout | None = None) -> DataFrame:
    judged = stored(clean.judged_lines(clean.parse_invoice_lines(lines, layout or InvoiceLayout())), "judged-lines")
    sinks.write_quarantine(clean.errors_of_judged(judged), f"{out}/invoice_errors", run_id)
    sinks.write_quarantine(clean.credit_limit_errors(limit_lines), f"{out}/limit_errors", run_id)
    rows = report.credit_report(judged.where("valid"), clean.clean_credit_limits(limit_lines), s)
    sinks.append_report(rows, f"{out}/report", run_id)
    return sinks.read_report_table(spark, f"{out}/report", run_id)


def credit_report_per_export(spark: SparkSession, folder: str, output: str | None = None,
                             settings: RunSettings | None = None, layout: InvoiceLayout | None = None) -> DataFrame:
    """One independent report run per export file at that file's cut-off time.

    All files are computed in one job. Items are summed per file, debtor and due date before
    each file's cut-off time joins them, so a very large file is spread over many tasks.
    The rows are told apart by ``export_id``. A repeated run replaces all its rows, also those
    of files that have no valid or no invalid lines any more.
    """
    s = _settings(spark, settings)
    out = output or work_folder(spark, "credit-report-per-export")
    parsed = clean.parse_invoice_lines(tables.export_lines(spark, folder), layout or InvoiceLayout())
    judged = stored(clean.judged_lines(parsed), "judged-lines")
    sinks.write_quarantine(clean.errors_of_judged(judged), f"{out}/invoice_errors", s.run_id())
    limit_lines = tables.limit_lines(spark, folder)
    sinks.write_quarantine(clean.credit_limit_errors(limit_lines), f"{out}/limit_errors", s.run_id())
    detail = exports.reports_per_export(judged.where("valid"), tables.export_files(spark, folder),
                                        clean.latest_limits_from_file(limit_lines), s)
    sinks.append_run(detail, f"{out}/report", s.run_id())
    return sinks.read_runs(spark, f"{out}/report", detail.schema, s.run_id())


def write_report(spark: SparkSession, folder: str, output: str | None = None,
                 settings: RunSettings | None = None) -> DataFrame:
    """Append a run's report rows to the report history and return the whole table.

    The history starts as the folder's ``report_log``, copied run by run into the
    target table under run ids of its own. An interrupted copy is made again.
    """
    s = _settings(spark, settings)
    target = output or work_folder(spark, "report-history")
    if not sinks.table_exists(spark, f"{target}/_SUCCESS"):
        existing = tables.report_log(spark, folder)
        run_key = F.concat(F.lit("history-"), F.date_format("Import_Date", "yyyyMMdd'T'HHmmssSSSSSS"))
        sinks.append_runs(existing, target, run_key, report.REPORT_COLUMNS)
    sinks.append_report(_report(spark, folder, s), target, s.run_id())
    return sinks.read_report_table(spark, target)


def current_status_upsert(spark: SparkSession, folder: str, output: str | None = None,
                          settings: RunSettings | None = None) -> DataFrame:
    """Merge the run into the current-status table keyed by debtor and return it.

    A new status table starts from each debtor's latest row in the report history.
    """
    s = _settings(spark, settings)
    target = output or work_folder(spark, "current-status")
    initial = history.latest_report_rows(tables.report_log(spark, folder))
    return sinks.merge_into_status(spark, target, _report(spark, folder, s), s.run_id(), initial=initial)


# --- report history -----------------------------------------------------------------------

def latest_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each debtor's most recent stored report row."""
    return history.latest_report_rows(tables.report_log(spark, folder))


def report_log_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows appended more than once."""
    return history.report_log_duplicates(tables.report_log(spark, folder))


def blocked_flag_mismatches(spark: SparkSession, folder: str, policy: CreditPolicy | None = None) -> DataFrame:
    """Stored rows whose Blocked flag disagrees with the rule."""
    p = policy or _settings(spark, None).policy
    return history.blocked_flag_mismatches(tables.report_log(spark, folder), p)


def report_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors, blocked debtors and balances per stored run."""
    return history.report_history_summary(tables.report_log(spark, folder))


def blocked_duration(spark: SparkSession, folder: str) -> DataFrame:
    """How long each currently blocked debtor has been blocked, in stored runs."""
    return history.blocked_duration(tables.report_log(spark, folder))


def blocked_status_changes(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Debtors whose Blocked status changes between the history and a new run."""
    s = _settings(spark, settings)
    previous = history.latest_report_rows(tables.report_log(spark, folder))
    return history.blocked_status_changes(previous, _report(spark, folder, s))


def invoices_despite_block(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices issued while their debtor was blocked from further orders."""
    return history.invoices_despite_block(tables.open_items(spark, folder), tables.report_log(spark, folder))


# --- matching items ---------------------------------------------------------------------------

def clear_credit_notes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Pairs of an invoice and the credit note that cancels it exactly. The items that stay open are
    written to ``output/open_items``."""
    out = output or work_folder(spark, "clear-credit-notes")
    partnered = stored(matching.with_clearing_partner(tables.open_items(spark, folder)), "items-with-partners")
    matching.items_left_open(partnered).write.mode("overwrite").parquet(f"{out}/open_items")
    return matching.cleared_pairs(partnered)


def possible_double_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of invoices that may be one invoice issued twice."""
    return matching.possible_double_invoices(tables.open_items(spark, folder))


# --- views for credit control ---------------------------------------------------------------

def blocked_customers(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Blocked debtors and the rule that fired."""
    s = _settings(spark, settings)
    return portfolio.blocked_customers(_report(spark, folder, s), s.policy)


def portfolio_summary(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """One management summary row of the report."""
    s = _settings(spark, settings)
    return portfolio.portfolio_summary(_report(spark, folder, s), s.policy)


def customers_without_limit(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Invoiced debtors without a usable credit limit."""
    s = _settings(spark, settings)
    return portfolio.customers_without_limit(tables.open_items(spark, folder), tables.credit_limits(spark, folder), s)


def unused_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors with a positive limit but no open item."""
    return limits.unused_credit_limits(tables.open_items(spark, folder), tables.credit_limits(spark, folder))


def overdue_items_of_blocked(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Overdue real invoices of blocked debtors (dunning worklist)."""
    s = _settings(spark, settings)
    return portfolio.overdue_items_of_blocked(tables.open_items(spark, folder), _report(spark, folder, s), s.today)


def top_open_balances(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The hundred largest open balances, ranked."""
    return portfolio.top_open_balances(_report(spark, folder, _settings(spark, settings)))


def blocked_counts_by_policy(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Blocked debtors under each combination of thresholds."""
    return portfolio.blocked_counts_by_policy(_report(spark, folder, _settings(spark, settings)))


def receivables_aging(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Open balance per debtor in ageing buckets of days past due."""
    return portfolio.receivables_aging(tables.open_items(spark, folder), _settings(spark, settings).today)


def customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Debtor numbers used under more than one name."""
    return portfolio.customer_name_conflicts(tables.open_items(spark, folder))


def ledger_exposure(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Receivables exposure per company code."""
    return portfolio.ledger_exposure(tables.open_items(spark, folder), _settings(spark, settings).today)


def overdue_days_quantiles(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Approximate quantiles of days overdue across debtors."""
    return portfolio.overdue_days_quantiles(_report(spark, folder, _settings(spark, settings)))


def distinct_debtors_by_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct debtors per company code."""
    return portfolio.distinct_debtors_by_ledger(tables.open_items(spark, folder))


def exposure_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest debtors that together hold 80 % of the open balance."""
    return portfolio.exposure_concentration(tables.open_items(spark, folder))


def debtor_groups(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Debtor numbers that share company names, with how many of each group are blocked."""
    return groups.debtor_groups(tables.open_items(spark, folder), _report(spark, folder, _settings(spark, settings)))


def block_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The day on which each debtor will be blocked if nothing is paid."""
    return forecast.block_forecast(tables.open_items(spark, folder), tables.credit_limits(spark, folder),
                                   _settings(spark, settings))


def release_payments(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The oldest invoices that each blocked debtor must pay before it can order again."""
    s = _settings(spark, settings)
    items, limit_rows = tables.open_items(spark, folder), tables.credit_limits(spark, folder)
    return forecast.release_payments(items, limit_rows, report.credit_report(items, limit_rows, s), s)
