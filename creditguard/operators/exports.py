"""Checks of the export files before a report runs: line kinds per file, lines delivered
more than once, a report per file, and balances that differ from those of the loaded open items.

The first two compare the exact line text within a file, but shuffle only its SHA-256 digest.
``export_file_checks`` validates each line where it is read, counts lines per (file, digest),
and sums per file in a second, much smaller aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.config import InvoiceLayout, RunSettings
from creditguard.functions import parsing
from creditguard.operators import clean, measures
from creditguard.operators.measures import TOTAL
from creditguard.operators.report import REPORT_COLUMNS, report_from_sums


def repeated_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs more than once in the same file.

    Lines are counted by digest. The text is read again for the repeated ones only: those are
    few, and Spark sends them to the lines where they fit its broadcast limit.
    """
    data = clean.data_lines(lines).select("export_id", "line_no", "line", F.sha2("line", 256).alias("digest"))
    repeated = data.groupBy("export_id", "digest").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("first_line_no")).where("copies >= 2")
    # Equal lines may share a number, too, if their file was delivered twice.
    texts = data.withColumnRenamed("line_no", "first_line_no").join(
        repeated, ["export_id", "first_line_no", "digest"]).dropDuplicates(["export_id", "digest"])
    return texts.select("export_id", "line", "copies", "first_line_no")


def export_file_checks(files: DataFrame, lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Per export file: all lines, blank, valid and invalid data lines, lines repeating
    an earlier line's text, and whether any line is invalid. Files without lines get
    zeros."""
    header = F.col("line_no") == clean.HEADER_LINE_NO
    blank = parsing.is_blank(F.col("line"))
    texts = lines.select(
        "export_id", F.sha2("line", 256).alias("digest"), header.alias("is_header"), blank.alias("is_blank"),
        F.when(~blank, _line_is_valid(layout)).alias("is_valid"))
    classified = texts.groupBy("export_id", "digest", "is_blank", "is_valid").agg(
        F.count("*").alias("n"), F.count_if("is_header").alias("headers"),
    ).withColumn("data_n", F.col("n") - F.col("headers"))
    data = (F.col("data_n") > 0) & ~F.col("is_blank")
    # A data line repeats when its text occurs at a smaller line_no of its file:
    # every copy after the first, and the first too when the header has that text.
    repeated = F.col("data_n") - 1 + F.when(F.col("headers") > 0, 1).otherwise(0)
    per_file = classified.groupBy("export_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("is_blank"), F.col("data_n")).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(data & F.col("is_valid"), F.col("data_n")).otherwise(0)).alias("valid_lines"),
        F.sum(F.when(data & ~F.col("is_valid"), F.col("data_n")).otherwise(0)).alias("invalid_lines"),
        F.sum(F.when(data, repeated).otherwise(0)).alias("repeated_lines"),
    )
    counts = ["lines", "blank_lines", "valid_lines", "invalid_lines", "repeated_lines"]
    joined = files.select("export_id", "file_name").join(per_file, "export_id", "left")
    return joined.select(
        "export_id", "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("invalid_lines"), F.lit(0)) > 0).alias("has_errors"),
    )


def reconcile_exports(files: DataFrame, lines: DataFrame, items: DataFrame,
                      layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Company codes and debtors whose balance on the export files differs from that of the loaded
    open items; a side without rows counts as 0.00.

    Repeated rows count on both sides, invalid lines on neither. Lines of an unknown file have a
    null ledger. Both sides are summed before they meet, in one aggregation that also matches
    null ledgers, so no join is skewed by a large file or debtor.
    """
    invoices = clean.valid_invoices(clean.parse_invoice_lines(lines, layout), ["export_id", "customer_id", "amount"])
    nothing = F.lit(0).cast(TOTAL)
    exported = (invoices.groupBy("export_id", "customer_id").agg(F.sum("amount").cast(TOTAL).alias("exported"))
                .join(files.select("export_id", "ledger"), "export_id", "left")
                .select("ledger", "customer_id", "exported", nothing.alias("loaded")))
    loaded = items.groupBy("ledger", "customer_id").agg(F.sum("amount").cast(TOTAL).alias("loaded")).select(
        "ledger", "customer_id", nothing.alias("exported"), "loaded")
    return exported.union(loaded).groupBy("ledger", "customer_id").agg(
        F.sum("exported").cast(TOTAL).alias("exported_balance"), F.sum("loaded").cast(TOTAL).alias("loaded_balance"),
    ).where("exported_balance != loaded_balance")


def reports_per_export(invoices: DataFrame, files: DataFrame, latest_limits: DataFrame, settings: RunSettings) -> DataFrame:
    """The credit report of each file's ``invoices`` at the file's cut-off time, told apart by
    ``export_id``."""
    totals = measures.dated_totals(invoices, ["export_id", "customer_id"]).join(
        files.select("export_id", "exported_at"), "export_id")
    keys = ["export_id", "exported_at", "customer_id"]
    cut_off = F.col("exported_at")
    sums = measures.sums_of_dated_totals(totals, F.to_date(cut_off), keys)
    latest = latest_limits.select("customer_id", F.col("credit_limit").alias("latest_limit"))
    rows = report_from_sums(sums, latest, settings, keys, F.to_date(cut_off), cut_off)
    return rows.select("export_id", *REPORT_COLUMNS)


def _line_is_valid(layout: InvoiceLayout):
    fields = parsing.split_fields(F.col("line"), layout.separator)
    checks = [
        F.size(fields) >= layout.min_fields,
        parsing.parse_amount(parsing.field_at(fields, layout.amount)).isNotNull(),
        parsing.parse_day_month_year(parsing.field_at(fields, layout.due_date)).isNotNull(),
        parsing.parse_day_month_year(parsing.field_at(fields, layout.invoice_date)).isNotNull(),
        parsing.parse_customer_number(parsing.field_at(fields, layout.customer_id)).isNotNull(),
    ]
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    return F.coalesce(ok, F.lit(False))
