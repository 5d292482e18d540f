"""Typed open items rendered as export text and typed again come back unchanged."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import clean, report
from creditguard.sources import tables


def _render(items):
    """Export lines in the export's text forms, alternating the accepted variants."""
    odd = (F.col("item_id") % 2) == 1
    amount = F.replace(F.format_number("amount", 2), F.lit(","), F.lit("'"))
    due = F.when(odd, F.date_format("due_date", "d.M.yyyy")).otherwise(F.date_format("due_date", "dd.MM.yyyy"))
    invoice = F.when(odd, F.date_format("invoice_date", "dd.MM.yyyy")).otherwise(F.date_format("invoice_date", "d.M.yyyy"))
    customer = F.when(odd, F.replace(F.format_number("customer_id", 0), F.lit(","), F.lit("'"))) \
        .otherwise(F.col("customer_id").cast("string"))
    name = F.coalesce(F.replace("customer_name", F.lit(";"), F.lit(",")), F.lit(""))
    placed = {65: amount, 68: due, 69: invoice, 75: name, 84: customer}
    fields = [placed.get(i, F.lit("")) for i in range(85)]
    body = items.select(F.col("item_id").alias("line_id"), F.lit(1).cast("bigint").alias("export_id"),
                        (F.row_number().over(Window.orderBy("item_id")) + 1).cast("int").alias("line_no"),
                        F.concat_ws(";", *fields).alias("line"))
    header = items.sparkSession.createDataFrame([(0, 1, 1, "header")], body.schema)
    return header.unionByName(body)


def test_open_items_survive_rendering_and_typing(spark, sf001):
    items = tables.open_items(spark, sf001).where(F.col("invoice_date").isNotNull()).dropDuplicates(["item_id"])
    typed = clean.clean_invoices(_render(items))
    expected = items.select(F.col("item_id").alias("line_id"), "customer_id",
                            F.coalesce(F.replace("customer_name", F.lit(";"), F.lit(",")), F.lit("")).alias("customer_name"),
                            "invoice_date", "due_date", "amount")
    got = typed.select("line_id", "customer_id", "customer_name", "invoice_date", "due_date", "amount")
    # Both sides derive from the same scan, so they are compared as collected multisets.
    assert Counter(got.collect()) == Counter(expected.collect())
    assert clean.invoice_export_errors(_render(items)).count() == 0
    # The report over the typed text equals the report over the original items.
    lim = tables.credit_limits(spark, sf001)
    a = report.credit_report(typed, lim, RunSettings())
    b = report.credit_report(items, lim, RunSettings())
    assert Counter(a.collect()) == Counter(b.collect())
