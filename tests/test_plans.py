"""The report plan: pruned scans, partial aggregation, no Python evaluation."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import clean, exports, portfolio, report
from creditguard.sources import tables


def _formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_credit_report_plan(spark, sf001):
    df = report.credit_report(tables.open_items(spark, sf001), tables.credit_limits(spark, sf001), RunSettings())
    plan = _formatted_plan(df)
    assert plan.count("open_items.parquet]") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan and "partial_max_by" in plan
    assert "ReadSchema: struct<customer_id:bigint,due_date:date,amount:decimal(18,2)>" in plan


def test_dunning_list_pushes_filters_to_the_scan(spark, sf001):
    settings = RunSettings()
    items = tables.open_items(spark, sf001)
    rows = report.credit_report(items, tables.credit_limits(spark, sf001), settings)
    plan = _formatted_plan(portfolio.overdue_items_of_blocked(items, rows, settings.today))
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(due_date), GreaterThan(amount,0.00)" in plan


def test_a_large_debtor_is_spread_over_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(portfolio, "PART_ITEMS", 5)
    items = tables.open_items(spark, sf001)
    largest = items.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    rows = spark.createDataFrame([(largest, 1), (-1, 1)], "KdNr long, Blocked int")
    today = RunSettings().today
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = portfolio.overdue_items_of_blocked(items, rows, today)
        plan = _formatted_plan(found)
        tasks = found.groupBy(F.spark_partition_id()).count().count()
        ids = sorted(row["item_id"] for row in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+L, part#", plan)) == 2 and tasks > 2
    due = items.where((F.col("customer_id") == largest) & (F.col("amount") > 0) & (F.col("due_date") <= F.lit(today)))
    assert ids == sorted(row["item_id"] for row in due.collect()) and len(ids) > 10


def test_an_empty_report_has_a_row_for_each_policy(spark):
    rows = spark.createDataFrame([], "Credit_Limit_Exhaustion double, Due_In_Percent_Of_Total double, Oldest_Invoice int")
    counts = portfolio.blocked_counts_by_policy(rows).collect()
    assert len(counts) == 80 and all(row["blocked"] == row["customers"] == 0 for row in counts)


def test_exports_shuffle_no_line_text_and_spread_a_large_file(spark, sf001):
    lines, files = tables.export_lines(spark, sf001), tables.export_files(spark, sf001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plan = _formatted_plan(exports.repeated_export_lines(lines))
    counted = [block for block in plan.split("\n\n") if ") Exchange\n" in block and "count#" in block]
    assert counted and not any(" line#" in block or "[line#" in block for block in counted)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        one_file = clean.clean_invoices(lines).withColumn("export_id", F.lit(files.first()["export_id"]))
        rows = exports.reports_per_export(one_file, files, clean.latest_limits_from_file(tables.limit_lines(spark, sf001)),
                                          RunSettings())
        # The first exchange deals one file's items by debtor and date, after partial sums.
        first = [block for block in _formatted_plan(rows).split("\n\n") if ") Exchange\n" in block][0]
        keys = first.split("hashpartitioning(")[1]
        assert "customer_id" in keys and "due_date" in keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
