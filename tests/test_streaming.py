"""Streams end equal to the batch results, whatever the batch cuts and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import clean, limits, report
from creditguard.sources import tables
from creditguard.streaming import jobs as stream_jobs
from creditguard.streaming import report_stream as rs


def _split_table(spark, source_folder, name, target_folder, parts, order):
    """Write a table as several files ordered by ``order`` (a simulated arrival)."""
    df = tables.read_table(spark, source_folder, name)
    bucket = F.ntile(parts).over(Window.orderBy(*order))
    staged = df.withColumn("_part", bucket)
    paths = []
    for i in range(1, parts + 1):
        path = f"{target_folder}/stage/{name}-{i}"
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(spark, paths, target, name):
    """Publish staged files into the stream's folder one part at a time."""
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    for path in paths:
        for n, f in enumerate(sorted(glob.glob(f"{path}/part-*.parquet"))):
            shutil.copy(f, f"{target}/{name}.parquet/{os.path.basename(path)}-{n}.parquet")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_stream_survives_restart_and_batch_cuts(spark, sf001, scratch):
    parts = _split_table(spark, sf001, tables.OPEN_ITEMS, scratch, 4, ["loaded_at", "item_id"])
    folder = f"{scratch}/live"
    out = f"{scratch}/out"
    _move_files(spark, parts[:2], folder, tables.OPEN_ITEMS)
    spark.read.parquet(f"{sf001}/credit_limits.parquet").write.parquet(f"{folder}/credit_limits.parquet")
    stream_jobs.stream_blocked_alerts(spark, folder, output=out, max_files_per_trigger=1)
    _move_files(spark, parts[2:], folder, tables.OPEN_ITEMS)
    current = stream_jobs.stream_credit_report(spark, folder, output=out, max_files_per_trigger=1)
    batch = report.credit_report(tables.open_items(spark, sf001), tables.credit_limits(spark, sf001), RunSettings())
    _same(current, batch)
    # Alerts take turns for each debtor, begin with a block, and end with its current flag.
    alerts = stream_jobs.stream_blocked_alerts(spark, folder, output=out, max_files_per_trigger=1)
    by_debtor = Window.partitionBy("KdNr").orderBy("report_version")
    wrong = alerts.withColumn("before", F.coalesce(F.lag("current_blocked").over(by_debtor), F.lit(0))).where(
        "previous_blocked <> before or current_blocked = before or alert <> if(current_blocked = 1, 'blocked', 'released')")
    assert wrong.count() == 0
    last = alerts.groupBy("KdNr").agg(F.max_by("current_blocked", "report_version").alias("Blocked"))
    _same(last.where("Blocked = 1").select("KdNr"), batch.where("Blocked = 1").select("KdNr"))


def test_resumed_stream_takes_a_later_day_and_new_limits(spark, scratch):
    """Debtor 1's item falls due, debtor 2's limit rises and debtor 3's falls; no item is new."""
    day = dt.date(2026, 6, 30)
    items = spark.createDataFrame([(1, 1, day + dt.timedelta(days=5), 100), (2, 2, day + dt.timedelta(days=60), 900),
                                   (3, 3, day + dt.timedelta(days=60), 900), (4, 3, day, -50)],
                                  "item_id long, customer_id long, due_date date, amount long")
    items = items.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    items.write.parquet(f"{scratch}/open_items.parquet")
    stream = spark.readStream.schema(items.schema).parquet(f"{scratch}/open_items.parquet")
    runs = [(dt.datetime(2026, 6, 30, 12), [(1, 1000, 1), (2, 100, 2), (3, 1000, 3)]),
            (dt.datetime(2026, 8, 20, 12), [(1, 1000, 1), (2, 100, 2), (3, 1000, 3), (2, 5000, 4), (3, 100, 5)])]
    for as_of, lines in runs:
        given = spark.createDataFrame(lines, "customer_id long, credit_limit long, line_no long")
        settings = RunSettings(as_of=as_of)
        rs.start_credit_report_stream(stream, given, settings, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        _same(rs.current_report(spark, f"{scratch}/out"), report.credit_report(items, given, settings))
    alerts = rs.blocked_alerts(spark, f"{scratch}/out")
    found = {(r.KdNr, r.alert, r.report_version) for r in alerts.collect()}
    assert found == {(2, "blocked", 1), (1, "blocked", 2), (2, "released", 2), (3, "blocked", 2)}


def test_a_batch_writes_only_what_it_changes(spark, scratch):
    day = dt.date(2026, 6, 1)
    items = spark.range(500).select(F.col("id").alias("customer_id"), F.lit(day).alias("due_date"),
                                    F.lit(10).cast("decimal(18,2)").alias("amount"))
    given = spark.createDataFrame([(1, 1000, 1)], "customer_id long, credit_limit long, line_no long")
    settings = RunSettings(as_of=dt.datetime(2026, 6, 30, 12))
    for rows in (items, items.where("customer_id % 50 = 0")):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(items.schema).parquet(f"{scratch}/in")
        rs.start_credit_report_stream(stream, given, settings, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    for table in ("totals", "report"):
        assert spark.read.parquet(f"{scratch}/out/{table}/even/change-2").count() == 10
    assert rs.current_report(spark, f"{scratch}/out").count() == 500


def test_latest_limits_stream_any_order(spark, sf001, scratch):
    parts = _split_table(spark, sf001, tables.CREDIT_LIMITS, scratch, 3, [F.col("line_no").desc()])
    folder = f"{scratch}/live"
    _move_files(spark, parts, folder, tables.CREDIT_LIMITS)
    current = stream_jobs.stream_latest_limits(spark, folder, output=f"{scratch}/out", max_files_per_trigger=1)
    _same(current, limits.latest_credit_limit(tables.credit_limits(spark, sf001)))


def test_export_ingest_restart(spark, sf001, scratch):
    parts = _split_table(spark, sf001, tables.EXPORT_LINES, scratch, 3, [F.col("line_id").desc()])
    folder = f"{scratch}/live"
    out = f"{scratch}/out"
    _move_files(spark, parts[:1], folder, tables.EXPORT_LINES)
    stream_jobs.stream_export_ingest(spark, folder, output=out, max_files_per_trigger=1)
    _move_files(spark, parts[1:], folder, tables.EXPORT_LINES)
    typed = stream_jobs.stream_export_ingest(spark, folder, output=out, max_files_per_trigger=1)
    lines = tables.export_lines(spark, sf001)
    _same(typed, clean.clean_invoices(lines))
    _same(rs.quarantined_lines(spark, out), clean.invoice_export_errors(lines))
