"""Appends are idempotent per run, the status merge is repeatable, JDBC writes by name."""

from __future__ import annotations

import datetime as dt
import os

import golden
import pytest
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import history, report
from creditguard.plans import jobs
from creditguard.sinks import keyed
from creditguard.sources.tables import CREDIT_LIMITS, OPEN_ITEMS, SCHEMAS


def _report(spark, as_of=golden.AS_OF):
    items = spark.createDataFrame(golden.open_item_rows(), SCHEMAS[OPEN_ITEMS])
    limits = spark.createDataFrame(golden.limit_rows(), SCHEMAS[CREDIT_LIMITS])
    return report.credit_report(items, limits, RunSettings(as_of=as_of))


def test_write_report_keeps_history_and_appends_once(spark, sf001, scratch):
    out = f"{scratch}/history"
    first = jobs.write_report(spark, sf001, output=out).count()
    again = jobs.write_report(spark, sf001, output=out)
    log = spark.read.parquet(f"{sf001}/report_log.parquet")
    run = jobs.credit_report(spark, sf001)
    assert first == again.count() == log.count() + run.count()
    assert again.exceptAll(log.unionByName(run)).count() == 0


def test_merge_status_keeps_absent_and_replaces_present(spark):
    old = _report(spark).where(F.col("KdNr") <= 5)
    new = _report(spark, golden.AS_OF + dt.timedelta(days=1)).where(F.col("KdNr") >= 4)
    merged = {r.KdNr: r.Import_Date for r in history.merge_status(old, new).collect()}
    assert sorted(merged) == list(range(1, 11))
    assert all(merged[k] == golden.AS_OF for k in (1, 2, 3))
    assert all(merged[k] == golden.AS_OF + dt.timedelta(days=1) for k in range(4, 11))


def test_keyed_table_over_many_versions_and_a_broken_write(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "CHANGES", 3)
    schema = spark.createDataFrame([], "k int, other int, v string").schema
    table, expected = f"{scratch}/t", {}
    assert keyed.read_keyed(spark, table, ["k", "other"], schema).count() == 0
    for version in range(1, 12):
        rows = [(k, None, f"{version}") for k in (version % 4, version % 7 + 10)]
        expected |= {k: v for k, _, v in rows}
        changed = spark.createDataFrame(rows, schema)
        broken = changed.withColumn("v", F.raise_error(F.lit("stopped while writing")).cast("string"))
        with pytest.raises(Exception, match="stopped while writing"):
            keyed.write_changes(broken, table, ["k", "other"], schema)
        assert keyed.newest_version(spark, table) == version - 1
        keyed.write_changes(changed, table, ["k", "other"], schema)
        found = keyed.read_keyed(spark, table, ["k", "other"], schema).collect()
        assert len(found) == len(expected) and {r.k: r.v for r in found} == expected
    keyed.write_changes(changed.limit(0), table, ["k", "other"], schema)
    assert keyed.newest_version(spark, table) == 11

