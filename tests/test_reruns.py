"""Reruns and restarts neither lose nor keep rows that they shouldn't. The lines are made up."""

from __future__ import annotations

import datetime as dt

from creditguard.config import RunSettings
from creditguard.plans import jobs


def test_history_survives_an_interrupted_copy_and_an_equal_time(spark, sf0001, scratch):
    history = spark.read.parquet(f"{sf0001}/report_log.parquet")
    latest = history.selectExpr("max(Import_Date)").first()[0]
    assert isinstance(latest, dt.datetime)
    target = f"{scratch}/history"
    history.limit(1).write.parquet(f"{target}/run_id=history-started")
    (tmp := history.limit(0)).write.mode("overwrite").parquet(f"{target}/run_id=history-started")
    settings = RunSettings(as_of=latest)
    run = jobs.credit_report(spark, sf0001, settings).count()
    assert jobs.write_report(spark, sf0001, target, settings).count() == history.count() + run
    assert jobs.write_report(spark, sf0001, target, settings).count() == history.count() + run
    assert tmp.count() == 0


def test_a_folder_loaded_again_leaves_each_line_once(spark, tmp_path):
    texts = {"1/unpaid items.csv": "head\r\n Müller\x01;€5 \r\n\r\n", "2/unpaid items.csv": "head\r\n\"x\"\r\n", "3.csv": "a"}
    for name, text in texts.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode("windows-1252"))
    other = tmp_path / "other"
    other.mkdir()
    (other / "3.csv").write_bytes(b"b")
    table = str(tmp_path / "lines")
    jobs.load_export_lines(spark, str(other), table)
    for spelling in (str(tmp_path / "in"), f"file:{tmp_path}/in/"):
        rows = jobs.load_export_lines(spark, spelling, table).collect()
        assert sorted((r.path, r.line_no, r.line) for r in rows) == [
            ("1/unpaid items.csv", 1, "head"), ("1/unpaid items.csv", 2, " Müller\x01;€5 "), ("1/unpaid items.csv", 3, ""),
            ("2/unpaid items.csv", 1, "head"), ("2/unpaid items.csv", 2, '"x"'), ("3.csv", 1, "a")]
    assert spark.read.parquet(table).count() == 7
