"""The report on the hand-worked case, from typed tables and from raw text."""

from __future__ import annotations

import golden
from pyspark.sql import functions as F

from creditguard.config import RunSettings
from creditguard.operators import clean, report
from creditguard.plans import jobs
from creditguard.sources.tables import CREDIT_LIMITS, EXPORT_FILES, EXPORT_LINES, LIMIT_LINES, OPEN_ITEMS, SCHEMAS


def _check(rows):
    got = {r.KdNr: r for r in rows}
    assert set(got) == set(golden.EXPECTED)
    for kdnr, (share, oldest, exhaustion, limit, total_open, total_due, blocked) in golden.EXPECTED.items():
        r = got[kdnr]
        assert r.Due_In_Percent_Of_Total == share, kdnr
        assert r.Oldest_Invoice == oldest, kdnr
        assert r.Credit_Limit_Exhaustion == exhaustion, kdnr
        assert r.Credit_Limit == limit, kdnr
        assert str(r.Total_Open) == total_open, kdnr
        assert str(r.Total_Due) == total_due, kdnr
        assert r.Blocked == blocked, kdnr
        assert r.Import_Date == golden.AS_OF


def test_report_from_tables(spark):
    items = spark.createDataFrame(golden.open_item_rows(), SCHEMAS[OPEN_ITEMS])
    limits = spark.createDataFrame(golden.limit_rows(), SCHEMAS[CREDIT_LIMITS])
    result = report.credit_report(items, limits, RunSettings(as_of=golden.AS_OF))
    assert result.columns == report.REPORT_COLUMNS
    _check(result.collect())


def test_typed_round_trip(spark):
    """Typing the rendered export text gives back the typed rows."""
    lines = spark.createDataFrame(golden.export_line_rows(), SCHEMAS[EXPORT_LINES])
    typed = clean.clean_invoices(lines).orderBy("line_id").collect()
    expected = golden.open_item_rows()
    assert len(typed) == len(expected)
    for got, want in zip(typed, expected):
        assert (got.customer_id, got.due_date, got.amount) == (want[2], want[5], want[6])
        assert got.invoice_date == want[4]
        assert got.customer_name == want[3]


def test_per_export_runs_use_their_own_cut_off(spark, scratch):
    folder = f"{scratch}/tables"
    rows = golden.export_line_rows(export_id=1) + [
        (2000 + line_id, 2, line_no, line) for (line_id, _, line_no, line) in golden.export_line_rows(export_id=2)]
    spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES]).write.parquet(f"{folder}/export_lines.parquet")
    spark.createDataFrame(golden.limit_line_rows(), SCHEMAS[LIMIT_LINES]).write.parquet(f"{folder}/limit_lines.parquet")
    files = [(1, "DE01", golden.AS_OF, None, "a.csv"), (2, "DE01", golden.AS_OF.replace(month=4, day=30), None, "a.csv")]
    spark.createDataFrame(files, SCHEMAS[EXPORT_FILES]).write.parquet(f"{folder}/export_files.parquet")
    result = jobs.credit_report_per_export(spark, folder, output=f"{scratch}/out")
    first = result.where(F.col("export_id") == 1).drop("export_id").collect()
    _check(first)
    second = {r.KdNr: r for r in result.where(F.col("export_id") == 2).collect()}
    assert second[1].Oldest_Invoice == 60
    assert second[3].Due_In_Percent_Of_Total == 1.0
