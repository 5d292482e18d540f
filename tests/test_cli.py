"""The command line runs jobs and the whole job from raw files."""

from __future__ import annotations

import datetime as dt
import os

import golden

from creditguard.__main__ import main


def _write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_run_job_writes_result(spark, sf0001, scratch, capsys):
    assert main(["run", "blocked_customers", "--tables", sf0001, "--write", f"{scratch}/blocked"]) == 0
    assert spark.read.parquet(f"{scratch}/blocked").count() > 0
    assert main(["run", "credit_report", "--tables", sf0001, "--max-exhaustion", "100", "--max-overdue-days",
                 "10000"]) == 0
    assert "credit_report:" in capsys.readouterr().out
