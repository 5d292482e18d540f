"""Run settings come from arguments, then Spark configuration, then defaults."""

from __future__ import annotations

import datetime as dt

from creditguard import config
from creditguard.plans import jobs
from creditguard.session import checkpoint_root, work_folder


def test_settings_from_configuration(spark, sf0001):
    keys = [config.CONF_AS_OF, config.CONF_MAX_EXHAUSTION, config.CONF_MAX_DUE_SHARE, config.CONF_MAX_OVERDUE_DAYS]
    try:
        spark.conf.set(config.CONF_AS_OF, "2026-07-31 12:00:00")
        spark.conf.set(config.CONF_MAX_EXHAUSTION, "1e15")
        spark.conf.set(config.CONF_MAX_DUE_SHARE, "2")
        spark.conf.set(config.CONF_MAX_OVERDUE_DAYS, "100000")
        s = config.settings_from_conf(spark)
        assert s.as_of == dt.datetime(2026, 7, 31, 12) and s.today == dt.date(2026, 7, 31)
        assert s.policy == config.CreditPolicy(1e15, 2.0, 100000)
        rows = jobs.credit_report(spark, sf0001)
        assert rows.where("Blocked = 1").count() == 0
        assert {r[0] for r in rows.select("Import_Date").distinct().collect()} == {dt.datetime(2026, 7, 31, 12)}
        explicit = config.settings_from_conf(spark, as_of="2026-01-01T00:00:00", policy=config.CreditPolicy())
        assert explicit.as_of == dt.datetime(2026, 1, 1) and explicit.policy == config.CreditPolicy()
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert config.settings_from_conf(spark) == config.RunSettings()


def test_work_folders_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_run_ids_sort_like_times():
    early = config.RunSettings(as_of=dt.datetime(2026, 6, 9, 23, 59, 59))
    late = config.RunSettings(as_of=dt.datetime(2026, 6, 10, 0, 0, 0))
    assert early.run_id() < late.run_id()
