"""Command line: run a job and write its result.

    python -m creditguard run credit_report --tables /data/ar --write /data/out/report
    python -m creditguard from-files --exports '/in/unpaid_*.csv' --limits '/in/limits_*.csv' \\
        --output /data/credit --jdbc-url jdbc:mysql://db/credit --jdbc-table credit_report \\
        --jdbc-user report --jdbc-password-env REPORT_DB_PASSWORD

On a cluster, submit the same module file: ``spark-submit creditguard/__main__.py run ...``
with the package on the driver's path.

``--as-of`` (ISO time) and the ``--max-*`` options set the run; unset, they come
from the ``creditguard.*`` Spark configuration keys or the defaults. Database
passwords are read from the environment variable named by
``--jdbc-password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from creditguard.config import CreditPolicy, parse_as_of, settings_from_conf
from creditguard.plans import jobs
from creditguard.session import build_session
from creditguard.sinks import tables as sinks
from creditguard.streaming import jobs as stream_jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditguard", description=__doc__.splitlines()[0])
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--as-of", help="run time, e.g. 2026-06-30T12:00:00")
    common.add_argument("--max-exhaustion", type=float)
    common.add_argument("--max-due-share", type=float)
    common.add_argument("--max-overdue-days", type=int)
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", parents=[common], help="run one job over a folder of tables")
    run.add_argument("job", help="job name, e.g. credit_report or blocked_customers")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--output", help="folder for the tables a writing job maintains")
    run.add_argument("--write", help="write the result as Parquet to this new path (default: print a count)")

    files = sub.add_parser("from-files", parents=[common], help="the whole job from raw export and limit files")
    files.add_argument("--exports", required=True, nargs="+", help="export files or globs")
    files.add_argument("--limits", required=True, nargs="+", help="credit-limit files or globs")
    files.add_argument("--output", required=True, help="folder of the report history and quarantine tables")
    files.add_argument("--encoding", help="character set of the files, e.g. iso-8859-1 (default UTF-8)")
    files.add_argument("--jdbc-url")
    files.add_argument("--jdbc-table")
    files.add_argument("--jdbc-user")
    files.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    files.add_argument("--jdbc-connections", type=int, default=8, help="most connections of the SQL append")
    files.add_argument("--jdbc-driver")
    return parser


def _settings(spark, args):
    policy = None
    if any(v is not None for v in (args.max_exhaustion, args.max_due_share, args.max_overdue_days)):
        base = settings_from_conf(spark).policy
        policy = CreditPolicy(
            max_exhaustion=base.max_exhaustion if args.max_exhaustion is None else args.max_exhaustion,
            max_due_share=base.max_due_share if args.max_due_share is None else args.max_due_share,
            max_overdue_days=base.max_overdue_days if args.max_overdue_days is None else args.max_overdue_days)
    return settings_from_conf(spark, as_of=parse_as_of(args.as_of) if args.as_of else None, policy=policy)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    settings = _settings(spark, args)
    if args.command == "run":
        job = getattr(jobs, args.job, None) or getattr(stream_jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            raise SystemExit(f"unknown job: {args.job}")
        kwargs = {}
        code = job.__code__.co_varnames[:job.__code__.co_argcount]
        if "settings" in code:
            kwargs["settings"] = settings
        elif "policy" in code:
            kwargs["policy"] = settings.policy
        if "output" in code and args.output:
            kwargs["output"] = args.output
        result = job(spark, args.tables, **kwargs)
        if args.write:
            result.write.mode("errorifexists").parquet(args.write)
        else:
            print(f"{args.job}: {result.count()} rows")
        return 0
    result = jobs.credit_report_from_files(spark, args.exports, args.limits, args.output, settings,
                                           encoding=args.encoding)
    if args.jdbc_url:
        password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
        sinks.write_report_jdbc(result, args.jdbc_url, args.jdbc_table or "credit_report", user=args.jdbc_user,
                                password=password, driver=args.jdbc_driver,
                                num_partitions=args.jdbc_connections)
    print(f"credit report: {result.count()} rows, {result.where('Blocked = 1').count()} blocked")
    return 0


if __name__ == "__main__":
    sys.exit(main())
