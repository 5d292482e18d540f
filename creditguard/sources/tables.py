"""Loaders for the Parquet tables of the receivables store.

A table folder holds one ``<name>.parquet`` dataset per table. Only the columns a
job uses are read: Catalyst prunes the Parquet scan to them and pushes filters
into it, so loading a table here costs nothing until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPEN_ITEMS = "open_items"
CREDIT_LIMITS = "credit_limits"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
LIMIT_LINES = "limit_lines"
REPORT_LOG = "report_log"

# Column order of each table, as stored.
SCHEMAS = {
    OPEN_ITEMS: "item_id bigint, ledger string, customer_id bigint, customer_name string, "
                "invoice_date date, due_date date, amount decimal(18,2), loaded_at timestamp_ntz",
    CREDIT_LIMITS: "line_no bigint, customer_id bigint, credit_limit bigint, changed_at timestamp_ntz",
    EXPORT_FILES: "export_id bigint, ledger string, exported_at timestamp_ntz, received_at timestamp_ntz, "
                  "file_name string",
    EXPORT_LINES: "line_id bigint, export_id bigint, line_no int, line string",
    LIMIT_LINES: "line_no bigint, file_name string, line string",
    REPORT_LOG: "KdNr bigint, Due_In_Percent_Of_Total double, Oldest_Invoice int, Credit_Limit_Exhaustion double, "
                "Credit_Limit bigint, Total_Open decimal(28,2), Total_Due decimal(28,2), "
                "Import_Date timestamp_ntz, Blocked int",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def open_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OPEN_ITEMS)


def credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CREDIT_LIMITS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_FILES)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_LINES)


def limit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LIMIT_LINES)


def report_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_LOG)
