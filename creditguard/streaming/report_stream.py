"""Keeping the credit report, the credit limits and the typed invoices current while
their inputs arrive as streams.

Design, shared by the three streams:

* The source is a file stream over a table's Parquet files; new files are new
  rows. Progress (source offsets) and operator state live in the checkpoint
  folder, so a stopped query resumes where it left off.
* Totals per debtor and due date, and the latest limit per debtor, are *streaming
  aggregations*: Spark keeps them in its state store. They depend neither on the
  arrival order nor on the run time, and nothing is dropped for being late (there
  is no watermark).
* A batch writes only the rows that it changes: the totals, limits and report rows of
  the debtors in it (``sinks.keyed``). A new run time or changed limits can change any
  debtor's row, so a resumed stream compares the whole report once.
* Alerts are the differences between one report and the next.
* Export lines keep no state: every micro-batch writes its rows into its own
  ``batch_id=<n>`` folder with overwrite, so a repeated batch replaces its rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from creditguard.config import RunSettings
from creditguard.operators import clean, measures
from creditguard.operators.limits import latest_credit_limit
from creditguard.operators.report import REPORT_COLUMNS, report_from_sums
from creditguard.sinks import keyed
from creditguard.sinks import tables as sinks
from creditguard.sources.tables import SCHEMAS

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` in ``folder`` (a Parquet file or a folder of
    Parquet files); files added later are picked up as new rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = folder.rstrip("/")
    # A glob keeps a single-file table readable as a stream; basePath stops the glob
    # from being read as a partition folder.
    return reader.option("basePath", base).parquet(f"{base}/{name}.parque[t]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def start_batches(stream: DataFrame, mode: str, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- the credit report and its alerts --------------------------------------------------------

TOTALS_KEYS = ["customer_id", "due_date"]
TOTALS_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("due_date", DateType()),
    StructField("open_amount", DecimalType(28, 2)),
    StructField("invoiced", DecimalType(28, 2)),
])
ALERT_SCHEMA = StructType([
    StructField("KdNr", LongType()),
    StructField("previous_blocked", IntegerType()),
    StructField("current_blocked", IntegerType()),
    StructField("alert", StringType()),
    StructField("Import_Date", TimestampNTZType()),
    StructField("report_version", LongType()),
])


def start_credit_report_stream(items: DataFrame, limits: DataFrame, settings: RunSettings, output: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the report while open items stream in.

    A batch computes the report of the debtors that it touches, with ``limits`` (credit-limit
    assignments) read whole. A resumed stream first computes the report of all items seen so far,
    so a later run time and changed limits also reach debtors without new items.
    """
    spark = items.sparkSession

    def publish(totals: DataFrame) -> None:
        latest = latest_credit_limit(limits).select("customer_id", F.col("credit_limit").alias("latest_limit"))
        sums = measures.sums_of_dated_totals(totals, settings.today_column())
        publish_report(report_from_sums(sums, latest, settings).select(*REPORT_COLUMNS), output)

    def totals_so_far() -> DataFrame:
        return keyed.read_keyed(spark, f"{output}/totals", TOTALS_KEYS, TOTALS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keyed.write_changes(batch, f"{output}/totals", TOTALS_KEYS, TOTALS_SCHEMA)
            publish(totals_so_far().join(batch.select("customer_id").distinct(), "customer_id", "left_semi"))
        finally:
            batch.unpersist()

    if keyed.newest_version(spark, f"{output}/totals"):
        publish(totals_so_far())
    return start_batches(measures.dated_totals(items), "update", handle, checkpoint, available_now)


def publish_report(rows: DataFrame, output: str) -> None:
    """Put those of ``rows`` that are new or differ from the current report into it, and store an alert
    for each debtor whose Blocked flag flips (a new debtor counts as not blocked before).

    The alerts are written first, under the number of the report's next version. If the run breaks
    off between the two, its retry compares with the same old report and replaces the alerts.
    """
    spark = rows.sparkSession
    version = keyed.newest_version(spark, f"{output}/report") + 1
    before = current_report(spark, output).select(F.col("KdNr"), F.struct(*REPORT_COLUMNS).alias("before"))
    changed = rows.join(before, "KdNr", "left").where(~F.struct(*REPORT_COLUMNS).eqNullSafe(F.col("before")))
    changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        previous = F.coalesce("before.Blocked", F.lit(0))
        alerts = changed.where(F.col("Blocked") != previous).select(
            "KdNr", previous.alias("previous_blocked"), F.col("Blocked").alias("current_blocked"),
            F.when(F.col("Blocked") == 1, "blocked").otherwise("released").alias("alert"), "Import_Date")
        alerts.write.mode("overwrite").parquet(f"{output}/alerts/report_version={version}")
        keyed.write_changes(changed, f"{output}/report", ["KdNr"], sinks.REPORT_SCHEMA)
    finally:
        changed.unpersist()


def current_report(spark: SparkSession, output: str) -> DataFrame:
    """The current report: one row per debtor."""
    return keyed.read_keyed(spark, f"{output}/report", ["KdNr"], sinks.REPORT_SCHEMA)


def blocked_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Every flip of Blocked from one published report to the next."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{output}/alerts")


# --- credit limits ------------------------------------------------------------------------------

LIMIT_SCHEMA = StructType([StructField("customer_id", LongType()), StructField("credit_limit", LongType()),
                           StructField("line_no", LongType())])


def start_latest_limits_stream(limits: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Maintain the latest limit per debtor (highest ``line_no``) while assignments
    stream in, in any order; an older line arriving late changes nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.write_changes(batch, f"{output}/current", ["customer_id"], LIMIT_SCHEMA)

    return start_batches(latest_credit_limit(limits), "update", handle, checkpoint, available_now)


def current_limits(spark: SparkSession, output: str) -> DataFrame:
    """The current limits: one row per debtor."""
    return keyed.read_keyed(spark, f"{output}/current", ["customer_id"], LIMIT_SCHEMA)


# --- export lines -------------------------------------------------------------------------------

INVOICE_COLUMNS = clean.INVOICE_COLUMNS


def start_export_ingest_stream(lines: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Type export lines as they arrive: valid data lines go to ``output/invoices``,
    the failing fields of invalid ones to ``output/quarantine``. Each line is
    classified on its own text, so batch boundaries and arrival order do not
    matter; no state is kept besides the source offsets."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = clean.parse_invoice_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(clean.valid_invoices(parsed), f"{output}/invoices", batch_id)
            write_batch(clean.errors_of_parsed(parsed), f"{output}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return start_batches(lines, "append", handle, checkpoint, available_now)


def ingested_invoices(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/invoices").select(*INVOICE_COLUMNS)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine").drop(BATCH_COLUMN)
