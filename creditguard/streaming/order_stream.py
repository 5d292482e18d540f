"""Holding or releasing orders as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from creditguard.operators.orders import held_orders
from creditguard.sinks.intermediate import stored
from creditguard.streaming.report_stream import BATCH_COLUMN, start_batches, write_batch

DECISION_SCHEMA = StructType([StructField("order_id", LongType()), StructField("KdNr", LongType()),
                              StructField("held", BooleanType())])


def start_order_release_stream(orders: DataFrame, report_rows: DataFrame, output: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append a decision for every order of the stream ``orders`` (``order_id``, ``customer_id``) to the
    decision table in ``output``, by the report that is current when the stream starts.

    The debtors' status is written down once, so no batch computes the report again. Each batch
    writes a folder of its own; a batch that a stop broke off is repeated and replaces it, so
    every order is decided exactly once.
    """
    status = stored(report_rows.select("KdNr", "Blocked"), "debtor-status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(held_orders(batch, status), f"{output}/decisions", batch_id)

    return start_batches(orders, "append", handle, f"{output}/_checkpoint", available_now)


def order_decisions(spark: SparkSession, output: str) -> DataFrame:
    """All decisions so far."""
    return spark.read.schema(DECISION_SCHEMA).parquet(f"{output}/decisions").drop(BATCH_COLUMN)
