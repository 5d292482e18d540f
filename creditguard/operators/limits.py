"""Credit limits: the latest assignment per debtor and its use by the report.

Limit assignments are an append-only list in which the last line per debtor wins,
even a zero ("no limit") or a lower value. ``line_no`` orders the lines; the
winner is picked with ``max_by``, which Spark aggregates partially before the
shuffle, so repeated debtors never multiply rows in a later join.

The joins below are plain equi-joins without hints: Spark broadcasts the latest
limits only when their measured size is under ``autoBroadcastJoinThreshold``
(adaptive execution re-checks it at run time) and falls back to a sort-merge join
otherwise. Both sides are already aggregated per debtor, so the join is
one-to-one and cannot be skewed by a large debtor.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditguard.functions import rules
from creditguard.operators import measures
from creditguard.session import checkpoint_root


def latest_credit_limit(limits: DataFrame) -> DataFrame:
    """One row per debtor: the credit limit and ``line_no`` of its highest ``line_no``."""
    return limits.groupBy("customer_id").agg(
        F.max_by("credit_limit", "line_no").alias("credit_limit"),
        F.max("line_no").alias("line_no"),
    )


def invoiced_customers(items: DataFrame) -> DataFrame:
    """Distinct debtors of the open items (partially aggregated before the shuffle)."""
    return items.select("customer_id").distinct()


def attach_credit_limit(items: DataFrame, limits: DataFrame) -> DataFrame:
    """Each invoiced debtor with its reported limit: the latest limit, or -10 when it
    is missing or zero. Debtors with a limit but no item get no row."""
    latest = latest_credit_limit(limits).select("customer_id", F.col("credit_limit").alias("latest_limit"))
    return (invoiced_customers(items).join(latest, "customer_id", "left")
            .select("customer_id", rules.report_limit(F.col("latest_limit")).alias("Credit_Limit")))


def credit_limit_exhaustion(items: DataFrame, limits: DataFrame) -> DataFrame:
    """Open balance over the latest limit, two places; -10.0 without a usable limit."""
    latest = latest_credit_limit(limits).select("customer_id", F.col("credit_limit").alias("latest_limit"))
    return (measures.total_open(items).join(latest, "customer_id", "left")
            .select("customer_id",
                    rules.limit_exhaustion(F.col("Total_Open"), F.col("latest_limit")).alias("Credit_Limit_Exhaustion")))


def unused_credit_limits(items: DataFrame, limits: DataFrame) -> DataFrame:
    """Debtors whose latest limit is positive but who have no open item."""
    latest = latest_credit_limit(limits).where(F.col("credit_limit") > 0)
    return latest.join(invoiced_customers(items), "customer_id", "left_anti").select("customer_id", "credit_limit")


def customers_measured_with_limit(items: DataFrame, limits: DataFrame, today: date | Column,
                                  keys: list[str] | None = None) -> DataFrame:
    """Per-key measures joined to the debtor's latest limit (column ``latest_limit``,
    NULL when the debtor has no limit line)."""
    keys = keys or ["customer_id"]
    latest = latest_credit_limit(limits).select("customer_id", F.col("credit_limit").alias("latest_limit"))
    return measures.customer_measures(items, today, keys).join(latest, "customer_id", "left")


def with_previous(rows: DataFrame, key: str, order: str, value: str, partitions: int) -> DataFrame:
    """Each row with ``previous_<value>``: ``value`` on the row of the same ``key`` that
    comes just before it in ``order`` (NULL for a key's first row); ``order`` must be
    unique within a key.

    A window per key would send all rows of one key to one task. Instead the rows
    are range-partitioned by (key, order), which splits even a very large key into
    contiguous runs over several partitions; the previous row is taken within each
    (partition, key) run, and only the first row of a partition can have its
    predecessor elsewhere -- the last row of the nearest preceding non-empty
    partition. Those last rows form a summary of one row per partition, a size
    bounded by ``partitions``, joined back to the partition-first rows.

    The partition number is stored by a checkpoint (in the session's checkpoint
    folder) so that both uses see the same split even though range bounds come
    from sampling; the checkpoint also cuts the lineage.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(partitions, key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    run = Window.partitionBy("_part", key).orderBy(order)
    local = ranged.withColumn("_prev", F.lag(value).over(run)).withColumn("_first_in_run", F.row_number().over(run) == 1)
    row = F.struct(F.col(key).alias("k"), F.col(order).alias("o"), F.col(value).alias("v"))
    summary = ranged.groupBy("_part").agg(F.min(F.struct(F.col(key).alias("k"), F.col(order).alias("o"))).alias("first"),
                                          F.max_by(row, F.struct(F.col(key), F.col(order))).alias("last"))
    before = Window.orderBy("_part")
    boundary = summary.select("_part", "first", F.lag("last").over(before).alias("before")).where(
        F.col("before").isNotNull() & (F.col("before.k") == F.col("first.k")))
    carried = boundary.select("_part", F.col("first.k").alias("_bk"), F.col("first.o").alias("_bo"),
                              F.col("before.v").alias("_carried"))
    joined = local.join(F.broadcast(carried),
                        (local["_part"] == carried["_part"]) & (F.col(key) == F.col("_bk")) & (F.col(order) == F.col("_bo")),
                        "left")
    previous = F.when(F.col("_first_in_run") & F.col("_bk").isNotNull(), F.col("_carried")).otherwise(F.col("_prev"))
    return joined.select(*rows.columns, previous.alias(f"previous_{value}"))


def limit_change_history(limits: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every change of a debtor's effective credit limit in assignment order: the
    first assignment, then each line whose limit differs from the line before it.
    ``previous_limit`` is NULL for the first assignment."""
    n = partitions or int(limits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_previous(limits.select("customer_id", "line_no", "credit_limit", "changed_at"),
                            "customer_id", "line_no", "credit_limit", n)
    changed = F.col("previous_credit_limit").isNull() | (F.col("previous_credit_limit") != F.col("credit_limit"))
    return ordered.where(changed).select(
        "customer_id", "line_no", F.col("previous_credit_limit").alias("previous_limit"), "credit_limit", "changed_at")
