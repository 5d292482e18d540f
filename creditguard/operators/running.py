"""Running totals and ranks over groups of any size.

A window per group sorts the whole group in one task, which fails for a debtor that
holds a large share of all items, and for a total over a whole table. Here the rows are
range-partitioned by group and order, so that a large group becomes a row of neighbouring
ranges. Each range is summed on its own, and the totals of the ranges before it (one row
per range and group) are carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditguard.sinks.intermediate import stored

RANGE = "range of rows"


def with_running_totals(rows: DataFrame, keys: list[str], order: list[Column], totals: dict[str, Column],
                        partitions: int | None = None) -> DataFrame:
    """``rows`` with, for each entry of ``totals``, the sum of its expression over the rows of the
    same ``keys`` up to and including this one in ``order``. ``F.lit(1)`` gives the rank.

    No ``keys`` means one total over all rows. Keys must not be null, the expressions neither,
    and ``order`` must tell the rows of a group apart. ``partitions`` is the number of ranges,
    by default that of shuffle partitions.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(RANGE, F.spark_partition_id())
    ranged = stored(ranged, "ordered-rows")
    group = [RANGE, *keys]
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges_before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*group).agg(*[F.sum(value).alias(name) for name, value in totals.items()]).select(
        *group, *[F.sum(name).over(ranges_before).alias(f"{name} before") for name in totals])
    within = ranged.select("*", *[F.sum(value).over(so_far).alias(name) for name, value in totals.items()])
    return within.join(carried, group).select(*rows.columns, *[
        (F.col(name) + F.coalesce(F.col(f"{name} before"), F.lit(0))).alias(name) for name in totals])
