"""Running totals over groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over the rows of the same group before each row.

    Rows are ordered by ``bucket`` and then by ``order``. Each bucket of a group is summed on its
    own, and the totals of the buckets are carried over. With about as many buckets as a
    bucket has rows, neither step gathers a large group in one task.
    """
    before = (Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("bucket_total"))
    totals = totals.select(group, bucket, F.coalesce(F.sum("bucket_total").over(
        Window.partitionBy(group).orderBy(bucket).rowsBetween(*before)), F.lit(0)).alias("bucket_base"))
    within = F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*before))
    return (df.withColumn(name, F.coalesce(within, F.lit(0))).join(totals, [group, bucket])
            .withColumn(name, F.col(name) + F.col("bucket_base")).drop("bucket_base"))
