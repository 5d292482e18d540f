"""Tables with one row per key that change a few rows at a time, such as a stream's results.

A write adds only the rows that changed, as a new version; of the rows with one key, that of
the newest version counts. After every ``CHANGES`` versions all current rows are written
together as a new base, and reading starts from there. The folders take turns: a version
overwrites that of two bases ago, so the last state stays readable until the new one is
complete, and neither the number of folders nor the work of a write grows with past writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION_COLUMN = "table_version"
CHANGES = 64


def _base(path: str, generation: int) -> str:
    return f"{path}/{'odd' if generation % 2 else 'even'}/base"


def _change(path: str, version: int) -> str:
    return f"{path}/{'odd' if version // CHANGES % 2 else 'even'}/change-{version % CHANGES}"


def _complete_folders(spark: SparkSession, path: str) -> set[str]:
    """The folders of finished writes, as their last two names."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {"/".join(status.getPath().getParent().toString().split("/")[-2:]) for status in found or []}


def _state(spark: SparkSession, path: str) -> tuple[int, int]:
    """The newest version that has rows (0: none) and the version of the base before it (0: none)."""
    complete = _complete_folders(spark, path)
    versions = StructType([StructField(VERSION_COLUMN, LongType())])
    bases = [spark.read.schema(versions).parquet(_base(path, g)).first() for g in (0, 1)
             if _base("", g).strip("/") in complete]
    base = max((row[0] for row in bases if row), default=0)
    generation = (base + 1) // CHANGES
    folders = [_change(path, generation * CHANGES + k) for k in range(CHANGES)
               if _change("", generation * CHANGES + k).strip("/") in complete]
    newest = spark.read.schema(versions).parquet(*folders).agg(F.max(VERSION_COLUMN)).first()[0] if folders else None
    return max(newest or 0, base), base


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the last complete version that has rows; 0 if there is none."""
    return _state(spark, path)[0]


def _read(spark: SparkSession, path: str, keys: list[str], schema: StructType, newest: int, base: int) -> DataFrame:
    full = StructType([*schema.fields, StructField(VERSION_COLUMN, LongType())])
    parts = []
    changes = [_change(path, version) for version in range(max(base + 1, 1), newest + 1)]
    if changes:
        others = [name for name in schema.names if name not in keys]
        latest = spark.read.schema(full).parquet(*changes).groupBy(*keys).agg(
            F.max_by(F.struct(*others), VERSION_COLUMN).alias("row")).select(*keys, "row.*").select(*schema.names)
        parts.append(latest)
    if base:
        rows = spark.read.schema(full).parquet(_base(path, (base + 1) // CHANGES)).select(*schema.names)
        if changes:
            same_key = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(latest[k]) for k in keys])
            rows = rows.join(latest, same_key, "left_anti")
        parts.append(rows)
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current row of every key; none if nothing was written yet."""
    return _read(spark, path, keys, schema, *_state(spark, path))


def write_changes(rows: DataFrame, path: str, keys: list[str], schema: StructType) -> None:
    """Add or replace ``rows``, at most one for each key. A write that broke off can be repeated."""
    spark = rows.sparkSession
    newest, base = _state(spark, path)
    version = newest + 1
    if version % CHANGES == 0 and base != newest:
        current = _read(spark, path, keys, schema, newest, base)
        current.withColumn(VERSION_COLUMN, F.lit(newest).cast("long")).write.mode("overwrite").parquet(
            _base(path, version // CHANGES))
    (rows.select(*schema.names, F.lit(version).cast("long").alias(VERSION_COLUMN))
     .write.mode("overwrite").parquet(_change(path, version)))
