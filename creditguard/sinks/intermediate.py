"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditguard.session import work_folder

_listing: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later steps neither repeat the work before it nor depend on executors that hold
    its blocks, and they agree on every value even where a rerun would not.
    """
    path = work_folder(df.sparkSession, label)
    for tables in _listing:
        tables.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listed_tables() -> Iterator[list[str]]:
    """A list that fills with the folders that ``stored`` makes inside the ``with`` block."""
    tables: list[str] = []
    _listing.append(tables)
    try:
        yield tables
    finally:
        _listing.pop()


def remove_tables(spark: SparkSession, tables: list[str]) -> None:
    """Delete folders from ``listed_tables`` that nothing reads any more."""
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
