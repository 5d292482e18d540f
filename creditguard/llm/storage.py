"""What the operators share: decisions about single rows of a table, and the package itself on
the workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.sinks.intermediate import stored

FILE, ROW = "file of the row", "row of the file"
BLOCK = "block of rows"
BATCH_ROWS = 1000

_shared_with: dict[str, str] = {}


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the place of each row: a hash of its Parquet file's path, and its number there.

    What is decided about a row finds back to it by its place, also where ``doc_id`` is repeated or
    null, without a copy of the table. Only rows that don't come straight from Parquet files
    are stored first.
    """
    place = [F.xxhash64("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW)]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return stored(docs, "rows-with-places").select("*", *place)


def repeated_rows(placed: DataFrame, times: DataFrame, most: int) -> DataFrame:
    """The rows of ``placed`` (from ``with_places``), each as often as the column ``times`` of the table
    ``times`` says for its place, at most ``most`` times; rows without an entry go.

    The numbers of 64 neighbouring rows are packed into a few integers, bit by bit. So the table is
    small enough to be sent to the texts, up to tens of millions of rows, instead of texts to it.
    """
    bits = [f"bit {k}" for k in range(most.bit_length())]
    place = F.expr(f"cast(`{ROW}` % 64 as int)")
    packed = times.groupBy(FILE, F.floor(F.col(ROW) / 64).alias(BLOCK)).agg(*[
        F.expr(f"bit_or(if(times & {1 << k} != 0, shiftleft(1L, cast(`{ROW}` % 64 as int)), 0L))").alias(bit)
        for k, bit in enumerate(bits)])
    found = placed.withColumn(BLOCK, F.floor(F.col(ROW) / 64)).join(stored(packed, "row-decisions"), [FILE, BLOCK])
    count = sum((F.getbit(bit, place).cast("int") * (1 << k) for k, bit in enumerate(bits)), F.lit(0))
    names = [name for name in placed.columns if name not in (FILE, ROW)]
    return found.select(*[F.col(f"`{name}`") for name in names], F.explode(F.array_repeat(F.lit(0), count)).alias(BLOCK)).drop(BLOCK)


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs that run inside the ``with`` block hand texts to Python workers ``rows`` at a time at most.

    An executor holds the batch of each running task several times over, outside the heap and in
    the worker. With Spark's default of 10,000 texts that is a few hundred megabytes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= rows:
        spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def share_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once for each application.

    Workers import it then, wherever the driver found it, and keep what they load
    (tokenizers, word tables) from one task to the next.
    """
    context = spark.sparkContext
    if _shared_with.get("application") != context.applicationId:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(str(Path(tempfile.mkdtemp(prefix="package-")) / package.name), "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shared_with["application"] = context.applicationId
