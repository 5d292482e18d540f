"""Exact top-k inner products by branch and bound over columns.

Vectors are held in blocks with one row per dimension. For each query the products add up
one group of dimensions after the other. After each group the norms of what remains bound
the final score from both sides, and candidates that can't reach the k-th best are removed.
A task carries the best scores of its queries from block to block, so later blocks are cut sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditguard.llm.storage import share_package
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 256
DIMENSIONS = 16


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """``vectors`` (``vec_id``, ``parts``) in blocks of at most ``rows``, dimension by dimension."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            parts += batch["parts"].to_numpy(zero_copy_only=False).tolist()
            while len(ids) >= rows:
                yield block(ids[:rows], parts[:rows])
                ids, parts = ids[rows:], parts[rows:]
        if ids:
            yield block(ids, parts)

    def block(ids: list, parts: list) -> pa.RecordBatch:
        table = np.zeros((max(map(len, parts)), len(ids)))
        for k, own in enumerate(parts):
            table[:len(own), k] = own
        return pa.RecordBatch.from_pydict({
            f"{prefix}_ids": [np.array(ids, dtype=np.int64).tobytes()], f"{prefix}_table": [table.tobytes()]})

    return vectors.mapInArrow(gather, f"{prefix}_ids binary, {prefix}_table binary")


def best_of_block(query: np.ndarray, own_id: int, ids: np.ndarray, table: np.ndarray, rest: np.ndarray, k: int,
                  least: float = -np.inf) -> tuple:
    """The ids and scores of the ``k`` best columns of ``table``, ties to the smaller id; those below
    ``least`` may be missing. ``rest`` has the norms of all columns from each group of dimensions on."""
    alive = np.flatnonzero(ids != own_id)
    scores = np.zeros(len(alive))
    for group, begin in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(begin, begin + DIMENSIONS)
        scores += query[part] @ (table[part] if len(alive) == table.shape[1] else table[part][:, alive])
        if len(alive):
            reach = np.linalg.norm(query[begin + DIMENSIONS:]) * rest[group + 1][alive] * (1 + 1e-9)
            bound = np.partition(scores - reach, -k)[-k] if len(alive) > k else -np.inf
            kept = scores + reach >= max(bound, least)
            alive, scores = alive[kept], scores[kept]
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[order]], scores[order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both frames have ``vec_id`` and ``parts``, an array of whole numbers; shorter arrays count as
    filled with zeros. A query isn't compared with its own id, ties go to the smaller
    ``vec_id``, and with fewer than ``k`` candidates all are returned. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``. Null ids take no part.
    """
    share_package(vectors.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.array([], dtype=np.int64), np.array([])
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[f"{side}_ids"], dtype=np.int64) for side in ("vector", "query"))
                table, asked = (np.frombuffer(row[f"{side}_table"]).reshape(-1, len(own))
                                for side, own in (("vector", ids), ("query", query_ids)))
                width = max(len(table), len(asked))
                table, asked = (np.pad(x, ((0, width - len(x)), (0, 0))) for x in (table, asked))
                rest = [np.linalg.norm(table[begin:], axis=0) for begin in range(0, width + DIMENSIONS, DIMENSIONS)]
                for q, own in enumerate(query_ids.tolist()):
                    known, reached = best.get(own, none)
                    least = reached[-1] if len(known) == k else -np.inf
                    found, scores = best_of_block(asked[:, q], own, ids, table, rest, k, least)
                    if len(found):
                        known, reached = np.r_[known, found], np.r_[reached, scores]
                        order = np.lexsort((known, -reached))[:k]
                        best[own] = known[order], reached[order]
        queries = list(best)
        for begin in range(0, len(queries), QUERY_ROWS):
            part = queries[begin:begin + QUERY_ROWS]
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(part, [len(best[own][0]) for own in part]),
                "vec_id": np.concatenate([best[own][0] for own in part]),
                "score": np.concatenate([best[own][1] for own in part]).astype(np.int64)})

    # A stated set of queries against all rows: pairs of blocks, never pairs of rows. The blocks are
    # written down, as each is read once for every part of the other side.
    asked = queries.where("vec_id is not null").dropDuplicates(["vec_id"])
    pairs = stored(_blocks(vectors.where("vec_id is not null"), BLOCK_ROWS, "vector"), "vector-blocks").crossJoin(
        stored(_blocks(asked, QUERY_ROWS, "query"), "query-blocks"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``parts``: each component times ``scale``, rounded down. Vectors that are null or
    hold a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", parts.alias("parts"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of ``folder`` among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
