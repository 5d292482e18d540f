"""Find near-duplicate embeddings by cross-polytope hashing, and confirm them by their cosine.

A vector is turned by random signs and fast Hadamard transforms, three times each, and its
hash is the axis that it then lies nearest to. A table joins three such hashes. Each vector also
goes into the buckets of its second-nearest axes, so that neighbours meet even where an
axis changes between them. Vectors that share a bucket are compared roughly, with a bound of
the error, and then in double precision.
Links are never wrong; with twelve tables about one in a thousand at the threshold is missed.

Large buckets are cut into chunks, and pairs of chunks are compared in tasks of their own. A
pair that meets in several buckets counts in the first of them alone: where near copies fill the
same buckets over and over, the later ones cost one matrix product and list no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.operators.components import components
from creditguard.llm.storage import share_package
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

COSINE = 0.9
TABLES = 12
HASHES = 3
KEYS = HASHES + 1
CHUNK_ROWS = 1024
RUN = ["bucket", "one", "other"]
SMALL_RUN = 32
COMMON_BUCKETS = 64
SEED = 20


def _turned(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once for each row of ``signs``."""
    for own in signs:
        vectors, width = vectors * own, 1
        while width < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), -1)
            width *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The buckets of each vector, ``KEYS`` per table: that of all nearest axes, and those with one of
    them replaced by the second-nearest."""
    size = 1 << max(int(vectors.shape[1] - 1).bit_length(), 1)
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, HASHES, 3, size))
    keys = []
    for table in range(tables):
        axes = []
        for own in signs[table]:
            turned = _turned(padded, own)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axes.append(2 * best + (np.take_along_axis(turned, best, axis=1) < 0))
        for replaced in range(KEYS):
            key = np.full(len(vectors), table)
            for k, own in enumerate(axes):
                key = key * 2 * size + own[:, int(k == replaced)]
            keys.append(key)
    return np.stack(keys, axis=1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole runs of equal ``RUN`` columns from sorted batches, and where each begins and the last ends."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        keys = np.stack([rows[name].to_numpy() for name in RUN])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        if starts[-1]:
            yield rows.slice(0, starts[-1]), starts
        rest = rows.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists as a matrix; shorter lists are filled with zeros."""
    lists = column.combine_chunks()
    values, lengths = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    table = np.zeros((len(lengths), lengths.max()), values.dtype)
    table[np.arange(table.shape[1]) < lengths[:, None]] = values
    return table


def _sides(rows: pa.Table, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a run that are compared with each other: two chunks, or one with itself."""
    own = np.arange(begin, end)
    if rows["one"][begin].as_py() == rows["other"][begin].as_py():
        return own, own
    first = rows["chunk"].slice(begin, end - begin).to_numpy() == rows["one"][begin].as_py()
    return own[first], own[~first]


def _near(vectors: np.ndarray, slack: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows ``a`` and ``b`` have a product that reaches ``cosine`` with their ``slack``, as a matrix."""
    near = vectors[a] @ vectors[b].T + slack[a][:, None] + slack[b] >= cosine
    return np.triu(near, 1) if a is b else near


def _small_pairs(rows: pa.Table, starts: np.ndarray, vectors: np.ndarray, slack: np.ndarray,
                 cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs of rows of the same run, of all small runs at once. Runs of two chunks give pairs
    across them alone."""
    chunk, two = rows["chunk"].to_numpy(), rows["one"].to_numpy() != rows["other"].to_numpy()
    sizes = np.diff(starts)
    run, small = np.repeat(np.arange(len(sizes)), sizes), sizes <= SMALL_RUN
    found = [(np.array([], int), np.array([], int))]
    for step in range(1, sizes[small].max(initial=0)):
        a = np.flatnonzero(small[run[:-step]] & (run[step:] == run[:-step]))
        near = np.einsum("ij,ij->i", vectors[a], vectors[a + step]) + slack[a] + slack[a + step] >= cosine
        found.append((a[near], a[near] + step))
    a, b = map(np.concatenate, zip(*found))
    kept = (chunk[a] != chunk[b]) == two[a]
    return a[kept], b[kept]


def _large_runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where the runs begin and end that ``_small_pairs`` leaves out."""
    large = np.diff(starts) > SMALL_RUN
    return zip(starts[:-1][large], starts[1:][large])


def _met_before(keys: np.ndarray, bucket: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows ``a`` and ``b`` of ``bucket`` share one of the most common buckets before it, as a matrix."""
    both = np.union1d(a, b)
    before, sizes = np.unique(keys[both][keys[both] < bucket], return_counts=True)
    common = before[np.argsort(-sizes, kind="stable")[:COMMON_BUCKETS]]
    within = np.stack([(keys == key).any(axis=1) for key in common], axis=1).astype(np.float32) if len(common) else (
        np.zeros((len(keys), 1), np.float32))
    return within[a] @ within[b].T > 0


def _first_meeting(a: np.ndarray, b: np.ndarray, bucket: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which pairs meet in no bucket before this one."""
    none, own = np.iinfo(np.int64).max, np.arange(len(a))
    table = np.argmax(keys == bucket[:, None], axis=1) // KEYS
    for k in range(table[a].max(initial=-1) + 1):
        part, here = keys[:, k * KEYS:(k + 1) * KEYS], a[own]
        x, y = part[here], part[b[own]]
        least = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, none).min(axis=1)
        own = own[(table[here] < k) | (least == np.where(table[here] == k, bucket[here], none))]
    return own


def _links(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """For each row of the pairs ``a`` and ``b``: how many others it is linked with, and the smallest id
    that its links lead to."""
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), np.int64)
    label[order] = np.arange(len(ids))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        if (lower == label).all():
            break
        label = lower
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.union1d(a, b)
    return pa.RecordBatch.from_pydict(
        {"class_id": ids[linked], "links": links[linked].astype(np.int64), "least": ids[order][label[linked]]})


def similar_embeddings(embeddings: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """Link the rows of ``embeddings`` whose vectors have a cosine of ``cosine`` or more.

    Reads ``vec_id`` (an integer) and ``embedding`` alone. Returns ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable by links, itself included)
    and ``kept``, true for one row of each component. Vectors that are null, empty or zero, or hold
    a null or non-finite component, are linked with nothing. Equal vectors are hashed once.
    Vectors of different length are not compared.
    """
    spark = embeddings.sparkSession
    share_package(spark)
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("values", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    # Equal vectors share a 128-bit key.
    rows = rows.select("vec_id", F.when(usable, F.col("values")).alias("values")).withColumn(
        "key", F.when(F.col("values").isNotNull(), F.substring(F.sha2(F.to_json("values"), 256), 1, 32)))
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("values").alias("values"))
    classes = stored(classes, "distinct-vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["values"].to_numpy(zero_copy_only=False)
            lengths = np.array([len(x) for x in lists])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = np.stack(lists[own])
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = bucket_keys(units, tables) + (int(length) << 40)
                scale = np.abs(units).max(axis=1) / 127
                rough = np.rint(units / scale[:, None])
                # A product of rough vectors is off by less than the sum of both slacks.
                slack = 1.5 * np.linalg.norm(units - rough * scale[:, None], axis=1) + 1e-5
                yield pa.RecordBatch.from_arrays(
                    [batch["class_id"].take(pa.array(own)), batch["copies"].take(pa.array(own)), pa.array(list(units)),
                     pa.array(list(keys)), pa.array(list(rough.astype(np.int8))), pa.array(scale), pa.array(slack)],
                    ["class_id", "copies", "unit", "buckets", "rough", "scale", "slack"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _runs(batches):
            rough = (_matrix(rows["rough"]) * rows["scale"].to_numpy()[:, None]).astype(np.float32)
            slack, kept = rows["slack"].to_numpy(), np.zeros(len(rows), bool)
            for own in _small_pairs(rows, starts, rough, slack, cosine):
                kept[own] = True
            for begin, end in _large_runs(starts):
                a, b = _sides(rows, begin, end)
                found = _near(rough, slack, a, b, cosine)
                kept[a] |= found.any(axis=1)
                kept[b] |= found.any(axis=0)
            yield from rows.select(["class_id", "chunk", *RUN]).filter(pa.array(kept)).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _runs(batches):
            ids, copies, bucket = (rows[name].to_numpy() for name in ("class_id", "copies", "bucket"))
            keys, units, exact = _matrix(rows["buckets"]), _matrix(rows["unit"]), np.zeros(len(rows))
            a, b = _small_pairs(rows, starts, units, exact, cosine)
            first = _first_meeting(a, b, bucket, keys)
            yield _links(ids, copies, a[first], b[first])
            for begin, end in _large_runs(starts):
                a, b = _sides(rows, begin, end)
                fresh = ~_met_before(keys[begin:end], bucket[begin], a - begin, a - begin if a is b else b - begin)
                if fresh.any():
                    x, y = np.nonzero(_near(units, exact, a, b, cosine) & fresh)
                    first = _first_meeting(a[x], b[y], bucket, keys)
                    yield _links(ids[begin:end], copies[begin:end], a[x[first]] - begin, b[y[first]] - begin)

    vectors = stored(classes.select("class_id", "copies", "values").mapInArrow(
        hashed, "class_id long, copies long, unit array<double>, buckets array<long>, rough array<tinyint>, "
        "scale double, slack double"), "hashed-vectors")

    # Chunks of the buckets that hold more than one vector, then every pair of chunks.
    members = vectors.select("class_id", F.explode("buckets").alias("bucket"))
    chunks = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select(
        "bucket", F.ceil(F.col("size") / CHUNK_ROWS).cast("int").alias("chunks"))
    members = members.join(chunks, "bucket").withColumn("chunk", F.pmod(F.xxhash64("class_id"), F.col("chunks")).cast("int"))
    pairs = members.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("with")).select(
        "class_id", "bucket", "chunk", F.least("chunk", "with").alias("one"), F.greatest("chunk", "with").alias("other"))

    def in_runs(members: DataFrame, *columns: str) -> DataFrame:
        rows = members.join(vectors.select("class_id", *columns), "class_id")
        return rows.repartition(*RUN).sortWithinPartitions(*RUN)

    # Most buckets hold vectors that met by chance: one byte a component is enough to tell.
    pairs = in_runs(pairs, "rough", "scale", "slack").mapInArrow(
        near, "class_id long, chunk int, bucket long, one int, other int")
    found = stored(in_runs(pairs, "copies", "unit", "buckets").mapInArrow(
        link, "class_id long, links long, least long"), "vector-links")

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    joined = components(found.select("class_id", "least")).withColumnRenamed("node", "class_id")
    classes = (classes.select("key", "class_id", "copies").join(links, "class_id", "left").join(joined, "class_id", "left")
               .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "class_id").alias("component")))
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near duplicates among all embeddings of ``folder``."""
    return similar_embeddings(read_table(spark, folder, "embeddings"))
