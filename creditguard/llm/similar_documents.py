"""Find all documents whose sets of word n-grams (shingles) are similar, with a token-group matrix.

1. Every shingle is counted over all texts. A shingle that no other text has can't be part
   of an overlap, so a text with too many of those has no partner and is done.
2. The others are put into groups of similar texts by their smallest shared shingle. The matrix
   says which shingles the texts of a group have among them.
3. A text that is similar to one of a group shares one of its rarest shingles with it. The
   matrix turns these shingles into groups to look at. There the union of the group's shingles
   bounds the overlap with each member, and only a group that can reach the threshold is
   opened and compared member by member.

A shingle that very many texts share would fill the memory of the task that counts it. Such common
shingles are found first, from partial counts. They take the last places among the shingles by
rarity and stay with their texts.

Texts with equal sets count as one throughout. A group reports how its texts hang together,
not every pair, so large groups of near copies stay small in the output. Links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.encoding import kept, make_room
from creditguard.llm.storage import FILE, ROW, repeated_rows, share_package, small_batches, with_places
from creditguard.operators.components import components
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_TEXTS = 128
SLICE_TEXTS = 1024
BATCH_SHINGLES = 1_000_000
RANGE_SHINGLES = 2_000_000
COMMON_TEXTS = 20_000
MOST_COMMON = 200_000
BATCH_TEXTS = 10
UNCOUNTED = 1 << 62


class WordHashes(dict):
    """Maps a word to its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; of all words if there are
    fewer. Words end at ASCII white space, and A to Z count as lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    known = kept(WordHashes)
    if len(known) > 250_000:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    mixed = np.full(max(len(words) - width + 1, 0) if words else 0, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any similar one, at least."""
    return -(-size * percent // 100)


def _pack(kind: str, owner: int, sets: np.ndarray, sizes: np.ndarray, counts: np.ndarray, *values: np.ndarray) -> dict:
    return {kind: owner, "sets": sets.tobytes(), "sizes": sizes.tobytes(), "counts": counts.tobytes(),
            **{name: value.tobytes() for name, value in zip(("tokens", "uses"), values)}}


def _unpack(rows: pd.DataFrame, *names: str) -> list[np.ndarray]:
    """Set, size and the named values for each shingle of packed rows."""
    sets, sizes, counts = (np.frombuffer(b"".join(rows[name]), dtype=np.int64) for name in ("sets", "sizes", "counts"))
    return [np.repeat(sets, counts), np.repeat(sizes, counts),
            *[np.frombuffer(b"".join(rows[name]), dtype=kind) for name, kind in zip(names, ("<u8", "<i8"))]]


def _often_shared(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that at least ``BATCH_TEXTS`` of ``texts`` have, with the number of these texts."""
    tokens = np.sort(np.concatenate(texts))
    spread = BATCH_TEXTS - 1
    found = np.unique(tokens[spread:][tokens[spread:] == tokens[:max(len(tokens) - spread, 0)]])
    return found, np.searchsorted(tokens, found, "right") - np.searchsorted(tokens, found)


def _measured(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each row with the size and id of its shingle set instead of its text. Rows with a ``token`` follow
    that stand for no document: a shingle that many texts of a portion have, and their number."""
    seen, texts, total, fields = set(), [], 0, []

    def shared() -> pa.RecordBatch:
        tokens, uses = _often_shared(texts)
        return pa.RecordBatch.from_arrays(
            [*[pa.nulls(len(tokens), field.type) for field in fields], pa.nulls(len(tokens), pa.int64()),
             pa.nulls(len(tokens), pa.int64()), pa.array(tokens.view(np.int64)), pa.array(uses, pa.int64())],
            [*[field.name for field in fields], "n_shingles", "set_id", "token", "uses"])

    for batch in batches:
        sizes, sets = [], []
        fields = [field for field in batch.schema if field.name != "text"]
        for text in batch["text"]:
            own = shingles(text.as_py(), width)
            sizes.append(len(own))
            sets.append(_set_id(own))
            if len(own) and sets[-1] not in seen:
                seen.add(sets[-1])
                texts.append(own)
                total += len(own)
            if total >= BATCH_SHINGLES:
                yield shared()
                seen, texts, total = set(), [], 0
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*[batch[field.name] for field in fields], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), none, none],
            [*[field.name for field in fields], "n_shingles", "set_id", "token", "uses"])
    if texts:
        yield shared()


def _common_shingles(counted: DataFrame, total: int, common_texts: int) -> np.ndarray:
    """Sorted hashes of the shingles that at least ``common_texts`` texts have by the partial counts, and at
    least one in ``MOST_COMMON`` of all ``total`` shingles is: so there are never more than that."""
    found = counted.groupBy("token").agg(F.sum("uses").alias("uses")).where(
        F.col("uses") >= max(common_texts, -(-total // MOST_COMMON))).select("token").toPandas()
    return np.sort(found["token"].to_numpy(dtype=np.int64).view(np.uint64))


def _by_range(batches: Iterator[pa.RecordBatch], width: int, ranges: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of all texts, dealt to hash ranges; one row per range and portion. Those in ``common``
    are dealt by their text instead, to as many ranges that follow."""

    def dealt(texts: dict[int, np.ndarray]) -> pa.RecordBatch:
        sets, sizes = np.array(list(texts), dtype=np.int64), np.array([len(x) for x in texts.values()])
        tokens = np.concatenate(list(texts.values()))
        owner = np.repeat(np.arange(len(sets)), sizes)
        place = (tokens % np.uint64(ranges)).astype(np.int64)
        if len(common):
            known = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
            place[known] = ranges + sets[owner[known]] % ranges
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        rows = []
        for begin, end in zip(starts, np.r_[starts[1:], len(place)]):
            own, counts = np.unique(owner[begin:end], return_counts=True)
            rows.append(_pack("range", int(place[begin]), sets[own], sizes[own], counts, tokens[order[begin:end]]))
        return pa.RecordBatch.from_pylist(rows)

    texts, total = {}, 0
    for batch in batches:
        for text in batch["text"]:
            found = shingles(text.as_py(), width)
            if len(found) and texts.setdefault(_set_id(found), found) is found:
                total += len(found)
            if total >= BATCH_SHINGLES:
                yield dealt(texts)
                texts, total = {}, 0
    if texts:
        yield dealt(texts)


def _shared_shingles(rows: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """The shingles of one range that several texts have, with their number, by part of the sets. Common
    shingles have no number; all count as equally frequent, more than any other."""
    make_room()
    sets, sizes, tokens = _unpack(rows, "tokens")
    order = np.lexsort((sets, tokens))
    sets, sizes, tokens = sets[order], sizes[order], tokens[order]
    kept = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])]
    sets, sizes, tokens = sets[kept], sizes[kept], tokens[kept]
    starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    uses = np.repeat(np.diff(np.r_[starts, len(tokens)]), np.diff(np.r_[starts, len(tokens)]))
    if rows["range"].iloc[0] >= ranges:
        uses = np.full(len(tokens), UNCOUNTED)
    kept = uses > 1
    sets, sizes, tokens, uses = sets[kept], sizes[kept], tokens[kept], uses[kept]
    part = sets % ranges
    order = np.lexsort((sets, part))
    ends = np.searchsorted(part[order], np.arange(ranges + 1))
    found = []
    for k in range(ranges):
        own = order[ends[k]:ends[k + 1]]
        if len(own):
            distinct, first, counts = np.unique(sets[own], return_index=True, return_counts=True)
            found.append(_pack("part", k, distinct, sizes[own][first], counts, tokens[own], uses[own]))
    return pd.DataFrame(found, columns=["part", "sets", "sizes", "counts", "tokens", "uses"])


def _candidates(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets that share enough shingles with others to have a partner: their shared shingles, and
    the rarest of them, one of which every partner has."""
    sets, sizes, tokens, uses = _unpack(rows, "tokens", "uses")
    order = np.lexsort((tokens, uses, sets))
    starts = np.flatnonzero(np.r_[True, sets[order][1:] != sets[order][:-1]]) if len(order) else np.array([], int)
    found = []
    for begin, end in zip(starts, np.r_[starts[1:], len(order)]):
        own = order[begin:end]
        spare = len(own) - _least_overlap(int(sizes[own[0]]), percent)
        if spare >= 0:
            signed = tokens[own].view(np.int64)
            found.append((int(sets[own[0]]), int(sizes[own[0]]), np.sort(tokens[own]).tobytes(), signed[:spare + 1].tolist(),
                          int(signed.min())))
    return pd.DataFrame(found, columns=["set_id", "size", "tokens", "rarest", "least"])


def _compare(members: pd.DataFrame, asked: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the texts of a group and those asked for, as few as hold them together."""
    found = []
    if len(members) and len(asked):
        ids, sizes = members["set_id"].to_numpy(), members["size"].to_numpy()
        own = [np.frombuffer(x, dtype="<u8") for x in members["tokens"]]
        owner, tokens = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)
        order = np.argsort(tokens, kind="stable")
        owner, tokens = owner[order], tokens[order]
        union, first = np.unique(tokens, return_index=True)
        last = np.r_[first[1:], len(tokens)]
        root = np.arange(len(ids))
        links = []
        for set_id, size, content in zip(asked["set_id"], asked["size"], asked["tokens"]):
            query = np.frombuffer(content, dtype="<u8")
            at = np.minimum(np.searchsorted(union, query), len(union) - 1)
            at = at[union[at] == query]
            bound = len(at)
            if 100 * bound < percent * (size + max(sizes.min(), bound) - bound):
                continue
            lengths = last[at] - first[at]
            spots = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first[at], lengths)
            shared = np.bincount(owner[spots], minlength=len(ids))
            linked = np.flatnonzero((100 * shared >= percent * (size + sizes - shared)) & (ids != set_id))
            if len(linked):
                roots = np.unique(root[linked])
                root[np.isin(root, roots)] = roots[0]
                links.append((set_id, linked[0]))
        found = [(a, ids[root[b]]) for a, b in links] + [(ids[k], ids[r]) for k, r in enumerate(root) if k != r]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT,
                      places: tuple[str, ...] = (), common_texts: int = COMMON_TEXTS) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets have ``percent`` of their union in common.

    Reads ``doc_id`` (an integer) and ``text`` alone, whatever other columns there are. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that a row is linked with
    directly or over others, itself included. A text that is null or has no words has no
    shingles and is linked with nothing; repeated rows are linked with each other. If columns are
    named as ``places``, ``component_id`` is a number of the group instead, and they are returned, too.
    Shingles of at least ``common_texts`` texts are not counted in one task; the result is the same.
    """
    spark = docs.sparkSession
    share_package(spark)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *places, "text")
    schema = ", ".join(["doc_id long", *[f"`{name}` long" for name in places], "n_shingles long, set_id long, token long, uses long"])
    measured = texts.mapInArrow(lambda batches: _measured(batches, width), schema)
    if places:
        measured = measured.withColumnRenamed("doc_id", "given_id").withColumn("doc_id", F.monotonically_increasing_id())
    with small_batches(spark):
        measured = stored(measured, "shingle-sets")
    counted = measured.where("token is not null")
    measured = measured.where("token is null").drop("token", "uses")
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_SHINGLES))
    common = _common_shingles(counted, total, common_texts)
    first = measured.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))

    packed = "sets binary, sizes binary, counts binary, tokens binary"
    by_range = texts.select("text").mapInArrow(lambda batches: _by_range(batches, width, ranges, common), f"range long, {packed}")
    shared = by_range.groupBy("range").applyInPandas(lambda rows: _shared_shingles(rows, ranges), f"part long, {packed}, uses binary")
    sets = shared.groupBy("part").applyInPandas(
        lambda rows: _candidates(rows, percent), "set_id long, size long, tokens binary, rarest array<long>, least long")
    with small_batches(spark):
        sets = stored(sets, "candidate-sets")

    # Groups of similar texts; those with the same smallest shingle are dealt to several if many.
    counts = sets.groupBy("least").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("groups"))
    grouped = sets.join(counts, "least").withColumn("group", F.xxhash64("least", F.pmod(F.xxhash64("set_id"), F.col("groups"))))
    grouped = stored(grouped.select("group", "set_id", "size", "tokens", "rarest"), "text-groups")
    matrix = grouped.select("group", F.explode("rarest").alias("token")).distinct()
    asked = grouped.select("set_id", F.explode("rarest").alias("token"))
    asked = stored(asked.join(matrix, "token").select("set_id", "group").distinct(), "groups-to-open")

    # A group that many texts ask for is opened in several tasks.
    slices = asked.groupBy("group").agg(F.ceil(F.count("*") / SLICE_TEXTS).cast("int").alias("slices"))
    members = grouped.join(slices, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "set_id", "size", "tokens")
    asked = (asked.join(slices, "group").withColumn("slice", F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("int"))
             .join(sets.select("set_id", "size", "tokens"), "set_id").select("group", "slice", "set_id", "size", "tokens"))
    links = members.groupBy("group", "slice").cogroup(asked.groupBy("group", "slice")).applyInPandas(
        lambda own, others: _compare(own, others, percent), "a long, b long")

    ids = first.select(F.col("set_id").alias("a"), F.col("first_id").alias("x"))
    links = links.join(ids, "a").join(ids.toDF("b", "y"), "b").select("x", "y")
    found = components(links)
    first = first.join(found, first["first_id"] == found["node"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("first_id"))
    return measured.join(first, "set_id", "left").select(
        F.col("given_id" if places else "doc_id").alias("doc_id"), "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"), *places)


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group of similar ones in ``docs``: that with the smallest ``doc_id``, a null one
    last. Rows that share a ``doc_id`` are told apart."""
    docs = with_places(docs)
    found = similar_documents(docs, places=(FILE, ROW), **settings)
    kept = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", FILE, ROW)).alias("kept"))
    return repeated_rows(docs, kept.select(f"kept.`{FILE}`", f"kept.`{ROW}`", F.lit(1).alias("times")), 1)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` that share 85 of 100 runs of four words, by group."""
    return similar_documents(read_table(spark, folder, "documents"), width=4, percent=85)
