"""Token ids of documents in raw binary files with constant-time access by document key.

Documents are spread over shards by key range. A shard has two files:

* ``<name>.ids``: the ids of its documents one after the other, in ascending key order, as
  little-endian unsigned integers, and nothing else;
* ``<name>.index``: a minimal perfect hash of its keys. The slot of a key holds a fingerprint,
  which tells a stored key from a foreign one, and the place of its documents.

The Parquet table ``manifest`` in the same folder lists the shards. Spark commits it when all
shards are written, and readers open only the files that it names. So files left by a lost
executor or a repeated task are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.encoding import text_encoder
from creditguard.llm.storage import share_package
from creditguard.session import work_folder
from creditguard.sources.tables import read_table

END_ID = 2
NULL_KEY = np.iinfo(np.int64).min
READ_BYTES = 8 << 20


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys, different for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n-1.

    On each level the remaining keys are hashed into a bit array. Keys alone in their place
    set its bit and are done, the others go on to the next level. A key's slot is the number
    of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.slots, base = [], 0
        for bits in levels:
            self.slots.append(np.cumsum(bits) - 1 + base)
            base += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            bits = np.zeros(2 * len(keys) + 1, dtype=bool)
            places = mixed(keys, len(levels)) % np.uint64(len(bits))
            alone = np.bincount(places.astype(np.int64), minlength=len(bits))[places] == 1
            bits[places[alone]] = True
            levels.append(bits)
            keys = keys[~alone]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a foreign key any slot or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = mixed(keys[left], level) % np.uint64(len(bits))
            hit = bits[places]
            found[left[hit]] = self.slots[level][places[hit]]
            left = left[~hit]
        return found


class ShardIndex:
    """The documents of each key of a shard: ``ends`` has their last places in the id file."""

    def __init__(self, hashed: PerfectHash, fingerprints: np.ndarray, first: np.ndarray, count: np.ndarray,
                 ends: np.ndarray):
        self.hashed, self.fingerprints, self.first, self.count, self.ends = hashed, fingerprints, first, count, ends

    @classmethod
    def build(cls, keys: np.ndarray, ends: np.ndarray) -> ShardIndex:
        """``keys`` ascend; equal keys stand for several documents."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        order = np.argsort(hashed.find(distinct))
        return cls(hashed, mixed(distinct[order], -1).astype(np.uint32), first[order], count[order], ends)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for values in (self.fingerprints, self.first, self.count, self.ends,
                       np.array([len(bits) for bits in self.hashed.levels], dtype=np.int64),
                       np.packbits(np.concatenate(self.hashed.levels))):
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> ShardIndex:
        buffer = io.BytesIO(content)
        fingerprints, first, count, ends, sizes, bits = (np.load(buffer) for _ in range(6))
        levels = np.split(np.unpackbits(bits, count=int(sizes.sum())).astype(bool), np.cumsum(sizes)[:-1])
        return cls(PerfectHash(levels), fingerprints, first, count, ends)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document of the given keys, the key's position in ``keys`` and the document's
        number in the shard. Keys that the shard doesn't hold have none."""
        slots = self.hashed.find(keys)
        known = np.flatnonzero(slots >= 0)
        known = known[self.fingerprints[slots[known]] == mixed(keys[known], -1).astype(np.uint32)]
        count = self.count[slots[known]]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(known, count), np.repeat(self.first[slots[known]], count) + within


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _keys(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(int(NULL_KEY)).to_numpy(zero_copy_only=False)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every row's whole ``text``, add ``end_id`` and write the ids to ``folder``.

    Reads ``doc_id`` (an integer) and ``text`` alone. A null or empty text is its end id. Rows that
    share a ``doc_id`` are all kept, next to each other, in order of their texts; those without
    one come first, under the smallest 64-bit integer. An empty table gives an empty manifest.
    """
    share_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (files, root) = text_encoder(tokenizer_path), _opened(folder)
        end, name, keys, sizes = np.array([end_id], dtype="<u4").tobytes(), uuid.uuid4().hex, [], []
        batch = next(batches, None)
        if batch is None:
            return
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            while batch is not None:
                keys.append(_keys(batch["doc_id"]))
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")
                    out.write(ids.astype(encoder.id_type).tobytes())
                    sizes.append(len(ids))
                batch = next(batches, None)
        keys, ends = np.concatenate(keys), np.cumsum(sizes)
        if not len(keys):
            return
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(ShardIndex.build(keys, ends).to_bytes())
        yield pa.RecordBatch.from_pylist([{
            "name": name, "id_type": encoder.id_type, "first_key": int(keys[0]), "n_documents": len(keys),
            "n_tokens": int(ends[-1])}])

    shards = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(write, "name string, id_type string, first_key long, n_documents long, n_tokens long"))
    shards.write.parquet(f"{folder}/manifest")


@lru_cache(maxsize=2)
def _shard_index(folder: str, name: str) -> ShardIndex:
    files, root = _opened(folder)
    with files.open_input_stream(f"{root}/{name}.index") as file:
        return ShardIndex.from_bytes(file.read())


def _read_shard(folder: str, name: str, id_type: str, base: int, keys: np.ndarray) -> Iterator[tuple]:
    """Blocks of (positions in ``keys``, starts, ids) for the documents of ``keys`` in one shard."""
    index, (files, root) = _shard_index(folder, name), _opened(folder)
    width = np.dtype(id_type).itemsize
    asked, number = index.find(keys)
    starts, ends = np.r_[0, index.ends][number], index.ends[number]
    with files.open_input_file(f"{root}/{name}.ids") as file:
        at = 0
        while at < len(number):
            # Documents that follow each other are read together.
            stop = at + 1
            while stop < len(number) and starts[stop] == ends[stop - 1] and (ends[stop] - starts[at]) * width <= READ_BYTES:
                stop += 1
            content = np.frombuffer(file.read_at(int(ends[stop - 1] - starts[at]) * width, int(starts[at]) * width), dtype=id_type)
            yield asked[at:stop], base + starts[at:stop], [
                content[a - starts[at]:b - starts[at]].astype("<u4").tobytes() for a, b in zip(starts[at:stop], ends[at:stop])]
            at = stop


def read_token_files(keys: DataFrame, folder: str) -> DataFrame:
    """Look up the documents of the given ``doc_id`` values in the files of ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of each stored document; repeated keys are looked up once,
    unknown ones give no row.
    """
    share_package(keys.sparkSession)
    # One short row per shard, each of which holds a whole partition's documents.
    shards = keys.sparkSession.read.parquet(f"{folder}/manifest").orderBy("first_key").toPandas()
    names, types = shards["name"].tolist(), shards["id_type"].tolist()
    first = shards["first_key"].to_numpy(dtype=np.int64)
    bases = np.r_[0, np.cumsum(shards["n_tokens"].to_numpy(dtype=np.int64))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["doc_id"]
            asked = _keys(column)
            shard = np.searchsorted(first, asked, side="right") - 1
            for k in np.unique(shard[shard >= 0]):
                own = np.flatnonzero(shard == k)
                for at, starts, ids in _read_shard(folder, names[k], types[k], int(bases[k]), asked[own]):
                    yield pa.RecordBatch.from_arrays(
                        [column.take(pa.array(own[at])), pa.array(starts, pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    # Keys are few bytes; without a number Spark would read all shards in one task.
    tasks = max(len(names), 1)
    kind = keys.schema["doc_id"].dataType.simpleString()
    return (keys.select("doc_id").distinct().repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary"))


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document of ``folder`` to token files, read them back by key and
    return each document's place, length and checksum."""
    docs, files = read_table(spark, folder, "documents"), work_folder(spark, "token-files")
    write_token_files(docs, files)
    return read_token_files(docs, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
