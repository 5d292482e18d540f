"""Token counts of whole texts, by byte-pair merging in NumPy arrays.

New words of a batch are held together as one ragged array of byte symbols. In each
round every word merges its lowest-ranked pair, all words at once; words without a pair
left are counted and leave the array. Counts of words seen before are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.encoding import byte_characters, pieces, tokenizer_file
from creditguard.llm.storage import share_package
from creditguard.sources.tables import read_table

TOKEN_LIMIT = 512
BATCH_CHARS = 2_000_000

# The split pattern of byte-level vocabularies: English contractions, words, numbers and
# other signs, each with the space before it, and runs of white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r"\s ")
_NO_PAIR = np.iinfo(np.int64).max


class PairMerger:
    """Counts the symbols that remain of a word once all merges of a vocabulary are done."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in merges]
        left, right, merged = (np.array([vocabulary[x] for x in side], dtype=np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.width = max(vocabulary.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged
        self.of_byte = np.array([vocabulary[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)

    def _ranks(self, symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The rank of each symbol's pair with its successor in the same word."""
        ranks = np.full(len(symbols), _NO_PAIR)
        pairs = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = (self.keys[at] == pairs) & (owners[:-1] == owners[1:])
        ranks[:-1][known] = self.ranks[at[known]]
        return ranks

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each of ``words``, none of which is empty."""
        sizes = np.array([len(word) for word in words])
        symbols = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owners, counts = np.repeat(np.arange(len(words)), sizes), sizes.copy()
        while len(symbols):
            ranks = self._ranks(symbols, owners)
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            lengths = np.diff(np.r_[starts, len(owners)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            counts[owners[starts]] = lengths
            hit = (ranks == lowest) & (lowest != _NO_PAIR)
            # In a run such as "aaa" pairs overlap; every second one merges, from the left.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            kept = (lowest != _NO_PAIR) & ~np.r_[False, hit[:-1]]
            symbols, owners = symbols[kept], owners[kept]
        return counts


class TokenCounter(dict):
    """Maps a stretch of text that begins and ends at a token border to its token count."""

    def __init__(self, path: str | None = None, remembered: int = 500_000):
        super().__init__()
        with open(tokenizer_file(path), encoding="utf-8") as file:
            content = json.load(file)
        self.merger = PairMerger(content["model"]["vocab"], content["model"]["merges"])
        self.added = re.compile("|".join(re.escape(token["content"]) for token in content["added_tokens"]) or "(?!)")
        self.split, self.remembered = regex.compile(SPLIT_PATTERN), remembered

    def _stretches(self, text: str) -> list[str]:
        """``text`` cut at token borders: at each space where spaces stand alone, else at
        every border."""
        found = []
        for piece in pieces(text):
            if _SPACE_RUN.search(piece):
                place = 0
                for token in self.added.finditer(piece):
                    found += self.split.findall(piece[place:token.start()]) + [token.group()]
                    place = token.end()
                found += self.split.findall(piece[place:])
            else:
                first, *words = piece.split(" ")
                found.append(first)
                found += [f" {word}" for word in words]
        return found

    def _learn(self, stretches: list[str]) -> None:
        words, owners, counts = [], [], np.zeros(len(stretches), dtype=np.int64)
        for owner, stretch in enumerate(stretches):
            counts[owner] = len(self.added.findall(stretch))
            for part in self.added.split(stretch) if counts[owner] else (stretch,):
                for word in self.split.findall(part):
                    words.append(word.encode("utf-8"))
                    owners.append(owner)
        if words:
            np.add.at(counts, owners, self.merger.count(words))
        self.update(zip(stretches, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self) > self.remembered:
            self.clear()
        cut = [self._stretches(text) if text else [] for text in texts]
        self._learn(list({stretch for stretches in cut for stretch in stretches if stretch not in self}))
        return [sum(map(self.__getitem__, stretches)) for stretches in cut]


@lru_cache(maxsize=1)
def token_counter(path: str | None = None) -> TokenCounter:
    """One counter for each Python worker."""
    return TokenCounter(path)


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every row's whole ``text``.

    Reads ``doc_id`` and ``text`` alone, whatever other columns there are. Repeated rows are
    counted each on their own; a null or empty text has no bytes and no tokens; strings of
    special tokens inside a text count as one token. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``token_limit`` tokens).
    """
    share_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for batch in batches:
            counts = [n for portion in _portions(batch["text"].to_pylist()) for n in counter.count(portion)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document of ``folder``."""
    return count_tokens(read_table(spark, folder, "documents"))
