"""Group the spelling variants of words by one edit, from the words of a whole corpus.

Words that differ by one inserted, deleted or replaced character are near. A rare word whose near
word is much more frequent counts as a variant of it, and following these forms leads to a root.

Near words are found by scanning a sorted list. Going from one word to the next, the rows of the edit
matrix for their common beginning stay; only the rest is computed, in a band of three cells and for
all words of the group at once. Once a beginning is more than one edit away from all of them, the
words that share it are skipped.

Two near words share everything before the edit and everything after it. So a group that is too large
for one task is split at the middle of its words: pairs that differ later share the first half, pairs
that differ earlier the second. Each pair stays in exactly one group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.llm.storage import share_package
from creditguard.sinks.intermediate import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
GROUP_WORDS = 50_000
HELD_WORDS = 500_000
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# A group holds the pairs whose shorter word has ``size`` characters and that share their first
# ``first`` and last ``last`` ones (``head`` and ``tail``), but differ before the character ``below``.
GROUP = ["size", "first", "last", "below", "head", "tail"]
BEST = "word string, n_near long, rarity long, form string"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs, counts = re.compile(f"[{LETTERS}]+"), Counter()

    def counted() -> pa.RecordBatch:
        words = Counter()
        for word, n in counts.items():
            if len(word) >= MIN_LENGTH:
                words[word.translate(LOWER)] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(runs.findall(text.as_py() or ""))
            if len(counts) > HELD_WORDS:
                yield counted()
    yield counted()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for the words of all texts: runs of letters, A-Z in lower case, of at least six
    characters and five occurrences. Null texts have none."""
    share_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def near_in_group(words: list[str], counts: np.ndarray, size: int, differ_before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``words``: how many are near, and the place of the most frequent one (ties: the smallest
    by code point) in an order of all that is returned, too.

    Words have ``size`` characters or one more, and pairs of two longer ones don't count, nor do
    those that agree in their first ``differ_before`` characters.
    """
    preferred = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])), dtype=np.int64)
    rank = np.empty_like(preferred)
    rank[preferred] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    short = np.array([i for i, word in enumerate(words) if len(word) == size], dtype=np.int64)
    # A column per character; beyond the end stands a character that no word has.
    letters = np.full((size + 2, len(short)), 0x110000, np.int32)
    for column, i in enumerate(short):
        letters[:size, column] = np.frombuffer(words[i].encode("utf-32-le"), np.int32)

    # For each depth: the short words still within one edit, and the cells next to the diagonal.
    everyone = np.arange(len(short))
    rows = [(everyone, np.full(len(short), 2, np.int8), np.zeros(len(short), np.int8), np.ones(len(short), np.int8))]
    before = ""
    for i in sorted(range(len(words)), key=words.__getitem__):
        word, shared = words[i], 0
        limit = min(len(before), len(word), len(rows))
        while shared < limit and word[shared] == before[shared]:
            shared += 1
        before = word
        if not len(rows[min(shared, len(rows) - 1)][0]):
            continue
        del rows[shared + 1:]
        for depth in range(shared, len(word)):
            alive, low, middle, high = rows[-1]
            char = ord(word[depth])
            low = np.minimum(low + (letters[depth - 1, alive] != char), middle + 1) if depth else middle + 1
            middle = np.minimum(np.minimum(middle + (letters[depth, alive] != char), high + 1), low + 1)
            high = np.minimum(high + (letters[min(depth + 1, size + 1), alive] != char), middle + 1)
            near = np.flatnonzero(np.minimum(np.minimum(low, middle), high) < 2)
            rows.append((alive[near], low[near], middle[near], high[near]))
            if not len(near):
                break
        if len(rows) <= len(word):
            continue
        alive, low, middle, _ = rows[-1]
        hits = alive[(low if len(word) > size else middle) == 1]
        if differ_before <= size and len(hits):
            start = np.frombuffer(word[:differ_before].encode("utf-32-le"), np.int32)
            hits = hits[(letters[:differ_before, hits] != start[:, None]).any(axis=0)]
        if len(hits):
            near = short[hits]
            found[near] += 1
            best[near] = np.minimum(best[near], rank[i])
            if len(word) > size:
                found[i] += len(near)
                best[i] = min(best[i], rank[near].min())
    return found, best, preferred


def _near_words(group: pa.Table) -> pa.Table:
    size, first, last, below = (group[name][0].as_py() for name in GROUP[:4])
    words, counts = group["word"].to_pylist(), group["n"].to_numpy()
    inner = [word[first:len(word) - last] for word in words]
    found, best, preferred = near_in_group(inner, counts, size - first - last, below - first)
    some = np.flatnonzero(found)
    forms = preferred[best[some]]
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "n_near": found[some],
                     "rarity": -counts[forms], "form": pa.array([words[i] for i in forms], pa.string())})


def _grouped(words: DataFrame, group_words: int) -> DataFrame:
    """Each word in its groups, none of which has more than ``group_words`` words unless those differ in
    their last two characters only."""
    length = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= MIN_LENGTH)
    entries = entries.select("word", "n", "size", F.lit(0).alias("first"), F.lit(0).alias("last"),
                             (F.col("size") + 1).alias("below"), F.lit("").alias("head"), F.lit("").alias("tail"))
    finished = None
    while True:
        large = stored(entries.groupBy(*GROUP).count().where(
            (F.col("count") > group_words) & (F.col("size") - F.col("first") - F.col("last") > 1)).select(*GROUP), "large-groups")
        if large.isEmpty():
            return entries if finished is None else finished.union(entries)
        small = entries.join(large, GROUP, "left_anti").select("word", "n", *GROUP)
        finished = small if finished is None else finished.union(small)
        middle = F.col("first") + F.floor((F.col("size") - F.col("first") - F.col("last")) / 2).cast("int")
        halves = F.array(
            F.struct(middle.alias("first"), F.col("last"), F.col("below")),
            F.struct(F.col("first"), (F.col("size") - middle).alias("last"), F.least("below", middle).alias("below")))
        entries = entries.join(large, GROUP, "left_semi").select("word", "n", "size", F.explode(halves).alias("half")).select(
            "word", "n", "size", "half.*", F.substring("word", F.lit(1), F.col("half.first")).alias("head"),
            F.right("word", F.col("half.last")).alias("tail"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its forms. Each round doubles the steps taken, and forms are five times
    as frequent as their words, so there are few rounds."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every word of the ``vocabulary`` of ``docs``: ``form`` (its most frequent near word, if at least five times as
    frequent; else null), ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``."""
    words = stored(vocabulary(docs), "vocabulary")
    near = _grouped(words, group_words).groupBy(*GROUP).applyInArrow(_near_words, BEST)
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
    is_form = -F.col("best.rarity") >= MIN_RATIO * F.col("n")
    joined = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rarity")).alias("form_n")), "near-words")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
