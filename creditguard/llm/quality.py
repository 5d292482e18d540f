"""Drop boilerplate lines and the documents that consist of little else.

Menus, notices and disclaimers repeat over the documents of one host. Lines are compared after
lower-casing and with single spaces, by a hash of host and line. A line that more documents of a
host have than ``max_documents`` is removed. Documents that keep too few of their words are
rejected, and so are those that are too short or repeat themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.storage import share_package
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

MAX_DOCUMENTS = 10
MIN_WORDS = 50
MIN_SHARE_LEFT = 0.5
MAX_REPEATED_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FACTS = [*[(name, pa.int64()) for name in COUNTS], ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int64()))]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a stretch of three that occurs more than once."""
    stretches = list(zip(words, words[1:], words[2:]))
    if len(set(stretches)) == len(stretches):
        return 0
    times, hit = Counter(stretches), bytearray(len(words))
    for place, stretch in enumerate(stretches):
        if times[stretch] > 1:
            hit[place:place + 3] = b"\1\1\1"
    return sum(hit)


def text_facts(text: str, host: str | None) -> tuple:
    """The counts of a text, and the hash and number of words of each line (null for lines without words)."""
    # Bytes are split at exactly the six ASCII white-space characters.
    lines = [line.split() for line in text.encode().split(b"\n")]
    words = [word for line in lines for word in line]
    raw = [line for line, found in zip(text.split("\n"), lines) if found]
    name = b"" if host is None else b"\0" + host.encode() + b"\0"
    hashes = [int.from_bytes(blake2b(name + b" ".join(line).lower(), digest_size=8).digest(), "little", signed=True)
              if line else None for line in lines]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(raw) - len(set(raw)), repeated_words(words), hashes, [len(line) for line in lines])


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_facts(text.as_py() or "", host.as_py()) for text, host in zip(batch["text"], batch["source"])]
        columns = list(zip(*rows)) or [()] * len(FACTS)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], *[pa.array(column, kind) for column, (_, kind) in zip(columns, FACTS)]],
            ["row", "doc_id", *[name for name, _ in FACTS]])


def judged_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_words: int = MIN_WORDS,
                     min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """One row for each of ``docs`` (``doc_id``, ``text``, ``source``): its counts, ``removed_lines`` (numbers of
    the boilerplate lines, from 0), ``base_failed`` and ``kept``.

    A null text is empty; documents without a source are those of one host. Repeated rows count as
    documents of their own, and a document counts once for each line, however often it has it.
    Every copy of a document that a host has more than ``max_documents`` times is rejected.
    """
    share_package(docs.sparkSession)
    numbered = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"),
                           F.monotonically_increasing_id().alias("row"))
    schema = ", ".join(["row long", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *[f"{name} long" for name in COUNTS], "lines array<long>", "line_words array<long>"])
    facts = stored(numbered.mapInArrow(_facts, schema), "line-hashes")

    common = (facts.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
              .groupBy("line").count().where(F.col("count") > max_documents).select("line"))
    lines = facts.select("row", F.posexplode(F.arrays_zip("lines", "line_words")).alias("place", "of")).select(
        "row", "place", F.col("of.lines").alias("line"), F.col("of.line_words").alias("words"))
    removed = lines.join(common, "line").groupBy("row").agg(
        F.sort_array(F.collect_list("place")).alias("removed_lines"), F.sum("words").alias("removed_words"))
    words = F.col("n_words")
    left = words - F.coalesce("removed_words", F.lit(0))
    failed = (words < min_words) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * words)
    return (facts.drop("lines", "line_words").join(removed, "row", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (left >= min_words) & (left >= min_share_left * words)).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))


def text_without(text: Column, removed_lines: Column) -> Column:
    """``text`` without the lines of these numbers."""
    lines = F.split(text, "\n", -1)
    return F.array_join(F.filter(lines, lambda line, place: ~F.array_contains(removed_lines, place)), "\n")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of ``folder``."""
    return judged_documents(read_table(spark, folder, "documents"))
