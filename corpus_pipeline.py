"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder). It works on what the one before it kept,
and its result is written as Parquet before the next one reads it. All stages but the last
return the columns of ``documents``.

Null and empty texts have no letters and go in the first stage. Repeated rows are similar
documents, of which the second stage keeps one. An empty table passes through all stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from creditguard.llm import language, mixing, packing, secrets, similar_documents
from creditguard.sinks.intermediate import listed_tables, remove_tables, stored
from creditguard.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Intermediate tables of the stages so far, by the folder that they work on.
_left_behind: dict[str, list[str]] = {}


def _tidy(stage: Stage) -> Stage:
    """``stage``, which first removes the tables that earlier stages made for the same folder: what they
    kept has been written by then. Those that ``docs`` still reads stay for the next time."""

    @wraps(stage)
    def tidied(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        earlier = _left_behind.pop(folder, [])
        read = {file.split("/")[-2] for file in docs.inputFiles()}
        needed = [table for table in earlier if table.split("/")[-1] in read]
        remove_tables(spark, [table for table in earlier if table not in needed])
        with listed_tables() as made:
            result = stage(spark, docs, folder)
        _left_behind[folder] = needed + made
        return result

    return tidied


@_tidy
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Correct ``lang`` by what all documents show of each language; texts without letters go."""
    return language.with_languages(docs, language.train_field(docs))


@_tidy
def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_documents.one_of_each_group(docs)


@_tidy
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords and keys in the texts."""
    return secrets.with_masked_secrets(docs)


@_tidy
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


@_tidy
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("similar documents", without_near_copies),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        with listed_tables() as made:
            docs = stored(stage(spark, docs, folder), f"after-{name.replace(' ', '-')}")
        _left_behind[folder] = sorted({*_left_behind[folder], *made})
    return STAGES[-1][1](spark, docs, folder)
