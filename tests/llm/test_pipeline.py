"""The whole pipeline on made-up documents: what goes, what stays and how it is packed."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from creditguard.llm.encoding import TextEncoder
from creditguard.llm.similar_documents import one_of_each_group
from creditguard.llm.storage import FILE, ROW, repeated_rows, with_places
from creditguard.sinks.intermediate import listed_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_rows_are_repeated_by_their_place(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "concat('t', id) AS text", "'clash' AS times")
    rows.repartition(7).write.parquet(f"{scratch}/rows")
    for table in (spark.read.parquet(f"{scratch}/rows"), rows):
        placed = with_places(table)
        times = placed.where("id % 3 > 0").selectExpr(f"`{FILE}`", f"`{ROW}`", "id % 3 + id % 2 AS times")
        found = repeated_rows(placed, times, 3)
        assert found.columns == rows.columns
        counts = {r["id"]: r["count"] for r in found.groupBy("id").count().collect()}
        assert counts == {k: k % 3 + k % 2 for k in range(1000) if k % 3}


def test_one_row_of_each_group_stays(spark, scratch):
    """Repeated, null and shared numbers."""
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (7, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (9, None)]
    spark.createDataFrame([(k, t, "en", "s", 1) for k, t in rows], SCHEMA).repartition(3).write.parquet(f"{scratch}/docs")
    kept = one_of_each_group(spark.read.parquet(f"{scratch}/docs")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(7, texts[0]), (3, texts[1]), (0, texts[2]), (0, texts[3]), (9, "")])


def test_result_of_the_whole_run(spark, scratch):
    rng = random.Random(5)
    words = {"en": "the of and house tree water".split(), "de": "der die und Haus Baum Wasser".split()}

    def text(lang):
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "n"]) for _ in range(120))

    # Made-up credentials.
    rows = [(k, text("de" if k % 3 == 0 else "en") + " password=hunter2222", "de" if k % 3 == 0 else "en", f"s{k % 2}", 1) for k in range(60)]
    rows += [(100 + k, rows[k][1], "en", "s0", 1) for k in range(20)] + [(200, None, "en", "s0", 0), (201, " \n", None, None, 2)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    with listed_tables() as made:
        pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    tokenizer, found = TextEncoder().tokenizer, {}
    for k, piece in enumerate(pieces):
        place = piece.sequence_id * 1024 + piece.offset
        assert place == (0 if k == 0 else end)
        end = place + piece.length
        found.setdefault(piece.doc_id, b"")
        if piece.start == 0:
            found[piece.doc_id] = b""
        found[piece.doc_id] += piece.ids
    assert set(found) <= set(range(60)) and len(found) > 40
    for doc_id, ids in found.items():
        expected = rows[doc_id][1].replace("password=hunter2222", "<secret>") + tokenizer.decode([0])
        assert tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False) == expected
    left = [table for table in made if os.path.exists(table.removeprefix("file:"))]
    assert len(left) < len(made) / 2


def test_an_empty_table_passes_through(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
