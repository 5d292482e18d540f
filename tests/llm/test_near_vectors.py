"""Large groups of near copies, and searches over several blocks, against plain versions."""

from __future__ import annotations

import numpy as np

from creditguard.llm import nearest, similar_embeddings


def _table(spark, vectors):
    return spark.createDataFrame([(k, x.tolist(), "clash") for k, x in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, bucket string").repartition(3)


def _components(linked: np.ndarray) -> list[int]:
    label = np.arange(len(linked))
    while True:
        lower = np.array([min(label[k], label[row].min(initial=len(label))) for k, row in enumerate(linked)])
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_each_pair_of_a_large_group_counts_once(spark, monkeypatch):
    """Tight and loose groups that fill the same buckets many times, in several chunks each."""
    monkeypatch.setattr(similar_embeddings, "CHUNK_ROWS", 100)
    rng = np.random.default_rng(8)
    noise = np.repeat([0.02, 0.18, 0.3], [250, 250, 100])[:, None]
    centres = np.repeat(rng.normal(size=(3, 32)), [250, 250, 100], axis=0)
    vectors = np.r_[centres + rng.normal(size=(600, 32)) * noise, rng.normal(size=(50, 32))]
    vectors = vectors[rng.permutation(len(vectors))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = similar_embeddings.similar_embeddings(_table(spark, vectors)).orderBy("vec_id").toPandas()
    expected = linked.sum(axis=1)
    assert (found["n_links"] <= expected).all() and found["n_links"].sum() >= 0.998 * expected.sum()
    assert found["component_id"].tolist() == _components(linked)


def test_best_scores_over_several_blocks(spark, monkeypatch):
    """Repeated vectors give ties within blocks and between them."""
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 11)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 3)
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(60, 40)), 4, axis=0)[rng.permutation(240)]
    whole = nearest.whole_vectors(_table(spark, vectors))
    found = nearest.top_products(whole, whole.where("vec_id % 10 = 0"), k=6).orderBy("query_id", "rank").collect()
    table = np.floor(vectors * 1024)
    expected = []
    for query in range(0, 240, 10):
        scores = table @ table[query]
        best = [k for k in np.lexsort((np.arange(240), -scores)) if k != query][:6]
        expected += [(query, rank, k, int(scores[k])) for rank, k in enumerate(best, 1)]
    assert [tuple(row) for row in found] == expected


def test_tables_without_vectors(spark):
    empty = _table(spark, np.ones((1, 4))).where("vec_id < 0")
    assert similar_embeddings.similar_embeddings(empty).count() == 0
    whole = nearest.whole_vectors(empty)
    assert nearest.top_products(whole, whole).count() == 0
