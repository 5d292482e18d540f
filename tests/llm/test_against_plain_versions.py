"""Personal data, mix targets and word labels against plain versions. All addresses and numbers are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from creditguard.llm import encoding, mixing, personal_data, similar_documents
from creditguard.llm.language import LanguageField

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["me", "@", "example", ".com", ".", "..", "%", "-", " ", "  ", "+", "+1", "(212)", "555", "0100", "7", "10", "255", "256", "007",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "10.0.0.1", "é😀", "\n", "x", "00"]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_a_plain_search(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = personal_data.find_personal_data(docs, personal_data.BASE_RULES).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in rows}
    expected = {k: [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text) if _holds(kind, m[0])] for k, text in enumerate(texts)}
    assert found == expected
    assert {kind for spans in expected.values() for kind, *_ in spans} == set(PATTERNS)


def _plain_targets(sizes: list[int], weights: tuple[float, ...], most: int) -> list[float]:
    """Share by weight, hold the sources above their limit to it, and share the rest again."""
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        rest = sum(sizes) - sum(targets[k] for k in range(len(sizes)) if k not in open_sources)
        total = sum(weights[k % len(weights)] for k in open_sources)
        for k in open_sources:
            targets[k] = rest * weights[k % len(weights)] / total
        above = {k for k in open_sources if targets[k] > most * sizes[k]}
        if not above:
            break
        for k in above:
            targets[k] = float(most * sizes[k])
        open_sources -= above
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 5, 40, 3000, 100_000]) for _ in range(rng.randrange(1, 12))]
    names = [f"s{k:02}" for k in range(len(sizes) - 1)] + [None]
    sized = spark.createDataFrame([(k, name, size) for k, (name, size) in enumerate(zip(names, sizes))],
                                  "doc_id long, source string, size long")
    found = [r.target for r in mixing.source_targets(sized).orderBy("queue").collect()]
    assert found == pytest.approx(_plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS))


def test_word_labels_equal_a_sum_over_all_sequences():
    rng = np.random.default_rng(2)
    words, languages = 5, 3
    evidence, transitions = rng.normal(size=(2, words, languages)) * 2, rng.normal(size=(languages, languages))
    field = LanguageField(["a", "b", "c"], np.zeros((1, languages)), transitions)
    labels, steps = np.zeros_like(evidence), np.zeros_like(transitions)
    for own, one in zip(labels, evidence):
        total, pairs = 0.0, np.zeros_like(transitions)
        for path in itertools.product(range(languages), repeat=words):
            weight = np.exp(one[range(words), path].sum() + transitions[path[:-1], path[1:]].sum())
            total += weight
            own[range(words), path] += weight
            np.add.at(pairs, (path[:-1], path[1:]), weight)
        own /= total
        steps += pairs / total
    found, expected_steps = field.label(evidence)
    assert np.allclose(found, labels) and np.allclose(expected_steps, steps)


def test_a_worker_keeps_the_tables_of_one_operator():
    first = encoding.kept(dict)
    assert encoding.kept(dict) is first
    assert encoding.kept(similar_documents.WordHashes) is encoding.kept(similar_documents.WordHashes)
    assert encoding.kept(dict) is not first
