"""Line quality and spelling variants against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from creditguard.llm import quality, spelling

SCHEMA = "doc_id long, text string, source string, row string, n_words string"


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    stretches = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if stretches[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_documents_of_boilerplate_are_rejected(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = "Home  About us\tContact " + prose(40)
    texts = [f"{menu}\n{prose(80)}" for _ in range(12)]  # keep two thirds of their words
    texts += [f"{menu.upper()}\n{prose(20)}" for _ in range(3)]  # keep too few
    texts += [prose(60), None, "", "\n \n", prose(20) + "\n" + prose(20), "a b c " * 30, "é 漢 #$ x\x1cy\n" * 3 + prose(60)]
    rows = [(k, text, "h", "clash", "clash") for k, text in enumerate(texts)]
    rows += [(100 + k, f"{menu}\n{prose(20)}", None if k % 2 else "other", "", "") for k in range(18)]  # too rare on these hosts
    found = {r.doc_id: r for r in quality.judged_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain_counts(text or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert {k for k, r in found.items() if r.kept} == {*range(12), 15, 21, *range(100, 118)}
    assert {k for k, r in found.items() if r.removed_lines == [0]} == set(range(15))
    cleaned = spark.createDataFrame([("a\nb\n\nc", [1, 3])], "text string, gone array<int>").select(
        quality.text_without(*map(quality.F.col, ("text", "gone")))).first()[0]
    assert cleaned == "a\n"
    assert quality.judged_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


@pytest.mark.parametrize("group_words", [12, 50_000])
def test_variants_equal_a_comparison_of_all_words(spark, group_words):
    rng = random.Random(8)
    words = set()
    while len(words) < 350:
        word = "".join(rng.choice("abÀÿ") for _ in range(rng.randrange(5, 9)))
        words |= {word, word[:3] + rng.choice("abé") + word[3:], "gleich" + word}
    counts = {word: rng.choice([1, 4, 5, 6, 30, 31, 200, 1000]) for word in words}
    text = [(k, " ".join([word.upper() if k % 2 and word.isascii() else word for word in counts if counts[word] > k]) or None)
            for k in range(1000)]
    docs = spark.createDataFrame([(k, t, "", "", "") for k, t in text], SCHEMA).repartition(3)
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = defaultdict(list)
    for a in known:
        near[a] = [b for b in known if _one_edit(a, b)]
    form = {}
    for a in known:
        best = min(near[a], key=lambda b: (-known[b], b), default=None)
        form[a] = best if best and known[best] >= 5 * known[a] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(docs, group_words).collect()
    assert {r.word: tuple(r)[1:] for r in found} == {
        a: (form[a], root(a), known[a], len(near[a]), known.get(form[a])) for a in known}
    assert len(found) == len(known) and any(form.values())


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "", "", ""), (2, "short words", "", "", "")], SCHEMA)
    assert spelling.spelling_variants(docs).count() == 0 == spelling.spelling_variants(docs.limit(0)).count()
