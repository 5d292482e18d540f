"""Language of documents by a linear-chain conditional random field over their words.

Each word gets a label. Its evidence are hashed features: character n-grams, among them the
affixes, which touch a word border, and the word itself as a lexicon entry. Learned
transitions between neighbouring words keep labels together, so a text that switches
between languages is split where the evidence turns. The forward-backward algorithm gives
the probability of each label for each word; a document has the language with the highest
mean over its words.

The field is trained on the driver from a bounded sample of the documents of each language,
cut and joined to sequences that switch languages, so that transitions can be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditguard.llm.encoding import make_room, pieces
from creditguard.llm.storage import share_package
from creditguard.sources.tables import read_table

UNDETERMINED = "und"
LETTER = r"\p{L}"
TRAINING_ROWS = 400
TRAINING_CHARS = 20_000
ALL_TRAINING_ROWS = 20_000
MAX_LANGUAGES = 500
FEATURES = 1 << 18
SEQUENCE_WORDS = 64
BATCH_CHARS = 2_000_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words one after the other, and where each word's begin."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    border = codes == 10
    word = np.cumsum(border) - 1
    hashes, owners = [np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))], [np.arange(len(words))]
    rolled = codes.copy()
    for length in (2, 3, 4):
        rolled = rolled[:-1] * np.uint64(0x9E3779B1) + codes[length - 1:]
        inner = np.zeros(len(rolled), dtype=bool)
        for k in range(1, length - 1):
            inner |= border[k:k + len(rolled)]
        kept = ~inner & ~(border[:len(rolled)] & border[length - 1:])
        hashes.append(rolled[kept] ^ np.uint64(length))
        owners.append(word[:len(rolled)][kept])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    mixed = hashes[order] * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(46)).astype(np.int64) % FEATURES, np.searchsorted(owners[order], np.arange(len(words)))


def letters_of(word: str) -> str:
    """The letters of a word in lower case; empty for numbers and signs."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


@dataclass
class LanguageField:
    """Weights of features and transitions for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        found, size = [], max(1, 400_000 // len(self.languages))
        for begin in range(0, len(words), size):
            features, starts = word_features(words[begin:begin + size])
            found.append(np.add.reduceat(self.weights[features], starts, axis=0))
        return np.concatenate(found)

    def label(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over sequences (sequence, word, language): the probability of each
        word's language, and the expected number of each transition."""
        emitted = np.exp(evidence - evidence.max(axis=2, keepdims=True))
        step, length = np.exp(self.transitions), evidence.shape[1]
        forward, backward = np.empty_like(emitted), np.ones_like(emitted)
        forward[:, 0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
        for k in range(1, length):
            now = (forward[:, k - 1] @ step) * emitted[:, k]
            forward[:, k] = now / now.sum(axis=1, keepdims=True)
        for k in range(length - 2, -1, -1):
            now = (backward[:, k + 1] * emitted[:, k + 1]) @ step.T
            backward[:, k] = now / now.sum(axis=1, keepdims=True)
        labels = forward * backward
        labels /= labels.sum(axis=2, keepdims=True)
        # Summed as a product of matrices: a table of all pairs at each word would grow with
        # the square of the number of languages.
        before, after = forward[:, :-1], (emitted * backward)[:, 1:]
        after = after / ((before @ step) * after).sum(axis=2, keepdims=True)
        size = len(self.languages)
        return labels, step * (before.reshape(-1, size).T @ after.reshape(-1, size))

    @classmethod
    def train(cls, texts: list[str], langs: list[str], steps: int = 120, batch: int = 96, rate: float = 0.3) -> LanguageField:
        """Maximise the likelihood of the labels by gradient steps on random sequences."""
        rng, languages = np.random.default_rng(0), sorted(set(langs))
        words, numbers = {}, [[] for _ in languages]
        for text, lang in zip(texts, langs):
            numbers[languages.index(lang)] += [words.setdefault(w, len(words)) for w in map(letters_of, text.split()) if w]
        numbers = [np.array(own) for own in numbers]
        usable = [k for k, own in enumerate(numbers) if len(own)]
        field = cls(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2))
        vocabulary, seen = list(words), np.full((FEATURES, 1), 1e-6, np.float32)
        for _ in range(steps if usable else 0):
            # Passages of 16 words; three times in four the next one stays in the language.
            truth = np.empty((batch, SEQUENCE_WORDS), np.int64)
            chosen = np.empty_like(truth)
            for row in range(batch):
                lang = rng.choice(usable)
                for at in range(0, SEQUENCE_WORDS, 16):
                    lang = rng.choice(usable) if rng.random() < 0.25 else lang
                    begin = rng.integers(len(numbers[lang]))
                    truth[row, at:at + 16] = lang
                    chosen[row, at:at + 16] = numbers[lang].take(range(begin, begin + 16), mode="wrap")
            unique, place = np.unique(chosen, return_inverse=True)
            features, starts = word_features([vocabulary[k] for k in unique])
            evidence = np.add.reduceat(field.weights[features], starts, axis=0)[place.reshape(chosen.shape)]
            labels, expected = field.label(evidence.astype(np.float64))
            error = np.eye(len(languages))[truth] - labels
            by_word = np.zeros((len(unique), len(languages)))
            np.add.at(by_word, place.reshape(-1), error.reshape(-1, len(languages)))
            lengths = np.diff(np.r_[starts, len(features)])
            gradient = np.zeros_like(field.weights)
            np.add.at(gradient, features, np.repeat(by_word, lengths, axis=0).astype(np.float32))
            seen += (gradient ** 2).sum(axis=1, keepdims=True)
            field.weights += rate * gradient / np.sqrt(seen)
            found = np.zeros_like(expected)
            np.add.at(found, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            field.transitions += rate * (found - expected) / truth.size * 10
        return field


class WordLabeller:
    """Labels the words of many texts at once and remembers the evidence of known words."""

    def __init__(self, field: LanguageField, remembered: int = 400_000):
        self.field, self.remembered = field, remembered
        self._forget()

    def _forget(self) -> None:
        # Row 0 stands for words without letters and for the filling of short sequences.
        self.rows, self.evidence = {}, np.zeros((1, len(self.field.languages)), np.float32)

    def sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the summed probabilities of each language, and the number of words."""
        if len(self.rows) > self.remembered:
            self._forget()
        split = [text.split() for text in texts]
        new = list({word for words in split for word in words if word not in self.rows})
        plain = [letters_of(word) for word in new]
        distinct = {word: k for k, word in enumerate(dict.fromkeys(filter(None, plain)), len(self.evidence))}
        if distinct:
            self.evidence = np.concatenate([self.evidence, self.field.evidence(list(distinct))])
        self.rows.update((word, distinct.get(letters, 0)) for word, letters in zip(new, plain))

        sequences = [-(-len(words) // SEQUENCE_WORDS) for words in split]
        numbers = np.zeros((sum(sequences), SEQUENCE_WORDS), np.int64)
        flat, at = numbers.reshape(-1), 0
        for words, count in zip(split, sequences):
            flat[at:at + len(words)] = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            at += count * SEQUENCE_WORDS
        owner = np.repeat(np.arange(len(texts)), sequences)
        sums, words = np.zeros((len(texts), len(self.field.languages))), np.zeros(len(texts))
        size = max(1, min(2048, 32_768 // len(self.field.languages)))
        for begin in range(0, len(numbers), size):
            part, own = numbers[begin:begin + size], owner[begin:begin + size]
            labels, _ = self.field.label(self.evidence[part])
            known = part > 0
            np.add.at(sums, own, (labels * known[:, :, None]).sum(axis=1))
            np.add.at(words, own, known.sum(axis=1))
        return sums, words


def _portions(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts of bounded size; very long texts come in several pieces."""
    rows, portion, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or ""):
            rows.append(row)
            portion.append(piece)
            size += len(piece)
            if size >= BATCH_CHARS:
                yield rows, portion
                rows, portion, size = [], [], 0
    if rows:
        yield rows, portion


def train_field(docs: DataFrame, training_rows: int = TRAINING_ROWS, training_chars: int = TRAINING_CHARS,
                all_training_rows: int = ALL_TRAINING_ROWS, max_languages: int = MAX_LANGUAGES) -> LanguageField:
    """Train on ``training_rows`` rows of each ``lang`` in ``docs``, or all if it has fewer, chosen by hash
    among those whose ``text`` has letters. Of a long text, ``training_chars`` characters from its
    first letter on are used. Equal rows count once.

    ``all_training_rows`` bounds the whole sample; with very many languages each gets fewer rows. The
    field takes 1 MiB for each language. More than ``max_languages`` are an error, as they point to
    a ``lang`` column that holds something else.
    """
    usable = docs.where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(LETTER)).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("order"))
    # Large languages are thinned out to a few times the rows before these are ordered.
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts"))  # one row per language
    few = F.pmod("order", F.lit(1 << 30)) * F.col("texts") < (4 * training_rows << 30)
    passage = F.substring(F.regexp_replace("text", r"\A\P{L}++", ""), 1, training_chars)
    sample = usable.join(F.broadcast(sizes), "lang").where(few).groupBy("lang", "order").agg(F.first(passage).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    rows = sample.withColumn("place", place).where(F.col("place") <= training_rows)
    rows = sorted(rows.orderBy("place", "lang").limit(all_training_rows).collect(), key=lambda row: (row["lang"], row["place"]))
    if (found := len({row["lang"] for row in rows})) > max_languages:
        raise ValueError(f"{found} languages in the training rows, at most {max_languages} can be learned")
    return LanguageField.train([row["text"] for row in rows], [row["lang"] for row in rows])


def _found(labeller: WordLabeller, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
    """The language and score of each text."""
    names = np.array([*labeller.field.languages, UNDETERMINED], dtype=object)
    sums, words = np.zeros((len(texts), len(names) - 1)), np.zeros(len(texts))
    if len(names) > 1:
        for rows, portion in _portions(texts):
            own, count = labeller.sums(portion)
            np.add.at(sums, rows, own)
            np.add.at(words, rows, count)
    known = words > 0
    best = np.where(known, sums.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
    score = np.where(known, sums.max(axis=1, initial=0) / np.maximum(words, 1), 0.0)
    return pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))


def label_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """The language of every row's whole ``text``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Other columns are ignored and repeated rows labelled each on their own. A text that is
    null or has no letters, or any text if nothing was learned, is ``und`` with score 0.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a fixed number of features

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        labeller = WordLabeller(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_found(labeller, batch["text"].to_pylist())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def with_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has letters, each with the language of its own text as ``lang``.
    Other columns stay, and so does ``lang`` if nothing was learned."""
    if not field.languages:
        return docs.where(F.col("text").rlike(LETTER))
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a fixed number of features

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        labeller = WordLabeller(shared.value)
        for batch in batches:
            found, _ = _found(labeller, batch["text"].to_pylist())
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([found if name == "lang" else batch[name] for name in names], names)

    schema = StructType([StructField("lang", StringType()) if f.name == "lang" else f for f in docs.schema])
    return docs.mapInArrow(label, schema).where(F.col("lang") != UNDETERMINED)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    labelled = label_languages(docs, train_field(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
