"""Find credentials in documents through a trigram index.

Each rule's regular expression gives a Boolean query over trigrams: every alternative text
of the rule needs all trigrams of its literal parts. The index is inverted: for each trigram
and block of 64 neighbouring rows it keeps a posting, an integer whose bits say which of the
rows hold the trigram. The query intersects and unites postings, and only the rows that it
leaves are searched with the expression. Rules with an alternative that needs no trigram
search every row.

What the query leaves is about a byte per row, so Spark can send it to the texts for up to
some ten million rows; beyond its broadcast limit the texts are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _constants as sre
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.spans import SPAN_TYPE, count_of, listed, masked, matches
from creditguard.llm.storage import BLOCK, FILE, ROW, with_places
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

GAP = "\0"
MAX_ALTERNATIVES = 512


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``value_group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key reaches to its END line, which is the next line of dashes. If that is missing, the
# key is cut off and reaches as far as its lines of base64 do. Repeated groups are possessive, so they
# need no stack however long the key is.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*[A-Za-z-]+: [^\r\n]+){0,5}+(?:[\s\\rn]*[A-Za-z0-9+/=]{32,}+)++(?:[\r\n]+[A-Za-z0-9+/=]+(?![^\r\n]))?)?")
# Published formats of keys that services issue.
SERVICE_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + SERVICE_RULES


def literal_texts(tree) -> set[str]:
    """The literal parts of each text that a parsed expression can match, in lower case and
    with ``GAP`` where anything may stand."""
    texts = {""}
    for kind, value in tree:
        if kind is sre.LITERAL:
            options = {chr(value).lower()}
        elif kind is sre.IN and len(value) <= 5 and all(k is sre.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is sre.SUBPATTERN:
            options = literal_texts(value[-1])
        elif kind is sre.BRANCH:
            options = set().union(*map(literal_texts, value[1]))
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and value[:2] == (0, 1):
            options = {""} | literal_texts(value[2])
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and value[0] > 0:
            options = {text + GAP for text in literal_texts(value[2])}
        elif kind in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
            options = {""}
        else:
            options = {GAP}
        texts = {a + b for a in texts for b in options}
        if len(texts) > MAX_ALTERNATIVES:
            texts = {GAP}
    return texts


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams, one of which every match of ``pattern`` contains in full (in lower
    case). An empty list: matches need no trigram."""
    needed = {frozenset(t for k in range(len(text) - 2) if GAP not in (t := text[k:k + 3]))
              for text in literal_texts(parser.parse(pattern))}
    if frozenset() in needed:
        return []
    return sorted(sorted(a) for a in needed if not any(b < a for b in needed))


def _posting(trigram: str) -> str:
    return "rows with " + "_".join(f"{ord(c):x}" for c in trigram)


def trigram_index(placed: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """The postings of every trigram that the rules ask for, by block of rows of ``placed`` (with ``text``
    and the columns of ``with_places``)."""
    trigrams = sorted({t for rule in rules for needed in trigram_query(rule.pattern) for t in needed})
    bit = F.expr(f"shiftleft(1L, cast(`{ROW}` % 64 as int))")
    lowered = placed.select(FILE, F.floor(F.col(ROW) / 64).alias(BLOCK), bit.alias("bit"), F.lower("text").alias("lowered"))
    held = lowered.select(FILE, BLOCK, *[
        F.when(F.col("lowered").contains(t), F.col("bit")).otherwise(F.lit(0).cast("long")).alias(_posting(t)) for t in trigrams])
    return held.groupBy(FILE, BLOCK).agg(*[F.bit_or(_posting(t)).alias(_posting(t)) for t in trigrams] or [F.count("*").alias("rows")])


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """For each rule's kind that needs trigrams, the rows of each block that may match; blocks without any
    are left out."""
    found = {}
    for rule in rules:
        alternatives = [reduce(Column.bitwiseAND, [F.col(_posting(t)) for t in needed]) for needed in trigram_query(rule.pattern)]
        if alternatives:
            found[rule.kind] = reduce(Column.bitwiseOR, alternatives).alias(rule.kind)
    rows = index.select(FILE, BLOCK, *found.values())
    return rows.where(reduce(or_, [F.col(kind) != 0 for kind in found], F.lit(False)))


def _candidate(rule: SecretRule) -> Column:
    """Whether the index leaves the row for this rule."""
    if not trigram_query(rule.pattern):
        return F.lit(True)
    return F.getbit(F.coalesce(F.col(f"candidates.{rule.kind}"), F.lit(0).cast("long")), F.expr(f"cast(`{ROW}` % 64 as int)")) == 1


def _found(order: int, rule: SecretRule) -> Column:
    """The spans of one rule, with its order for sorting."""
    long_enough = F.filter(matches(F.col("text"), rule.pattern, rule.value_group),
                           lambda m: F.length(m["value"]) >= rule.min_length)
    spans = F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    return F.when(_candidate(rule) & F.col("text").rlike(rule.pattern), spans).otherwise(
        F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Find the spans of ``rules`` in every row's whole ``text``.

    Returns ``doc_id``, ``text`` (a null one is empty) and ``secrets``, the spans by start and
    then by order of the rules; other columns are ignored, repeated rows are searched each
    on their own, and an empty table gives no rows.
    """
    placed = with_places(docs)
    texts = placed.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), FILE, ROW)
    return search(texts, stored(candidates(trigram_index(placed, rules), rules), "secret-candidates"), rules)


def search(placed: DataFrame, left: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``placed`` without the columns of its places, but with ``secrets``: the spans of each rule in the
    rows that the table ``left`` (see ``candidates``) has for it."""
    kinds = [name for name in left.columns if name not in (FILE, BLOCK)]
    marked = left.select(FILE, BLOCK, F.struct(*kinds, F.lit(True).alias("any row")).alias("candidates"))
    found = [_found(order, rule) for order, rule in enumerate(rules)]
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(1.0).alias("score")))
    rows = placed.withColumn(BLOCK, F.floor(F.col(ROW) / 64)).join(marked, [FILE, BLOCK], "left")
    names = [name for name in placed.columns if name not in (FILE, ROW)]
    return rows.select(*names, spans.cast(SPAN_TYPE).alias("secrets"))


def with_masked_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; other columns and null texts stay."""
    placed = with_places(docs)
    rows = placed.select(F.struct(*docs.columns).alias("row"), "text", FILE, ROW)
    searched = search(rows, stored(candidates(trigram_index(placed, rules), rules), "secret-candidates"), rules)
    text = masked(F.col("text"), F.col("secrets"), mask)
    return searched.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document of ``folder``: counts and a digest of those that the base
    rules find, and the list of all."""
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [count_of("secrets", kind).alias(f"n_{kind}") for kind in kinds]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
