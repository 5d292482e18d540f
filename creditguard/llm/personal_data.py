"""Find personal data in documents: patterns propose, checksums confirm, context decides.

A rule's regular expression proposes spans. Its check (digit counts, Luhn, modulo 97) drops
those that can't be what they look like. The rule's own score says how sure that leaves
it, and words nearby that belong to the kind add to the score. Spans below the least score
are dropped.

Some expressions run over a prepared copy of the text, in which characters that can't be
part of a match are replaced one by one. Positions stay the same, and the expressions need
no nested repetition, which would fail on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditguard.llm.spans import SPAN_TYPE, count_of, listed, matches
from creditguard.sources.tables import read_table

LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.35
CONTEXT_CHARS = 48


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_address(text: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(8, 15)


def _is_account(text: Column) -> Column:
    """Modulo 97 of an account number, its first four characters moved to the end and its
    letters read as numbers from 10 on."""
    plain = F.regexp_replace(text, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(signs, F.lit(0), lambda rest, sign: F.when(
        sign == "", rest).when(sign.between("0", "9"), (rest * 10 + F.ascii(sign) - 48) % 97).otherwise(
        (rest * 100 + F.ascii(sign) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


# How many characters an account number has in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four or in one piece. The country fixes the length, so that a
    word in capitals behind the number is no part of it."""
    kinds = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return f"(?<![A-Za-z0-9])(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class PersonalRule:
    """One kind of personal data. ``hint`` is a plain expression that every text with a match
    contains; ``prepare`` is an expression and the character that replaces its matches."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str
    prepare: tuple[str, str] | None = None


BASE_RULES = (
    PersonalRule("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++",
                 None, 0.6, "mail|contact|write to|kontakt|correo|courriel", (r"\.(?![A-Za-z0-9-])", "%")),
    PersonalRule("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
                 _is_address, 0.6, "address|server|host|client|login"),
    PersonalRule("card", r"[0-9](?:[ -]?[0-9]){15}", r"[0-9][0-9 -]++",
                 _is_card, 0.6, "card|visa|credit|payment|karte|tarjeta|carte", (r"(?<![0-9])[ -]|[ -](?![0-9])", "x")),
    PersonalRule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
                 _is_phone, 0.6, "phone|call|mobile|telefon|fax"),
)
# Account numbers carry a checksum; the other two are too common in plain numbers to count
# without a word that names them.
CONTEXT_RULES = (
    PersonalRule("iban", r"[A-Z]{2}[0-9]{2}", _account_pattern(),
                 _is_account, 0.6, "iban|account|konto|bank"),
    PersonalRule("social_security", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                 None, 0.3, "social security|ssn"),
    PersonalRule("local_phone", "[0-9]{3}[ .-][0-9]{4}", r"(?<![+0-9 .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
                 None, 0.3, "phone|call|mobile|telefon|fax"),
)
RULES = BASE_RULES + CONTEXT_RULES


def _scored(rule: PersonalRule) -> Column:
    text = F.col("text")
    searched = F.regexp_replace(text, *rule.prepare) if rule.prepare else text
    found = matches(searched, rule.pattern)
    if rule.check:
        found = F.filter(found, lambda m: rule.check(m["text"]))

    def score(match: Column) -> Column:
        start = F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0))
        nearby = F.substring(text, start + 1, match["end"] - start + CONTEXT_CHARS)
        return F.lit(rule.score) + F.when(nearby.rlike(f"(?i){rule.context}"), CONTEXT_SCORE).otherwise(0.0)

    spans = F.filter(F.transform(found, lambda m: F.struct(
        F.lit(rule.kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score"))),
        lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(rule.hint), spans.cast(SPAN_TYPE)).otherwise(F.array().cast(SPAN_TYPE))


def find_personal_data(docs: DataFrame, rules: tuple[PersonalRule, ...] = RULES) -> DataFrame:
    """Find the spans of ``rules`` in every row's whole ``text``.

    Returns ``doc_id``, ``text`` (a null one is empty) and ``personal_data``, the scored spans by
    order of the rules and then by start; other columns are ignored, repeated rows are
    searched each on their own, and an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", "text", F.concat(*map(_scored, rules)).alias("personal_data"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document of ``folder``: counts and a digest of what the base
    rules find, and the list of all."""
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("personal_data", lambda s: s["kind"].isin(kinds))
    counts = [count_of("personal_data", kind).alias(f"n_{kind}") for kind in kinds]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
