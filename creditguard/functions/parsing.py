"""Column expressions that validate and type the raw text of the export and limit files.

Every check is a regular expression anchored with ``\\A`` / ``\\z`` (not ``$``, which
in Java also matches before a final line break) followed by a ``try_`` cast, so a
bad value becomes NULL instead of failing the task, and the callers decide whether
to quarantine or keep the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted in the invoice export (after apostrophes are removed) and in
# the limit files.
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
DATE_FORMAT = "d.M.yyyy"
DIGITS_PATTERN = r"\A[0-9]+\z"
LIMIT_CUSTOMER_PATTERN = r"\AC?[0-9]+\z"
BLANK_PATTERN = r"\A\s*\z"
TRAILING_WHITESPACE = r"[ \t\r\n]+\z"


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split on every separator, without quote handling, keeping empty fields."""
    return F.split(line, _regex_literal(separator), -1)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), or NULL when the line is too short."""
    return F.get(fields, index)


def is_blank(line: Column) -> Column:
    """True for a line that is empty after trimming white space."""
    return line.rlike(BLANK_PATTERN)


def strip_trailing_whitespace(line: Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(line, TRAILING_WHITESPACE, "")


def without_apostrophes(text: Column) -> Column:
    return F.replace(text, F.lit("'"), F.lit(""))


def parse_amount(text: Column) -> Column:
    """``1'234.50`` or ``-12.5`` to decimal(18,2); NULL when malformed or too large."""
    cleaned = without_apostrophes(text)
    return F.when(cleaned.rlike(AMOUNT_PATTERN), cleaned.try_cast("decimal(18,2)"))


def parse_day_month_year(text: Column) -> Column:
    """``d.M.yyyy`` (1- or 2-digit day and month, 4-digit year) to a date; NULL when
    the text is malformed or not a real calendar date."""
    parsed = F.try_to_date(text, DATE_FORMAT)
    return F.when(text.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def parse_customer_number(text: Column) -> Column:
    """``10'004'517`` or plain digits to bigint; NULL otherwise."""
    cleaned = without_apostrophes(text)
    return F.when(cleaned.rlike(DIGITS_PATTERN), cleaned.try_cast("bigint"))


def parse_limit_customer(text: Column) -> Column:
    """``C103332`` (one optional leading upper-case C) to bigint; NULL otherwise."""
    return F.when(text.rlike(LIMIT_CUSTOMER_PATTERN), F.regexp_replace(text, r"\AC", "").try_cast("bigint"))


def parse_limit_amount(text: Column) -> Column:
    """``10 000,00`` or ``5000`` to whole currency units: one trailing ``,00`` and all
    ASCII spaces are removed and the rest must be digits; NULL otherwise, so
    ``1,000``, ``10 000,50`` and an empty limit are rejected."""
    cleaned = F.replace(F.regexp_replace(text, r",00\z", ""), F.lit(" "), F.lit(""))
    return F.when(cleaned.rlike(DIGITS_PATTERN), cleaned.try_cast("bigint"))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)
