"""The export-line validator against a direct Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import golden
from hypothesis import given, settings
from hypothesis import strategies as st

from creditguard.operators import clean
from creditguard.sources.tables import EXPORT_LINES, SCHEMAS

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DATE = re.compile(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})")


def amount_ok(text: str) -> bool:
    t = text.replace("'", "")
    return AMOUNT.fullmatch(t) is not None and abs(Decimal(t)) < Decimal(10) ** 16


def date_ok(text: str) -> bool:
    m = DATE.fullmatch(text)
    if not m:
        return False
    day, month, year = (int(g) for g in m.groups())
    try:
        dt.date(year, month, day)
    except ValueError:
        return False
    return True


def customer_ok(text: str) -> bool:
    t = text.replace("'", "")
    return re.fullmatch(r"[0-9]+", t) is not None and int(t) < 2 ** 63


def expected_errors(fields: list[str]) -> list[tuple[str, str]]:
    if len(fields) < 85:
        return [("fields", str(len(fields)))]
    checks = [("amount", 65, amount_ok), ("due_date", 68, date_ok), ("invoice_date", 69, date_ok),
              ("customer_id", 84, customer_ok)]
    return [(name, fields[i]) for name, i, ok in checks if not ok(fields[i])]


pieces = st.sampled_from(["0", "1", "7", "12", "31", "2", "2021", "0000", "99999999999999999", ".", "-", "'",
                          " ", "", "C", "1,5", "NaN", "٣", " ", ".5", "29.02", "00"])
text = st.lists(pieces, max_size=6).map("".join)
amount = st.one_of(text, st.sampled_from(["1'234.50", "-12.5", "0", "100.", "1.234", "-0.01"]))
date = st.one_of(text, st.sampled_from(["1.2.2021", "29.02.2020", "29.02.2021", "31.04.2021", "01.13.2021"]))
customer = st.one_of(text, st.sampled_from(["103'332", "42", "9223372036854775807", "9223372036854775808"]))
line = st.tuples(amount, date, date, customer, st.integers(80, 90))


@settings(max_examples=6, deadline=None)
@given(st.lists(line, min_size=20, max_size=60))
def test_validator_agrees_with_rules(spark, generated):
    rows, expected = [(1, 9, 1, "header")], {}
    for n, (a, d1, d2, c, width) in enumerate(generated, start=2):
        text_line = golden.export_line(a, d1, d2, "name", c, width)
        rows.append((n, 9, n, text_line))
        if text_line.strip():
            expected[n] = expected_errors(text_line.split(";"))
    lines = spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])
    got_errors: dict[int, list] = {}
    for r in clean.invoice_export_errors(lines).collect():
        got_errors.setdefault(r.line_id, []).append((r.field, r.value))
    valid = {r.line_id for r in clean.clean_invoices(lines).collect()}
    for n, errors in expected.items():
        assert sorted(got_errors.get(n, [])) == sorted(errors), rows[n - 1][3]
        assert (n in valid) == (not errors)
