"""Malformed export and limit lines are set aside with the failing field, never typed."""

from __future__ import annotations

import golden
import pytest

from creditguard.operators import clean
from creditguard.sources.tables import EXPORT_LINES, LIMIT_LINES, SCHEMAS

GOOD = dict(amount="1'234.50", due="28.2.2021", invoice="29.01.2021", name="Example AG", customer="103'332")

CASES = [
    ("short row", dict(n_fields=84), "fields", "84"),
    ("impossible due date", dict(due="31.02.2021"), "due_date", "31.02.2021"),
    ("two-digit year", dict(due="01.02.21"), "due_date", "01.02.21"),
    ("empty due date", dict(due=""), "due_date", ""),
    ("impossible invoice date", dict(invoice="31.02.2021"), "invoice_date", "31.02.2021"),
    ("empty invoice date", dict(invoice=""), "invoice_date", ""),
    ("comma amount", dict(amount="1,5"), "amount", "1,5"),
    ("empty amount", dict(amount=""), "amount", ""),
    ("NaN amount", dict(amount="NaN"), "amount", "NaN"),
    ("three decimals", dict(amount="1.505"), "amount", "1.505"),
    ("padded amount", dict(amount=" 12.00"), "amount", " 12.00"),
    ("lettered debtor", dict(customer="C7"), "customer_id", "C7"),
    ("decimal debtor", dict(customer="1.0"), "customer_id", "1.0"),
    ("overflowing debtor", dict(customer="99999999999999999999"), "customer_id", "99999999999999999999"),
]


def _lines(spark, line):
    rows = [(1, 7, 1, "header"), (2, 7, 2, line)]
    return spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])


@pytest.mark.parametrize("label,change,field,value", CASES, ids=[c[0] for c in CASES])
def test_bad_invoice_field_is_quarantined(spark, label, change, field, value):
    args = {**GOOD, **change}
    n_fields = args.pop("n_fields", 85)
    line = golden.export_line(args["amount"], args["due"], args["invoice"], args["name"], args["customer"], n_fields)
    lines = _lines(spark, line)
    assert clean.clean_invoices(lines).count() == 0
    errors = [(r.line_id, r.field, r.value) for r in clean.invoice_export_errors(lines).collect()]
    assert errors == [(2, field, value)]


def test_good_line_variants_are_typed(spark):
    variants = [
        golden.export_line("-12.5", "1.2.2021", "01.02.2021", "", "42"),
        golden.export_line("0", "01.02.2021", "1.2.2021", "x;y", "1'000") + ";extra",
    ]
    rows = [(1, 7, 1, "header")] + [(2 + i, 7, 2 + i, line) for i, line in enumerate(variants)]
    lines = spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])
    typed = clean.clean_invoices(lines).orderBy("line_id").collect()
    assert [str(r.amount) for r in typed] == ["-12.50"]
    assert typed[0].customer_name == ""
    # The ';' inside the name shifts the debtor number, so the second line fails.
    errors = [(r.line_id, r.field, r.value) for r in clean.invoice_export_errors(lines).collect()]
    assert errors == [(3, "customer_id", "")]


def test_blank_and_header_lines_are_skipped(spark):
    rows = [(1, 7, 1, golden.export_line("1", "1.1.2021", "1.1.2021", "", "1")), (2, 7, 2, ""), (3, 7, 3, " \t ")]
    lines = spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])
    assert clean.clean_invoices(lines).count() == 0
    assert clean.invoice_export_errors(lines).count() == 0


LIMIT_CASES = [
    ("C1;10 000,00", (1, 10000)),
    ("C2;5000", (2, 5000)),
    ("3;7 500,00", (3, 7500)),
    ("C4;0,00", (4, 0)),
    ("C5;2 000,00;EUR  ", (5, 2000)),
    ("C6;1 000,00\r", (6, 1000)),
    ("C7;10 000,50", None),
    ("C8;1,000", None),
    ("C9;1 000,00", None),
    ("c10;1 000,00", None),
    ("C11;", None),
    ("C12", None),
]


def test_limit_lines(spark):
    lines = [(1, "limits.csv", "Customer;Limit")] + [
        (n, "limits.csv", text) for n, (text, _) in enumerate(LIMIT_CASES, start=2)] + [(99, "limits.csv", "   ")]
    df = spark.createDataFrame(lines, SCHEMAS[LIMIT_LINES])
    typed = {r.line_no: (r.customer_id, r.credit_limit) for r in clean.clean_credit_limits(df).collect()}
    errors = {r.line_no: r.line for r in clean.credit_limit_errors(df).collect()}
    for n, (text, expected) in enumerate(LIMIT_CASES, start=2):
        if expected is None:
            assert errors.get(n) == text, text
            assert n not in typed
        else:
            assert typed.get(n) == expected, text
    assert 1 not in typed and 1 not in errors and 99 not in errors


def test_last_valid_limit_line_wins(spark):
    lines = [(1, "a.csv", "h"), (2, "a.csv", "C1;100"), (3, "a.csv", "C1;0,00"), (4, "b.csv", "h"),
             (5, "b.csv", "C2;300"), (6, "b.csv", "C2;1,000"), (7, "b.csv", "C3;bad")]
    df = spark.createDataFrame(lines, SCHEMAS[LIMIT_LINES])
    latest = {r.customer_id: (r.credit_limit, r.line_no) for r in clean.latest_limits_from_file(df).collect()}
    assert latest == {1: (0, 3), 2: (300, 5)}


def test_export_file_checks_count_kinds(spark):
    from creditguard.operators import exports
    from creditguard.sources.tables import EXPORT_FILES

    header = "h;" + ";".join("x" for _ in range(84))
    good = golden.export_line("1.00", "1.1.2021", "1.1.2021", "n", "5")
    bad = golden.export_line("1,5", "1.1.2021", "1.1.2021", "n", "5")
    lines = [header, good, good, "", "\t", bad, header, good]
    rows = [(n, 1, n, text) for n, text in enumerate(lines, start=1)]
    files = spark.createDataFrame([(1, "DE01", None, None, "a.csv"), (2, "DE01", None, None, "a.csv")],
                                  SCHEMAS[EXPORT_FILES])
    got = {r.export_id: r for r in exports.export_file_checks(
        files, spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])).collect()}
    one = got[1]
    assert (one.lines, one.blank_lines, one.valid_lines, one.invalid_lines) == (8, 2, 3, 2)
    # Copies of 'good' after its first, plus the header text repeated as a data line.
    assert one.repeated_lines == 3 and one.has_errors
    assert (got[2].lines, got[2].repeated_lines, got[2].has_errors) == (0, 0, False)


def test_strict_cleaning_fails_naming_the_field(spark):
    from pyspark.errors import PySparkException

    bad = golden.export_line("1'234.50", "28.2.2021", "31.02.2021", "n", "7")
    good = golden.export_line("1.00", "1.1.2021", "1.1.2021", "n", "7")
    lines = spark.createDataFrame([(1, 7, 1, "header"), (2, 7, 2, good), (3, 7, 3, bad)], SCHEMAS[EXPORT_LINES])
    # Only the amount reaches the sum, yet the bad invoice date must still fail.
    with pytest.raises(PySparkException, match="invoice_date = '31.02.2021'"):
        clean.strict_invoices(lines).agg({"amount": "sum"}).collect()
    ok = spark.createDataFrame([(1, 7, 1, "header"), (2, 7, 2, good)], SCHEMAS[EXPORT_LINES])
    assert clean.strict_invoices(ok).count() == 1
    limits = spark.createDataFrame([(1, "a.csv", "h"), (2, "a.csv", "C1;1,000")], SCHEMAS[LIMIT_LINES])
    with pytest.raises(PySparkException, match="invalid credit-limit line 2"):
        clean.strict_credit_limits(limits).collect()


def test_other_field_positions(spark):
    from creditguard.config import InvoiceLayout

    layout = InvoiceLayout(separator="|", amount=0, due_date=1, invoice_date=2, customer_name=3, customer_id=4)
    rows = [(1, 7, 1, "Betrag|Faellig|Datum|Kunde|KdNr"), (2, 7, 2, "1'000.50|1.2.2021|3.1.2021|A;B|42"),
            (3, 7, 3, "12|bad|3.1.2021|A|42")]
    lines = spark.createDataFrame(rows, SCHEMAS[EXPORT_LINES])
    typed = clean.clean_invoices(lines, layout).collect()
    assert [(r.customer_id, str(r.amount), r.customer_name) for r in typed] == [(42, "1000.50", "A;B")]
    errors = [(r.line_id, r.field, r.value) for r in clean.invoice_export_errors(lines, layout).collect()]
    assert errors == [(3, "due_date", "bad")]


def test_invoice_date_is_checked_even_when_not_selected(spark):
    from creditguard.config import RunSettings
    from creditguard.operators import report

    good = golden.export_line("100.00", "1.1.2021", "1.1.2021", "n", "5")
    bad_date = golden.export_line("900.00", "1.1.2021", "31.02.2021", "n", "5")
    lines = spark.createDataFrame([(1, 7, 1, "header"), (2, 7, 2, good), (3, 7, 3, bad_date)], SCHEMAS[EXPORT_LINES])
    parsed = clean.parse_invoice_lines(lines)
    invoices = clean.valid_invoices(parsed, ["customer_id", "due_date", "amount"])
    limits = spark.createDataFrame([(1, 5, 1000, None)], SCHEMAS["credit_limits"])
    row = report.credit_report(invoices, limits, RunSettings(as_of=golden.AS_OF)).collect()[0]
    assert str(row.Total_Open) == "100.00"


def test_shifted_lines_are_read_with_the_fewest_surplus_separators(spark):
    def line(name, tail=("17",), amount="5"):
        fields = [""] * 84
        fields[65], fields[68], fields[69], fields[75] = amount, "1.2.2026", "01.02.2026", name
        return ";".join([*fields, *tail])

    rows = [line("A;B"), line("A;;B "), line("ok"), line("A;B", ("x", "18")), line("A;B", amount="1,5"), "short;line", line("A", ("x",))]
    lines = spark.createDataFrame([(k, 1, k + 2, text) for k, text in enumerate(rows)],
                                  "line_id bigint, export_id bigint, line_no int, line string")
    found = {r.line_id: (r.customer_id, r.customer_name) for r in clean.recover_shifted_lines(lines).collect()}
    assert found == {0: (17, "A;B"), 1: (17, "A;;B "), 3: (18, "A;B;")}
