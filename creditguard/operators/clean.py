"""Scanning, validating and typing the raw export and limit lines.

The export is ``;``-separated text without quoting, one header line per file and
at least 85 fields per data line. A bad value never stops the job: every data
line is classified as valid (typed into an invoice row) or invalid (reported with
the failing field and its raw text, for a quarantine table). All four required
fields are validated, including the invoice date that never reaches the report:
the valid rows are emitted by a generator over a flag that needs every field, and
Catalyst cannot prune an input of a generator that decides which rows exist.

Limit files hold ``C<debtor>;<limit>[;...]`` lines. The first line of each file is
its header; the last valid line per debtor wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditguard.config import InvoiceLayout
from creditguard.functions import parsing

HEADER_LINE_NO = 1
INVOICE_FIELDS = ["amount", "due_date", "invoice_date", "customer_id"]


# --- invoice export -------------------------------------------------------------------

def read_invoice_export(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Every non-header line split into its raw fields (blank lines kept)."""
    return lines.where(F.col("line_no") != HEADER_LINE_NO).select(
        "line_id", "export_id", "line_no", parsing.split_fields(F.col("line"), layout.separator).alias("fields"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither a file header nor blank."""
    return lines.where((F.col("line_no") != HEADER_LINE_NO) & ~parsing.is_blank(F.col("line")))


def _raw_fields(layout: InvoiceLayout) -> list[Column]:
    fields = parsing.split_fields(F.col("line"), layout.separator)
    return [
        F.size(fields).alias("n_fields"),
        parsing.field_at(fields, layout.amount).alias("amount_text"),
        parsing.field_at(fields, layout.due_date).alias("due_date_text"),
        parsing.field_at(fields, layout.invoice_date).alias("invoice_date_text"),
        parsing.field_at(fields, layout.customer_name).alias("customer_name_text"),
        parsing.field_at(fields, layout.customer_id).alias("customer_id_text"),
    ]


def select_invoice_fields(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """The five raw fields the report needs from each data line, verbatim; NULL where
    the line is too short."""
    return data_lines(lines).select("line_id", "export_id", *_raw_fields(layout))


def parse_invoice_lines(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout(),
                        keep: tuple[str, ...] = ("line_id", "export_id", "line_no")) -> DataFrame:
    """Data lines with their raw fields, typed values and a validity flag per field.

    Columns: the ``keep`` columns, ``n_fields``, ``*_text`` raw fields, typed
    ``amount``, ``due_date``, ``invoice_date``, ``customer_id``, ``customer_name``,
    ``long_enough`` and ``valid``.
    """
    raw = data_lines(lines).select(*keep, *_raw_fields(layout))
    typed = raw.select(
        "*",
        parsing.parse_amount(F.col("amount_text")).alias("amount"),
        parsing.parse_day_month_year(F.col("due_date_text")).alias("due_date"),
        parsing.parse_day_month_year(F.col("invoice_date_text")).alias("invoice_date"),
        parsing.parse_customer_number(F.col("customer_id_text")).alias("customer_id"),
        F.coalesce(F.col("customer_name_text"), F.lit("")).alias("customer_name"),
        (F.col("n_fields") >= layout.min_fields).alias("long_enough"),
    )
    valid = F.col("long_enough")
    for name in INVOICE_FIELDS:
        valid = valid & F.col(name).isNotNull()
    return typed.withColumn("valid", valid)


INVOICE_COLUMNS = ["line_id", "export_id", "customer_id", "customer_name", "invoice_date", "due_date", "amount"]


def rows_where(flag: Column, row: Column) -> Column:
    """A generator argument: ``[row]`` when ``flag`` holds, else no row.

    Used with ``inline`` instead of ``where`` to split parsed lines: a filter would
    be pushed below the parsing projection and evaluate every regular expression
    and cast twice (once to filter, once to project); a generator keeps the parse
    in one projection that is computed once per line.
    """
    return F.when(flag, F.array(row)).otherwise(F.array())


def valid_invoices(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed rows of the valid lines among lines parsed by ``parse_invoice_lines``."""
    columns = columns or INVOICE_COLUMNS
    return parsed.select(F.inline(rows_where(F.col("valid"), F.struct(*[F.col(c) for c in columns]))))


def clean_invoices(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Typed invoices from the valid data lines; repeated lines each give a row."""
    return valid_invoices(parse_invoice_lines(lines, layout, keep=("line_id", "export_id")))


def recover_shifted_lines(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Typed invoices from the lines that are invalid only because the debtor's name holds the
    separator, which moves every later field down.

    For 1, 2, 3 and more surplus separators, the name takes so many more fields; the first reading
    that makes all fields valid wins. The name stays verbatim.
    """
    parsed = parse_invoice_lines(lines, layout, keep=("line_id", "export_id", "line"))
    fields = parsing.split_fields(F.col("line"), layout.separator)
    surplus = F.size(fields) - layout.min_fields

    def reading(k: Column) -> Column:
        def text(index: int) -> Column:
            return F.get(fields, F.lit(index) + k if index > layout.customer_name else F.lit(index))

        name = F.array_join(F.slice(fields, layout.customer_name + 1, k + 1), layout.separator)
        return F.struct(
            F.col("line_id"), F.col("export_id"), parsing.parse_customer_number(text(layout.customer_id)).alias("customer_id"),
            name.alias("customer_name"), parsing.parse_day_month_year(text(layout.invoice_date)).alias("invoice_date"),
            parsing.parse_day_month_year(text(layout.due_date)).alias("due_date"),
            parsing.parse_amount(text(layout.amount)).alias("amount"))

    readings = F.transform(F.when(surplus > 0, F.sequence(F.lit(1), surplus)).otherwise(F.array().cast("array<int>")), reading)
    valid = F.filter(readings, lambda r: F.forall(
        F.array(*[r[name].isNotNull() for name in INVOICE_FIELDS]), lambda filled: filled))
    return parsed.select(F.inline(F.when(F.col("valid"), F.slice(readings, 1, 0)).otherwise(F.slice(valid, 1, 1))))


def strict_invoices(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """Typed invoices, failing the job on the first invalid data line with a message
    naming the line, the failing field and its raw text.

    The check is a filter calling ``raise_error``: a filter is never pruned, so every
    required field is validated even when a later projection drops it.
    """
    # The data-line flag is computed from the raw line, so the raising condition is
    # false for headers and blank lines even if Catalyst evaluates it before the
    # filter that drops them.
    guarded = lines.withColumn("_data_line", (F.col("line_no") != HEADER_LINE_NO) & ~parsing.is_blank(F.col("line")))
    parsed = parse_invoice_lines(guarded, layout, keep=("line_id", "export_id", "line_no", "_data_line"))
    first = error_entries()[0]
    message = F.concat(F.lit("invalid export line "), F.col("line_id").cast("string"), F.lit(": "),
                       first["field"], F.lit(" = '"), F.coalesce(first["value"], F.lit("")), F.lit("'"))
    bad = F.col("_data_line") & ~F.col("valid")
    checked = parsed.where(F.coalesce(F.when(bad, F.raise_error(message)), F.lit(True)))
    return checked.select(*INVOICE_COLUMNS)


def error_entries() -> Column:
    """Per parsed line, the failing checks as an array of (field, value) structs."""
    too_short = F.array(F.struct(F.lit("fields").alias("field"), F.col("n_fields").cast("string").alias("value")))
    checks = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}_text").alias("value"), F.col(name).isNull().alias("bad"))
        for name in INVOICE_FIELDS
    ])
    failing = F.transform(F.filter(checks, lambda c: c["bad"]),
                          lambda c: F.struct(c["field"].alias("field"), c["value"].alias("value")))
    return F.when(~F.col("long_enough"), too_short).otherwise(failing)


def invoice_export_errors(lines: DataFrame, layout: InvoiceLayout = InvoiceLayout()) -> DataFrame:
    """One row per failing field of every invalid data line: ``fields`` with the field
    count for a short line, else each failing required field with its raw text."""
    return errors_of_parsed(parse_invoice_lines(lines, layout))


def judged_lines(parsed: DataFrame) -> DataFrame:
    """One compact row per parsed line, to be stored and read several times: the values that the
    report needs where the line is valid, else its failing fields in ``errors``."""
    values = [F.when(F.col("valid"), F.col(name)).alias(name) for name in ("customer_id", "due_date", "amount")]
    return parsed.select("line_id", "export_id", "line_no", "valid", *values, F.when(
        ~F.col("valid"), error_entries()).alias("errors"))


def errors_of_judged(judged: DataFrame) -> DataFrame:
    """The error rows of lines from ``judged_lines``."""
    return judged.where("not valid").select("line_id", "export_id", "line_no", F.inline("errors"))


def errors_of_parsed(parsed: DataFrame) -> DataFrame:
    """The error rows of lines already parsed by ``parse_invoice_lines``."""
    entries = F.when(F.col("valid"), F.array()).otherwise(error_entries())
    return parsed.select("line_id", "export_id", "line_no", F.inline(entries))


# --- credit-limit files -----------------------------------------------------------------

def _marked_limit_lines(limit_lines: DataFrame) -> DataFrame:
    """Every limit line with its trimmed text, raw fields and ``is_body``: true for a
    line that is neither its file's header nor blank after trimming.

    The header of a file is its line with the smallest ``line_no``. The headers are
    found by a partial aggregate per file (one tiny row per file) and marked with a
    left join, so no file's lines ever have to meet in one task, and a condition on
    ``is_body`` can never be evaluated before the header is known.
    """
    headers = (limit_lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
               .withColumn("_header", F.lit(True)))
    marked = limit_lines.join(headers, ["file_name", "line_no"], "left")
    trimmed = parsing.strip_trailing_whitespace(F.col("line"))
    fields = parsing.split_fields(trimmed, ";")
    return marked.select(
        "line_no", "file_name", "line",
        (F.col("_header").isNull() & (F.length(trimmed) > 0)).alias("is_body"),
        parsing.field_at(fields, 0).alias("customer_text"),
        parsing.field_at(fields, 1).alias("limit_text"),
    )


def read_credit_limits(limit_lines: DataFrame) -> DataFrame:
    """Limit lines without file headers and blank lines, trailing white space removed,
    split into the raw debtor and limit text."""
    return (_marked_limit_lines(limit_lines).where("is_body")
            .select("line_no", "file_name", "line", "customer_text", "limit_text"))


def _typed_limit_lines(limit_lines: DataFrame) -> DataFrame:
    return _marked_limit_lines(limit_lines).select(
        "*",
        parsing.parse_limit_customer(F.col("customer_text")).alias("customer_id"),
        parsing.parse_limit_amount(F.col("limit_text")).alias("credit_limit"),
    )


def _limit_valid() -> Column:
    return F.col("customer_id").isNotNull() & F.col("credit_limit").isNotNull()


def clean_credit_limits(limit_lines: DataFrame) -> DataFrame:
    """Typed limit lines: debtor number without its ``C``, limit in whole units."""
    row = F.struct(F.col("line_no"), F.col("customer_id"), F.col("credit_limit"))
    return _typed_limit_lines(limit_lines).select(F.inline(rows_where(F.col("is_body") & _limit_valid(), row)))


def credit_limit_errors(limit_lines: DataFrame) -> DataFrame:
    """Non-header, non-blank limit lines that cannot be typed, with the raw line."""
    row = F.struct(F.col("line_no"), F.col("file_name"), F.col("line"))
    return _typed_limit_lines(limit_lines).select(F.inline(rows_where(F.col("is_body") & ~_limit_valid(), row)))


def strict_credit_limits(limit_lines: DataFrame) -> DataFrame:
    """Typed limit lines, failing the job on the first line that cannot be typed."""
    typed = _typed_limit_lines(limit_lines)
    message = F.concat(F.lit("invalid credit-limit line "), F.col("line_no").cast("string"), F.lit(": '"),
                       F.col("line"), F.lit("'"))
    bad = F.col("is_body") & ~_limit_valid()
    checked = typed.where(F.coalesce(F.when(bad, F.raise_error(message)), F.lit(True)))
    return checked.where("is_body").select("line_no", "customer_id", "credit_limit")


def latest_limits_from_file(limit_lines: DataFrame) -> DataFrame:
    """One limit per debtor: its valid line with the highest ``line_no`` wins."""
    return clean_credit_limits(limit_lines).groupBy("customer_id").agg(
        F.max_by("credit_limit", "line_no").alias("credit_limit"),
        F.max("line_no").alias("line_no"),
    )
