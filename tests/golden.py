"""A hand-worked case: ten debtors that pin every threshold and edge of the report.

As of 2021-03-31 12:00:00. Amounts, dates and limits are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

AS_OF = dt.datetime(2021, 3, 31, 12, 0, 0)

# (customer, amount text, due date text) as an export would carry them.
INVOICES = [
    (1, "1'000.00", "01.03.2021"),
    (2, "1'000.00", "28.02.2021"),
    (3, "305.00", "01.01.2021"),
    (3, "695.00", "30.04.2021"),
    (4, "1'205.00", "30.04.2021"),
    (5, "1'204.00", "30.04.2021"),
    (6, "500.00", "31.03.2021"),
    (7, "1'000.00", "1.1.2021"),
    (7, "-400.00", "1.12.2020"),
    (8, "-250.00", "01.01.2021"),
    (9, "100.00", "01.01.2021"),
    (9, "-100.00", "01.01.2021"),
    (10, "100.00", "01.01.2021"),
    (10, "-300.00", "01.01.2021"),
]

# Limit lines in file order (the last line per debtor wins).
LIMIT_LINES = [
    "C1;10 000,00",
    "C3;0,00",
    "C4;1 000,00",
    "C5;1 000,00",
    "C6;100,00",
    "C7;1 000,00",
    "C8;1 000,00",
    "C9;1 000,00",
    "C11;1 000,00",
    "C6;5 000,00",
]

# KdNr: (share, oldest, exhaustion, limit, open, due, blocked)
EXPECTED = {
    1: (1.0, 30, 0.1, 10000, "1000.00", "1000.00", 0),
    2: (1.0, 31, -10.0, -10, "1000.00", "1000.00", 1),
    3: (0.3, 89, -10.0, -10, "1000.00", "305.00", 0),
    4: (0.0, 0, 1.21, 1000, "1205.00", "0.00", 1),
    5: (0.0, 0, 1.2, 1000, "1204.00", "0.00", 0),
    6: (1.0, 0, 0.1, 5000, "500.00", "500.00", 0),
    7: (1.67, 89, 0.6, 1000, "600.00", "1000.00", 1),
    8: (0.0, 0, -0.25, 1000, "-250.00", "0.00", 0),
    9: (None, 89, 0.0, 1000, "0.00", "100.00", 0),
    10: (-0.5, 89, -10.0, -10, "-200.00", "100.00", 0),
}


def parse_date(text: str) -> dt.date:
    day, month, year = (int(p) for p in text.split("."))
    return dt.date(year, month, day)


def open_item_rows():
    rows = []
    for n, (customer, amount, due) in enumerate(INVOICES, start=1):
        rows.append((n, "DE01", customer, f"Debtor {customer}", dt.date(2020, 11, 1), parse_date(due),
                     Decimal(amount.replace("'", "")), dt.datetime(2021, 3, 1, 8, 0)))
    return rows


def limit_rows():
    rows = []
    for n, line in enumerate(LIMIT_LINES, start=1):
        customer, limit = line.split(";")
        rows.append((n, int(customer[1:]), int(limit.replace(",00", "").replace(" ", "")), None))
    return rows


def export_line(amount: str = "", due: str = "", invoice: str = "", name: str = "", customer: str = "",
                n_fields: int = 85) -> str:
    fields = [""] * n_fields
    for index, value in ((65, amount), (68, due), (69, invoice), (75, name), (84, customer)):
        if index < n_fields:
            fields[index] = value
    return ";".join(fields)


def export_line_rows(export_id: int = 1):
    """Header plus one line per invoice, as stored export lines."""
    lines = ["header;" + ";".join(f"F{i}" for i in range(1, 85))]
    for customer, amount, due in INVOICES:
        lines.append(export_line(amount, due, "01.11.2020", f"Debtor {customer}", f"{customer:,}".replace(",", "'")))
    return [(1000 + n, export_id, n, line) for n, line in enumerate(lines, start=1)]


def limit_line_rows(file_name: str = "limits.csv"):
    lines = ["Customer;CreditLimit", *LIMIT_LINES]
    return [(n, file_name, line) for n, line in enumerate(lines, start=1)]
