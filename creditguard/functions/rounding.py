"""Rounding of ratios to two places.

The blocking rule compares rounded ratios with thresholds, so the rounding mode
decides who is blocked. Ratios are rounded on the *exact binary value* of the
double, half-to-even on exact ties -- the behaviour of Python's ``round(x, 2)``:
0.305 (stored as 0.30499999...) gives 0.30 and 1.205 (stored as 1.20500000...)
gives 1.21. Spark's ``round`` and ``bround`` each get one of those wrong, because
they round the shortest decimal representation instead. ``format_number`` with a
pattern formats the exact binary value, so parsing its output back gives the
right double. Adding ``0.0`` turns ``-0.0`` into ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Round a double column to two places on its exact binary value."""
    text = F.call_function("format_number", col.cast("double"), F.lit("0.00"))
    return text.cast("double") + F.lit(0.0)


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double precision, rounded by ``round2``;
    NULL when the denominator is zero."""
    return round2(F.try_divide(numerator.cast("double"), denominator.cast("double")))
