"""Places of regular-expression matches in text, as column expressions.

Positions count code points from 0, ends are exclusive, and matches are those of a
left-to-right search without overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def running_totals(values: Column) -> Column:
    """Running totals of an array of integers. Each step adds the totals that end 1, 2, 4, ...
    places before, so an array of n values takes log2(n) steps."""
    steps = F.array(*[F.lit(1 << k) for k in range(31)])

    def add(totals: Column, step: Column) -> Column:
        return F.when(F.size(totals) <= step, totals).otherwise(F.transform(
            totals, lambda value, k: value + F.when(k >= step, F.get(totals, k - step)).otherwise(0)))

    return F.aggregate(steps, values, add)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``: an array of ``start``, ``end``, ``text`` (the whole match) and
    ``value`` (its ``group``). The pattern must not match the empty string."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.transform(F.split(text, pattern, -1), F.length)

    def placed(parts: Column) -> Column:
        steps = F.transform(parts["found"], lambda match, k: F.get(parts["between"], k) + F.when(
            k > 0, F.length(F.get(parts["found"], k - 1))).otherwise(0))
        return F.transform(F.arrays_zip(
            running_totals(steps).alias("start"), parts["found"].alias("text"), parts["values"].alias("value")),
            lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["text"])).alias("end"),
                               m["text"].alias("text"), m["value"].alias("value")))

    parts = F.struct(found.alias("found"), values.alias("values"), between.alias("between"))
    return F.get(F.transform(F.array(parts), placed), 0)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: str, kind: str) -> Column:
    """How many of the column ``spans`` are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each stretch that ``spans`` (sorted by start) cover replaced by ``mask``."""
    begun = F.struct(F.lit("").alias("kept"), F.lit(0).alias("place"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["place"] + 1, span["start"] - done["place"])
        return F.struct(
            F.when(span["start"] >= done["place"], F.concat(done["kept"], gap, F.lit(mask))).otherwise(done["kept"]).alias("kept"),
            F.greatest(done["place"], span["end"]).alias("place"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begun, step, lambda done: F.concat(
        done["kept"], F.substring(text, done["place"] + 1, F.length(text))))).otherwise(text)
