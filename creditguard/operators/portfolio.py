"""Views of the credit report and the open items for credit control and management.

Most of these start from the report rows (one per debtor) and are therefore small
after the first aggregation. Those that go back to the open items
(``overdue_items_of_blocked``, ``ledger_exposure``, ``customer_name_conflicts``)
pre-aggregate or semi-join so that a debtor holding a large share of the items
never has to be gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy, RunSettings
from creditguard.functions import rules
from creditguard.operators.measures import TOTAL, total_open
from creditguard.operators.report import credit_report_detail
from creditguard.operators.running import with_running_totals


def blocked_customers(report_rows: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Blocked debtors with the rule that fired (both may)."""
    return report_rows.where(F.col("Blocked") == 1).select(
        "KdNr",
        rules.over_limit(F.col("Credit_Limit_Exhaustion"), policy).alias("over_limit"),
        rules.overdue_rule(F.col("Oldest_Invoice"), F.col("Due_In_Percent_Of_Total"), policy).alias("overdue_rule"),
        "Total_Open", "Total_Due", "Credit_Limit",
    )


def portfolio_summary(report_rows: DataFrame, policy: CreditPolicy) -> DataFrame:
    """One row: debtors, blocked debtors by rule, debtors without a limit, balances."""
    return report_rows.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("Blocked") == 1).alias("blocked"),
        F.count_if(rules.over_limit(F.col("Credit_Limit_Exhaustion"), policy)).alias("over_limit"),
        F.count_if(rules.overdue_rule(F.col("Oldest_Invoice"), F.col("Due_In_Percent_Of_Total"), policy))
        .alias("overdue_rule"),
        F.count_if(F.col("Credit_Limit") == rules.NO_LIMIT).alias("no_limit"),
        F.count_if(F.col("Total_Open") < 0).alias("negative_balance"),
        F.coalesce(F.sum("Total_Open"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_open"),
        F.coalesce(F.sum("Total_Due"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_due"),
    )


def customers_without_limit(items: DataFrame, limits: DataFrame, settings: RunSettings) -> DataFrame:
    """Invoiced debtors without a usable limit; ``zero_limit`` tells a latest limit of 0
    from no limit line at all."""
    detail = credit_report_detail(items, limits, settings)
    return detail.where(F.col("Credit_Limit") == rules.NO_LIMIT).select(
        "KdNr", F.col("latest_limit").isNotNull().alias("zero_limit"),
        "Total_Open", "Total_Due", "Oldest_Invoice", "Blocked")


PART_ITEMS = 1_000_000


def overdue_items_of_blocked(items: DataFrame, report_rows: DataFrame, today: date) -> DataFrame:
    """Dunning worklist: overdue real invoices of every blocked debtor with their age.

    The blocked debtors are semi-joined to the filtered items. A debtor with more than
    ``PART_ITEMS`` of them is repeated once per part, and its items are dealt to parts by
    their number, so that a join too large to broadcast spreads them over as many tasks as
    they need. The list of such debtors has at most one row per ``PART_ITEMS`` items.
    """
    t = F.lit(today.isoformat()).cast("date")
    overdue = items.where((F.col("amount") > 0) & (F.col("due_date") <= t)).select(
        "item_id", "customer_id", "ledger", "due_date", "amount")
    large = F.broadcast(overdue.groupBy("customer_id").agg(F.ceil(F.count("*") / PART_ITEMS).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    blocked = report_rows.where(F.col("Blocked") == 1).select(F.col("KdNr").alias("customer_id")).join(
        large, "customer_id", "left").select("customer_id", F.explode(F.sequence(F.lit(1), parts)).alias("part"))
    overdue = overdue.join(large, "customer_id", "left").withColumn("part", F.pmod(F.xxhash64("item_id"), parts) + 1)
    return overdue.join(blocked, ["customer_id", "part"], "left_semi").select(
        "item_id", "customer_id", "ledger", "due_date", "amount",
        F.datediff(t, F.col("due_date")).cast("int").alias("days_overdue"))


def top_open_balances(report_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` debtors with the largest open balance, ranked (ties by KdNr).

    ``orderBy().limit()`` plans a per-partition top-n and a merge of n rows per
    partition; the window that numbers the ranks only sees those n rows.
    """
    order = [F.col("Total_Open").desc(), F.col("KdNr").asc()]
    top = report_rows.select("KdNr", "Total_Open", "Credit_Limit", "Blocked").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "KdNr", "Total_Open", "Credit_Limit", "Blocked")


def exposure_concentration(items: DataFrame, share: Decimal = Decimal("0.8")) -> DataFrame:
    """The fewest debtors that together hold ``share`` of all positive open balances, largest first
    (ties by debtor number), with running sums.

    Debtors in credit don't reduce the whole. The running sum goes over ranges of the sorted
    balances, so no task sorts all debtors.
    """
    balances = total_open(items).select(F.col("customer_id").alias("KdNr"), F.col("Total_Open").cast(TOTAL)).where(
        "Total_Open > 0")
    ranked = with_running_totals(balances, [], [F.col("Total_Open").desc(), F.col("KdNr")],
                                 {"rank": F.lit(1), "running_open": F.col("Total_Open")})
    whole = ranked.agg(F.max("running_open")).first()[0] or Decimal(0)
    with localcontext(prec=40):
        enough = whole * share
    return ranked.where(F.col("running_open") - F.col("Total_Open") < F.lit(enough)).select(
        F.col("rank").cast("bigint").alias("rank"), "KdNr", "Total_Open", F.col("running_open").cast("decimal(38,2)"),
        (F.col("running_open").cast("double") / F.lit(float(whole))).alias("running_share"))


@dataclass(frozen=True)
class PolicyGrid:
    """Threshold values to try in a what-if of the blocking rule."""

    max_exhaustion: tuple[float, ...] = (1.0, 1.1, 1.2, 1.3, 1.5)
    max_due_share: tuple[float, ...] = (0.2, 0.3, 0.4, 0.5)
    max_overdue_days: tuple[int, ...] = (15, 30, 60, 90)

    def policies(self) -> list[CreditPolicy]:
        return [CreditPolicy(e, s, d) for e in self.max_exhaustion for s in self.max_due_share
                for d in self.max_overdue_days]


def _level(value, thresholds: tuple) -> "F.Column":
    """How many of the ascending ``thresholds`` ``value`` strictly exceeds (0 for NULL)."""
    return sum((F.when(value > F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))


def blocked_counts_by_policy(report_rows: DataFrame, grid: PolicyGrid = PolicyGrid()) -> DataFrame:
    """How many debtors each combination of thresholds would block.

    Each row is first reduced to three small levels: how many of the grid's exhaustion,
    share and day thresholds it exceeds. A row exceeds threshold i exactly when its level
    is above i, so debtors are counted once per combination of levels, and the grid is
    computed from these few counts.
    """
    ex_t, share_t, days_t = (tuple(sorted(v)) for v in (grid.max_exhaustion, grid.max_due_share, grid.max_overdue_days))
    levels = report_rows.groupBy(
        _level(F.col("Credit_Limit_Exhaustion"), ex_t).alias("ex"),
        _level(F.col("Due_In_Percent_Of_Total"), share_t).alias("share"),
        _level(F.col("Oldest_Invoice"), days_t).alias("days"),
    ).agg(F.count("*").alias("n"))
    # At most one entry per combination of levels; an empty report gives an empty list.
    counts = levels.agg(F.collect_list(F.struct("ex", "share", "days", "n")).alias("groups"))

    def thresholds(values: tuple, kind: str):
        return F.lit(list(values)).cast(f"array<{kind}>")

    points = (counts.select("groups", F.posexplode(thresholds(ex_t, "double")).alias("i", "max_exhaustion"))
              .select("*", F.posexplode(thresholds(share_t, "double")).alias("j", "max_due_share"))
              .select("*", F.posexplode(thresholds(days_t, "int")).alias("k", "max_overdue_days")))

    def debtors(groups):
        return F.aggregate(groups, F.lit(0).cast("bigint"), lambda total, group: total + group["n"])

    blocked = F.filter("groups", lambda g: (g["ex"] > F.col("i")) | ((g["days"] > F.col("k")) & (g["share"] > F.col("j"))))
    return points.select("max_exhaustion", "max_due_share", "max_overdue_days",
                         debtors(blocked).alias("blocked"), debtors(F.col("groups")).alias("customers"))


def receivables_aging(items: DataFrame, today: date) -> DataFrame:
    """Open balance per debtor in ageing buckets by days past due as of ``today``:
    not yet due, 1-30, 31-60, 61-90 and over 90 days. Credit notes sit in the bucket
    of their own due date, so the buckets add up to the open balance."""
    t = F.lit(today.isoformat()).cast("date")
    age = F.datediff(t, F.col("due_date"))
    amount = F.col("amount")
    zero = F.lit(0).cast(rules.MONEY)

    def bucket(condition):
        return F.sum(F.when(condition, amount).otherwise(zero))

    return items.groupBy("customer_id").agg(
        bucket(age <= 0).alias("not_due"),
        bucket((age >= 1) & (age <= 30)).alias("days_1_30"),
        bucket((age >= 31) & (age <= 60)).alias("days_31_60"),
        bucket((age >= 61) & (age <= 90)).alias("days_61_90"),
        bucket(age > 90).alias("over_90"),
        F.sum(amount).alias("total_open"),
    )


# White space in debtor names: the characters Python's str.isspace() accepts (tab to
# carriage return, the four information separators, space, next line, no-break
# space, ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
NAME_WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def normalise_name(name: Column) -> Column:
    """Trim, collapse every inner run of white space to one space and apply full
    Unicode case folding (``'STRASSE'`` and ``'Straße'`` become equal).

    Case folding is ICU's full folding, which Spark ships for its collations,
    called through Spark's ``reflect`` function: it stays in the JVM, and since
    ``reflect`` counts as non-deterministic the optimizer keeps it above the
    distinct of (debtor, name) pairs, so it runs once per distinct pair.
    """
    collapsed = F.regexp_replace(name, NAME_WHITESPACE, " ")
    trimmed = F.regexp_replace(collapsed, r"\A | \z", "")
    return F.call_function("reflect", F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), trimmed, F.lit(True))


def customer_name_conflicts(items: DataFrame) -> DataFrame:
    """Debtor numbers appearing under more than one name, ignoring case and white space.

    Names are first reduced to the distinct (debtor, name) pairs -- a partial
    aggregate, since a debtor repeats its name on every item -- and only those
    pairs are normalised.
    """
    pairs = items.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name").distinct()
    normalised = pairs.select("customer_id", normalise_name(F.col("customer_name")).alias("name")).distinct()
    return (normalised.groupBy("customer_id").agg(F.count("*").alias("distinct_names"))
            .where(F.col("distinct_names") >= 2))


def ledger_exposure(items: DataFrame, today: date) -> DataFrame:
    """Per company code: items, distinct debtors, open and due balances, credit notes.

    Two aggregation levels instead of a distinct count: (ledger, debtor) first, which
    collapses a large debtor to one row per ledger, then per ledger.
    """
    t = F.lit(today.isoformat()).cast("date")
    amount = F.col("amount")
    per_debtor = items.groupBy("ledger", "customer_id").agg(
        F.count("*").alias("items"),
        F.sum(amount).alias("open"),
        F.sum(rules.due_amount(amount, F.col("due_date"), t)).alias("due"),
        F.sum(F.when(amount < 0, amount).otherwise(F.lit(0).cast(rules.MONEY))).alias("credit"),
    )
    return per_debtor.groupBy("ledger").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count("*").alias("customers"),
        F.sum("open").cast("decimal(28,2)").alias("total_open"),
        F.sum("due").cast("decimal(28,2)").alias("total_due"),
        F.sum("credit").cast("decimal(28,2)").alias("credit_notes"),
    )


def overdue_days_quantiles(report_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days overdue across debtors.

    ``percentile_approx`` merges bounded sketches, so no task holds all values; the
    rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("Oldest_Invoice", [0.5, 0.9, 0.99], accuracy)
    return report_rows.agg(F.count("*").alias("customers"), q.alias("q")).select(
        "customers", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def distinct_debtors_by_ledger(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct debtors per company code (HyperLogLog++, ``rsd`` relative
    standard deviation)."""
    return items.groupBy("ledger").agg(F.approx_count_distinct("customer_id", rsd).alias("debtors"))
