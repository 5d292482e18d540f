"""Column expressions of the credit measures and the blocking rule.

Each measure is defined once here and used both by its own operator and by the
whole report, so the parts and the whole can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditguard.config import CreditPolicy
from creditguard.functions.rounding import ratio2

MONEY = "decimal(18,2)"

# Sentinels of the report for a debtor without a usable credit limit.
NO_LIMIT = -10
NO_LIMIT_EXHAUSTION = -10.0


def due_amount(amount: Column, due_date: Column, today: Column) -> Column:
    """The part of an open item that is due: the amount when the due date has been
    reached (due today counts) and the amount is not a credit note, else 0.00."""
    return F.when((amount >= 0) & (due_date <= today), amount).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)


def positive_due_date(amount: Column, due_date: Column) -> Column:
    """The due date of real invoices only; NULL for credit notes and zero amounts,
    so that ``min`` over it is the oldest due date that can age a debtor."""
    return F.when(amount > 0, due_date)


def overdue_days(oldest_due_date: Column, today: Column) -> Column:
    """Whole days from the oldest positive due date to ``today``; 0 when nothing is
    past due yet or there is no positive invoice."""
    return F.greatest(F.datediff(today, oldest_due_date), F.lit(0)).cast("int")


def due_share(total_due: Column, total_open: Column) -> Column:
    """Due balance over open balance, two places; NULL for a zero balance. Not clamped."""
    return ratio2(total_due, total_open)


def unusable_limit(limit: Column) -> Column:
    """True when a debtor has no limit line or its latest limit is 0 ("no limit")."""
    return limit.isNull() | (limit == 0)


def report_limit(limit: Column) -> Column:
    """The limit as reported: the latest limit, or -10 when missing or zero."""
    return F.when(unusable_limit(limit), F.lit(NO_LIMIT).cast("bigint")).otherwise(limit).cast("bigint")


def limit_exhaustion(total_open: Column, limit: Column) -> Column:
    """Open balance over limit, two places; -10.0 when the limit is missing or zero."""
    return F.when(unusable_limit(limit), F.lit(NO_LIMIT_EXHAUSTION)).otherwise(ratio2(total_open, limit))


def over_limit(exhaustion: Column, policy: CreditPolicy) -> Column:
    return F.coalesce(exhaustion > F.lit(float(policy.max_exhaustion)), F.lit(False))


def overdue_rule(oldest_invoice: Column, share: Column, policy: CreditPolicy) -> Column:
    """Days overdue above the limit and due share above its limit; a NULL share fails."""
    rule = (oldest_invoice > F.lit(int(policy.max_overdue_days))) & (share > F.lit(float(policy.max_due_share)))
    return F.coalesce(rule, F.lit(False))


def blocked_flag(exhaustion: Column, oldest_invoice: Column, share: Column, policy: CreditPolicy) -> Column:
    """1 when further orders are blocked, else 0."""
    return F.when(over_limit(exhaustion, policy) | overdue_rule(oldest_invoice, share, policy), 1).otherwise(0).cast("int")
