"""Settings of a credit-report run: the as-of time, the blocking thresholds and the
layout of the invoice export.

Every time-dependent step takes one ``as_of`` for the whole run, so a run never
straddles midnight and can be repeated for any past cut-off. The settings can be
passed explicitly or read from Spark configuration keys (see ``settings_from_conf``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Environment variable that fixes the run time (ISO), to repeat runs over tables of a past day.
AS_OF_VARIABLE = "CREDITGUARD_AS_OF"

CONF_AS_OF = "creditguard.asOf"
CONF_MAX_EXHAUSTION = "creditguard.policy.maxExhaustion"
CONF_MAX_DUE_SHARE = "creditguard.policy.maxDueShare"
CONF_MAX_OVERDUE_DAYS = "creditguard.policy.maxOverdueDays"


@dataclass(frozen=True)
class CreditPolicy:
    """Thresholds of the blocking rule. All comparisons are strict and use the
    measures after rounding to two places.

    A debtor is blocked when its credit-limit exhaustion exceeds ``max_exhaustion``,
    or when its oldest positive invoice is more than ``max_overdue_days`` past due
    *and* the due share of its balance exceeds ``max_due_share``.
    """

    max_exhaustion: float = 1.2
    max_due_share: float = 0.3
    max_overdue_days: int = 30


@dataclass(frozen=True)
class InvoiceLayout:
    """Positions (0-based) of the five fields the report needs in an export line."""

    separator: str = ";"
    amount: int = 65
    due_date: int = 68
    invoice_date: int = 69
    customer_name: int = 75
    customer_id: int = 84

    @property
    def min_fields(self) -> int:
        return max(self.amount, self.due_date, self.invoice_date, self.customer_name, self.customer_id) + 1


def default_as_of() -> datetime:
    """The time in ``CREDITGUARD_AS_OF``, else the current time."""
    fixed = os.environ.get(AS_OF_VARIABLE)
    return parse_as_of(fixed) if fixed else datetime.now()


@dataclass(frozen=True)
class RunSettings:
    """One report run: a single as-of time and the policy it is judged by."""

    as_of: datetime = field(default_factory=default_as_of)
    policy: CreditPolicy = field(default_factory=CreditPolicy)

    @property
    def today(self) -> date:
        return self.as_of.date()

    def as_of_column(self) -> Column:
        """The run time as a ``timestamp_ntz`` literal (no time zone involved)."""
        return F.lit(self.as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

    def today_column(self) -> Column:
        return F.lit(self.today.isoformat()).cast("date")

    def run_id(self) -> str:
        """A path-safe identifier of the run, used to make appends idempotent."""
        return self.as_of.strftime("%Y%m%dT%H%M%S%f")


def parse_as_of(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value.strip())


def settings_from_conf(spark: SparkSession, as_of: datetime | str | None = None,
                       policy: CreditPolicy | None = None) -> RunSettings:
    """Run settings from explicit arguments, else Spark configuration, else defaults: the
    current time (see ``default_as_of``) and the standard thresholds."""
    conf = spark.conf
    if as_of is None:
        as_of = conf.get(CONF_AS_OF, None) or default_as_of()
    if policy is None:
        default = CreditPolicy()
        policy = CreditPolicy(
            max_exhaustion=float(conf.get(CONF_MAX_EXHAUSTION, None) or default.max_exhaustion),
            max_due_share=float(conf.get(CONF_MAX_DUE_SHARE, None) or default.max_due_share),
            max_overdue_days=int(conf.get(CONF_MAX_OVERDUE_DAYS, None) or default.max_overdue_days),
        )
    return RunSettings(as_of=parse_as_of(as_of), policy=policy)
