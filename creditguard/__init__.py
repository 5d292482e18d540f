"""PySpark jobs for accounts-receivable credit control.

The main entry points: ``credit_report`` (typed open items and limit assignments
in, one report row per debtor out), the run settings ``RunSettings`` and
``CreditPolicy``, ``build_session`` and the per-query jobs in
``creditguard.plans.jobs``.
"""

from creditguard.config import CreditPolicy, InvoiceLayout, RunSettings
from creditguard.operators.report import REPORT_COLUMNS, credit_report
from creditguard.session import build_session

__all__ = ["CreditPolicy", "InvoiceLayout", "RunSettings", "REPORT_COLUMNS", "credit_report", "build_session"]
__version__ = "0.1.0"
