"""Reference SQL of the queries, for DuckDB over the same tables registered as views
under their table names.

Each statement lives in ``sql/<query>.sql``. A statement may include another one
with ``{{name}}``, which is replaced by that statement in parentheses, so the
report query is written once. Fragments that are not queries of their own start
with ``parsed_``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")

# Queries whose result is the same as another query's.
ALIASES = {
    "stream_credit_report": "credit_report",
    "stream_latest_limits": "latest_credit_limit",
    "stream_export_ingest": "clean_invoices",
}


def _raw(name: str) -> str:
    return resources.files("creditguard.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def sql(name: str) -> str:
    """The statement for query ``name`` with its includes expanded."""
    text = _raw(ALIASES.get(name, name))
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _strip_comments(_raw(m.group(1))), text)
    return text.strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def query_names() -> list[str]:
    folder = resources.files("creditguard.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("parsed_")]
    return sorted(names + list(ALIASES))


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in query_names()}
