"""Reference SQL for the reports and feature tables, written for DuckDB.

Each file states, over views named after the raw sources (train, members,
payment_transactions, user_logs, score_requests), what one job returns.
The test suite runs these statements in DuckDB and compares the results
with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the available statements."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The statement stored as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
