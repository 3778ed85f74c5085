"""Expected-result SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``<job>.sql`` file runs over views named after the input tables
(``bank_transactions``, ``bank_accounts``, ``bank_customers``,
``txn_messages``, ``detection_state``, ``notify_state``) and returns the
job's columns with timestamps as naive UTC. The test suite compares the
Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> expected-result SQL text."""
    folder = resources.files(__name__)
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
