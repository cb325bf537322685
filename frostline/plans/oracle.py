"""Reference SQL for the queries whose results plain SQL can state.

Each statement is written for DuckDB over the landed tables registered as
views under their own names (sensor_feed, order_feed, factory_feed, routes).
The files live beside this module in ``sql/``, named for the query they
check; tests compare each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
