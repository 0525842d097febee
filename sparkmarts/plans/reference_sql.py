"""DuckDB SQL stating what a query returns, written independently of the
Spark code, over views named like the raw sources.  The tests run each
statement next to its Spark job and compare the rows."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The statement for query ``name``, or None when its result cannot be
    stated in SQL (streams, stored-table scenarios, sketches)."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None
