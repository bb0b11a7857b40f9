"""Reference SQL for the queries whose result is fully determined.

Each `sql/<query>.sql` states in plain SQL (DuckDB dialect, over the input
tables registered as views under their names) what the query of the same
name returns. The tests run both and compare the results as multisets; the
Spark plans themselves never read these files.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
