"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it describes and reads the input tables
as views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text stated for job ``name``."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
