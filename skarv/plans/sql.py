"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file beside the job modules gives, in DuckDB's dialect over
the input tables registered as views under their own names, the rows the job
of that name must return.  Tests run both and compare.  Iterative jobs and
jobs with approximate or open results have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
