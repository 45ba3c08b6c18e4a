"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file in this folder, beside the plan code, reads the feed
tables as views named after them (``attendance_feed``, ``timetable_feed``, ...).
Tests run the SQL on DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every reference file."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
