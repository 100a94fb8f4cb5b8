"""Reference SQL stating what the exact queries return.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the delivered tables,
registered as views under their table names. Tests run it and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query with a ``.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
