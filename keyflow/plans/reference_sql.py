"""Reference SQL for the jobs, for checking them with an independent engine.

Each ``<job>.sql`` file beside the plan modules states in plain SQL (DuckDB
dialect, over views named after the input tables) what one job returns.
``{name}`` stands for the common table expressions in ``shared_sql/name.sql``.
Tests run it and compare with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _filled(sql: str) -> str:
    return re.sub(r"\{([a-z]\w+)\}", lambda m: _filled((SQL_DIR / "shared_sql" / f"{m[1]}.sql").read_text()), sql)


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    return {p.stem: _filled(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
