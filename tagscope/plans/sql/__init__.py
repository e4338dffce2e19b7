"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each file is named after the query it checks and reads the landed tables as
views named after them.  Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """query name -> SQL text: every reference query file, plus the stem-based queries."""
    from tagscope.plans.sql.stemming import REFERENCE_SQL

    folder = resources.files(__name__)
    files = {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    return {**files, **REFERENCE_SQL}
