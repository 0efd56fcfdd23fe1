"""Reference SQL of the queries, for checking results with a second engine.

Each ``<query>.sql`` file beside a query's code states, in DuckDB SQL over
the input tables (registered as views under their table names), what that
query returns with its default parameters.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    """Query name to reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
