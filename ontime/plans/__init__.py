"""Jobs and named queries built from the operators.

``sql/`` holds, for queries whose result plain SQL can state, a statement over
the project's tables (registered as views under their names) that computes
the same rows; the tests run it on an independent SQL engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL statement stored for the named query."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """All stored SQL statements, by query name."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
