"""Reference SQL of some of the report's queries, for DuckDB over the source tables as views.

Each ``<query>.sql`` states what the query of that name returns, independently of the Spark code,
so that tests can compare the two. Parameters are the report's fixed values, inline.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
