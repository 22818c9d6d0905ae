"""Brute-force SQL statements (DuckDB dialect) stating what several queries return.

Each file in ``sql/`` is named after the query whose rows it computes, over the report tables
registered as views under their table names.  They join all pairs directly, with no grid, so
they check the grid join independently.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("berthwatch.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("berthwatch.plans") / "sql" / f"{name}.sql").read_text()
