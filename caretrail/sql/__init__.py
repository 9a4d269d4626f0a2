"""Reference SQL (DuckDB dialect) stating what several queries return.

Each <query>.sql holds the statement that follows the shared prelude in
current.sql, which defines the current star rows over views named like the
raw extracts. The test suite runs these in DuckDB and compares them with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "current.sql")


def statement(name: str) -> str:
    """The full DuckDB statement for one query: prelude plus body."""
    folder = resources.files(__name__)
    prelude = (folder / "current.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
