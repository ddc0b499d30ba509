"""DuckDB statements that state what each query returns, for testing the Spark jobs.

``warehouse.sql`` derives the seven warehouse tables from the raw tables as common
table expressions; each ``<query>.sql`` holds the final statement, optionally
starting with further expressions (a leading comma). :func:`expected_sql` joins
the two into one statement over views named like the raw tables.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = "sql"
_PRELUDE = "warehouse.sql"


def _read(name: str) -> str:
    return resources.files("landflow.plans").joinpath(_FOLDER, name).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have an expected-result statement."""
    folder = resources.files("landflow.plans").joinpath(_FOLDER)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != _PRELUDE)


def expected_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    prelude = _strip_comments(_read(_PRELUDE))
    body = _strip_comments(_read(f"{name}.sql"))
    joiner = "\n" if body.startswith(",") else "\n"
    return f"WITH {prelude}{joiner}{body}"
