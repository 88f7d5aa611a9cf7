"""Table-level jobs: each reads the stored and scraped tables from a folder
and returns a DataFrame; stateful ones keep versions under the session's
checkpoint folder."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job `name` returns, over the tables as views.

    Used by the test suite to check the Spark plans against an independent
    formulation of the same result.
    """
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
