"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for what it computes and reads the project tables as views of
the same names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
