"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file computes one job's result directly from the tables, registered as
views under their table names.  Tests run the SQL and the Spark job on the
same data and compare; the SQL is a statement of the result, not the plan.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
