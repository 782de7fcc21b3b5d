"""DuckDB reference SQL for the reports, one file per report, named after it.

Each file states, over the raw tables registered as views under their own
names, what the report of the same name returns. The test suite runs both and
compares them; the library itself never executes this SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
