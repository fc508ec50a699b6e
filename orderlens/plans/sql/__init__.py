"""Reference SQL (DuckDB dialect) stating what some queries return, one ``<query>.sql`` file each.

The statements read the raw input tables registered as views under their own names. They are
used by the test-suite to compare the Spark jobs with an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_all() -> dict[str, str]:
    return {
        p.name[:-4]: p.read_text(encoding="utf-8")
        for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    }
