"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement is stored in the ``sql`` directory next to its query and is written for clarity rather than
scale, so that tests can compare the Spark results against it. A first line of ``-- uses: a, b`` includes
other statements as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return the named statement as a self-contained ``SELECT``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        header = sql.splitlines()[0]
        if header.startswith(_USES_DIRECTIVE):
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
