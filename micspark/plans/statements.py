"""Reference SQL (DuckDB dialect) that specifies each query's result over the archive tables.

``<theme>/<query>.sql`` defines one query. ``common/<name>.sql`` defines a relation shared by several queries.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_COMMON_DIR = _PLANS_DIR / "common"


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    sql_files = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _COMMON_DIR
    )
    return {path.stem: inline_dependencies(path.read_text()) for path in sql_files}


def inline_dependencies(sql: str) -> str:
    """Prepend CTEs for the common relations and other queries that a statement depends on."""
    sql_files = {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in sql_files and name not in ctes:
                body = sql_files[name].read_text()
                collect_ctes(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_ctes(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )
