"""Reference SQL statements in the DuckDB dialect, used to cross-check query results.

``sql/<query>.sql`` defines one query. A first-line directive such as ``-- uses: known_flows`` includes
common table expressions from ``sql/shared``, which may in turn include others. ``$features`` expands to
the feature columns and ``$names`` to the list of their names.
"""

from __future__ import annotations

from pathlib import Path

from flowwarden.schema import FEATURES

_SQL_FOLDER = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def load_statements() -> dict[str, str]:
    """Load the fully expanded SQL for each query that has a SQL file, keyed by query name."""
    columns = ", ".join(f'"{name}"' for name in FEATURES)
    names = str(list(FEATURES))
    return {
        path.stem: _load_sql_with_ctes(path)
        .replace("$features", columns)
        .replace("$names", names)
        for path in sorted(_SQL_FOLDER.glob("*.sql"))
    }


def _load_sql_with_ctes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    directive, _, body = sql.partition("\n")
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_with_ctes(_SQL_FOLDER / 'shared' / f'{name}.sql')}\n)"
        for name in directive.removeprefix(_USES_DIRECTIVE).split()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
