"""Reference DuckDB SQL that defines the expected query results."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_names() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def load_sql(name: str) -> str:
    """Load ``NAME.sql`` as a single query over the source tables.

    A ``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs.
    """
    dependencies = dict.fromkeys(_resolve_dependencies(name))
    if not dependencies:
        return _text(name)
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})"


def _text(name: str) -> str:
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    lines = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in _text(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
    return [
        resolved
        for dep in direct_deps
        for resolved in (*_resolve_dependencies(dep), dep)
    ]
