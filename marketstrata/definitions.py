"""Reference SQL definitions of the query results.

Each package keeps them in its ``sql`` folder, one file per result, in DuckDB's dialect. They are
written for clarity rather than scale, and the tests compare the Spark jobs against them. A header
line ``-- uses: a, b`` declares the other statements that a file reads as tables, and
``a as b`` substitutes statement ``a`` for table ``b`` from that point on.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def _read_statement(name: str) -> tuple[list[str], str]:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    text = path.read_text(encoding="utf-8")
    if not text.startswith(_USES_PREFIX):
        return [], text
    header, _, body = text.partition("\n")
    return [
        dependency.strip()
        for dependency in header.removeprefix(_USES_PREFIX).split(",")
    ], body


def sql_definition(name: str) -> str:
    """Return statement ``name`` with its dependencies inlined as CTEs, so it reads only the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement, _, alias = reference.partition(" as ")
        if (alias or statement) not in ctes:
            dependencies, body = _read_statement(statement)
            for dependency in dependencies:
                add_cte(dependency)
            ctes[alias or statement] = body

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
