"""Reference SQL statements for validating job outputs with DuckDB.

Each ``.sql`` file is stored next to the job it describes and is written for clarity, not speed. It
references the input tables by name and lists the statements it depends on in a ``-- uses:`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_load_sql_files())


def _get_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
