"""Reference SQL statements that specify each job's output independently of its implementation.

Each statement is stored next to its job as `<name>.sql`. It is written in DuckDB's dialect, queries views named after
the exports and assumes the default run time. A statement can reference others by name after declaring them in a
`-- uses: a, b` comment, or inline another as `${name}` to apply it to tables it defines itself. A statement that
excludes free-text columns lists them in an `-- omits: a, b` comment.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.parent.rglob("*.sql")
    }


def _parse_header_list(name: str, label: str) -> list[str]:
    matches = re.findall(rf"^-- {label}: (.*)$", _load_sql_files()[name], re.MULTILINE)
    return [item.strip() for match in matches for item in match.split(",")]


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _load_sql_files()


def get_omitted_columns(name: str) -> list[str]:
    """Return the job's output columns that its statement omits."""
    return _parse_header_list(name, "omits")


def has_complete_statement(name: str) -> bool:
    """Return whether a job has a statement that covers all its output columns."""
    return has_statement(name) and not get_omitted_columns(name)


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _parse_header_list(current, "uses")
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_statement(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
