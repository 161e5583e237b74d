"""DuckDB reference queries over the input tables, used to verify job results.

The statements favour readability over performance. A ``-- uses: a, b`` header lists a
statement's dependencies. A name such as ``postings_after_changes`` refers to the ``postings``
statement evaluated against the tables as redefined by ``after_changes``.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _read_sql(name: str) -> str:
    base_name, _, state = name.partition("_after_")
    if state:
        return f"{_read_sql(f'after_{state}')}SELECT * FROM ({build_statement(base_name)})\n"
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _get_dependencies(name: str) -> list[str]:
    header_match = re.match(r"-- uses: (.+)", _read_sql(name))
    return header_match.group(1).split(", ") if header_match else []


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies prepended as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
