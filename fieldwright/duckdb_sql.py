"""Reference DuckDB SQL for validating query results independently of Spark.

Each `sql/NAME.sql` file lives next to the code it describes. It contains one statement over views
named after the input tables, and may select from any other SQL file by that file's name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained statement that includes the query's dependencies as CTEs."""
    statements = _load_statements()
    dependencies, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = sorted(statements.keys() & set(sources))
        unvisited += [
            source for source in dependencies[current] if source not in dependencies
        ]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{n} AS MATERIALIZED (\n{statements[n]})" for n in sorted_names)
    return f"WITH {ctes}\nSELECT * FROM {name}"
