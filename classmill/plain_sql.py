"""Reference queries in plain DuckDB SQL that define the expected job output. Tests compare the jobs against them.

The statements live in the `sql` directories next to the jobs. A statement can reference another by its file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def statements() -> dict[str, str]:
    """Load the text of every SQL statement, keyed by name."""
    sql_files = (
        sql_file
        for package in ("jobs", "streaming")
        for sql_file in (files("classmill") / package / "sql").iterdir()
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def build_sql_query(name: str) -> str:
    """Build one query over the input tables, with the named statement and its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", statements()[current]))
            & statements().keys()
        )
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
