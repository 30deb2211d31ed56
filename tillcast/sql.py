"""Independent DuckDB reference queries that the tests compare with each job's output.

Each query lives in the `sql` directory next to its job and can reference others by file name.
"""

import re
from functools import cache
from importlib.resources import files

PACKAGES = ("tillcast.plans", "tillcast.streaming")


@cache
def _load_statements() -> dict[str, str]:
    paths = (
        path for package in PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {path.name.removesuffix(".sql"): path.read_text("utf-8") for path in paths}


def sql_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    direct_deps = (source for source in sources if source in _load_statements())
    return list(
        dict.fromkeys(
            dep
            for source in direct_deps
            for dep in (*_resolve_dependencies(source), source)
        )
    )


def standalone_sql(name: str) -> str:
    """Return a query with its dependencies inlined as CTEs, so it needs only the input tables."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
