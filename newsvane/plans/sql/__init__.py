"""Independent reference implementations of the jobs in DuckDB SQL, over views of the input tables.

The queries favour readability over speed. They serve as a specification, and the tests compare
each job with its reference query. A ``-- uses: a, b`` line declares a query's dependencies.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a complete query, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_text(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
