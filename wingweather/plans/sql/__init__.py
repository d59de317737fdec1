"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each query uses a naive approach, such as a full pairwise comparison, and only suits small data.
The jobs never run these queries: they document the expected results and serve as test oracles.
A `-- uses: a, b` line exposes the results of other files as CTEs. `{{a: x=y}}` expands to the
query in file `a`, with the table or CTE `x` replaced by `y`.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from importlib.resources import files


def load_query(name: str, **overrides: str) -> str:
    """Load a SQL file from this package as a self-contained query."""
    return resolve_dependencies(_render_template(name), **overrides)


def resolve_dependencies(query: str, **overrides: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (FROM {replacement})" for name, replacement in overrides.items()
    ]
    dependencies = dict.fromkeys(_find_dependencies(query, overrides))
    ctes += [
        f"{name} AS MATERIALIZED (\n{_render_template(name)})" for name in dependencies
    ]
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), query)
        if ctes
        else query
    )


def _render_template(name: str) -> str:
    def expand_placeholder(match: re.Match[str]) -> str:
        query = load_query(match[1], **dict(re.findall(r"(\w+)=(\w+)", match[2])))
        return query.replace("-- uses:", "-- includes:")

    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+):(.*?)\}\}", expand_placeholder, template)


def _find_dependencies(query: str, excluded: Collection[str]) -> list[str]:
    names = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)", query, re.MULTILINE))
    )
    direct_deps = [name for name in names if name not in excluded]
    return [
        dep
        for name in direct_deps
        for dep in (*_find_dependencies(_render_template(name), excluded), name)
    ]
