"""Reference DuckDB SQL queries over the nine source tables, defining each deterministic job's output.

The tests compare job results with these queries. ``${name}`` is a placeholder for the query in ``name.sql``.
"""

import re
from importlib.resources import files


def definition(name: str) -> str:
    """Load the query in ``<name>.sql`` and expand its placeholders."""
    return expand_sql(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", sql)
