"""Reference SQL queries for cross-checking job results against a second engine (DuckDB).

Each query is stored in the ``sql`` folder of its job's package. ``${name}`` is a placeholder for the
result of another query; unqualified table names refer to the bronze tables.
"""

from __future__ import annotations

import re
from pathlib import Path


def crosscheck_sql(name: str) -> str:
    """Load the query called ``name``, recursively inlining its dependencies as subqueries."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL statement is named {name!r}")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{crosscheck_sql(match[1])})", template
    )
