"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` folder, one file per result. They specify what a query computes
without regard to scale, and the tests validate the Spark jobs against them. `$name` in a file
references another definition, which is inlined as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_definition(name: str) -> str:
    """Load the SQL definition of `name` with references expanded. Its table names match the dataset names."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_references(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition is called {name}")


def expand_references(sql: str) -> str:
    """Replace each `$name` in `sql` with its definition as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_definition(match[1])})", sql)
