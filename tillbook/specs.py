"""Reference SQL specifications for the queries, in the DuckDB dialect.

Each package has one `sql/<name>.sql` file per result. A specification defines a query's expected
output without optimizing for scale, and the tests compare the two. A `${other}` placeholder refers
to the result of `other.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether `name` has a SQL specification. Most estimates and fitted models do not."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Return self-contained SQL that computes `name` from the input tables."""
    return expand_specifications(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_specifications(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with that specification as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", sql
    )
