"""DuckDB reference queries that define the expected output of the jobs.

The queries live in each package's `sql` folder and are not tuned for performance. Tests compare
the Spark jobs against them. `${name}` is a placeholder for the query in `name.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_expected_sql(name: str) -> str:
    """Load and expand the query `name`, ready to run against views named after the raw tables."""
    matches = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise KeyError(f"expected one file {name}.sql, found {len(matches)}")
    return expand_subqueries(matches[0].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each `${name}` placeholder in `statement` with the named query in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
