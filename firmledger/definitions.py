"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

Each package stores its queries in its ``sql`` folder. They favour clarity over scalability, for
example by using self-joins or one row per month, so they independently verify the Spark plans.
"""

import re
from functools import cache
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_FILES)


@cache
def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` to a parenthesized subquery."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
