"""Reference SQL definitions of job results.

Most jobs have an accompanying ``.sql`` file that computes the same result in DuckDB, written for clarity rather than
performance. The tests compare each job's output with its reference query.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` reference into a subquery."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
