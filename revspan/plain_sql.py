"""Readable reference implementations of the jobs in DuckDB SQL, used to test the Spark code.

Each statement is stored in a ``.sql`` file next to its job and reads the input tables by name.
A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the named SQL statement exists."""
    return name in _SQL_FILES


@cache
def plain_sql(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: plain_sql(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
