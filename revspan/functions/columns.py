"""Select expressions and predicates for columns that are known only at runtime."""

from collections.abc import Iterable


def columns_like(
    columns: Iterable[str], keyword: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the column names that contain ``keyword`` and are not excluded, ignoring case and preserving order."""
    excluded = {name.lower() for name in exclude}
    return [
        name
        for name in columns
        if keyword.lower() in name.lower() and name.lower() not in excluded
    ]


def fill_nulls_with_empty(columns: Iterable[str]) -> list[str]:
    """Build select expressions that cast the columns to string and replace nulls with empty strings."""
    return [f"nvl(CAST({name} AS STRING), '') AS {name}" for name in columns]


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expensive select expression to block predicate pushdown on its result.

    Spark would otherwise inline the expression into the filter and evaluate it twice.
    A filter on the output of an explode cannot be pushed below it.
    """
    return f"explode(array({expression}))"
