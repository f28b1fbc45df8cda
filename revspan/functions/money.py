"""Exact monetary arithmetic.

Published amounts are ``DECIMAL(18,2)``. Intermediate amounts are integer cents in a
``BIGINT``, which is just as exact and several times cheaper to sum. Most movements are
zero, so the conversions skip the decimal arithmetic for those.
"""

MONEY_TYPE = "DECIMAL(18,2)"


def as_money(amount: str) -> str:
    """Cast an amount in currency units to the published decimal type."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def to_cents(amount: str) -> str:
    """Convert a decimal amount to integer cents."""
    return f"IF({amount} = 0, 0L, CAST(({amount}) * 100 AS BIGINT))"


def from_cents(cents: str) -> str:
    """Convert integer cents to a decimal amount."""
    return f"IF({cents} = 0, 0, {as_money(f'({cents}) * 0.01')})"


def cents_to_money_columns(*columns: str) -> list[str]:
    """Build select expressions that convert columns from cents to decimal amounts, keeping their names."""
    return [f"{from_cents(column)} AS {column}" for column in columns]


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null for a zero denominator. Adding zero normalises -0.0 to 0.0."""
    return f"(try_divide(double({numerator}), double({denominator})) + 0D)"
