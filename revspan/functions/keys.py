"""Hash keys over dimension values."""

from collections.abc import Iterable, Sequence

from revspan.functions.text import identifier, literal


def hash_key(columns: Sequence[str], separator: str = "") -> str:
    """Build the published surrogate key: the hex MD5 of the concatenated values.

    Keys can collide because nulls are treated as empty strings and, without a
    separator, column boundaries are ambiguous.
    """
    values = "".join(f", nvl(CAST({column} AS STRING), '')" for column in columns)
    return f"md5(concat_ws({literal(separator)}{values}))"


def binary_hash_key(columns: Sequence[str]) -> str:
    """Hash string columns into a 16-byte key to reduce shuffle size.

    Each value is length-prefixed, which distinguishes nulls from empty strings and
    keeps column boundaries unambiguous.
    """
    values = ", ".join(
        f"CAST(nvl(octet_length({column}), -1) AS STRING), {column}"
        for column in columns
    )
    return f"unhex(md5(concat_ws(':', {values})))"


def row_digest(dtypes: Iterable[tuple[str, str]]) -> str:
    """Build a row hash over the columns in ``dtypes`` that can be summed across rows without overflow."""
    values = (
        f"string({identifier(name)})" if "map<" in dtype else identifier(name)
        for name, dtype in dtypes
    )
    return f"CAST(xxhash64({', '.join(f'{value}, {value} IS NULL' for value in values)}) AS DECIMAL(20))"
