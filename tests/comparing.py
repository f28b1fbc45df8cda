"""Helpers for comparing Spark results with reference SQL run on the same data directory."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from revspan.plain_sql import plain_sql

INPUT_TABLES = (
    "billing_lines",
    "billing_changes",
    "billing_exports",
    "subscriptions",
    "accounts",
    "column_mappings",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB with the input tables as views. The query fails instead of spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
        else:
            matches = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_sql(
    actual: DataFrame | pa.Table, name: str, data_dir: str | Path, at_least: int = 0
) -> None:
    """Assert that ``actual`` matches the named reference query, which must return ``at_least`` rows or more."""
    expected = run_sql(plain_sql(name), data_dir)
    assert expected.num_rows >= at_least
    assert_same_rows(actual, expected)


@cache
def arr_by_customer(data_dir: str) -> pd.DataFrame:
    """Compute ARR with reference SQL, pivoted to one row per customer and one column per billed month."""
    grid = run_sql(
        f"WITH {plain_sql('customer_arr_grid')} SELECT customer_name, month, arr::DOUBLE AS arr FROM grid",
        data_dir,
    )
    return grid.to_pandas().pivot(index="customer_name", columns="month", values="arr")
