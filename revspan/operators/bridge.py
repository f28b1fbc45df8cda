"""Build the bridge from opening to closing ARR, with its aggregates and waterfall.

These transformations operate on *movements*: one row per segment, month and period type
with ``bop_arr``, ``eop_arr`` and the movements between them, all in cents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revspan.functions.dates import month_id, month_start
from revspan.functions.money import cents_to_money_columns, to_cents
from revspan.operators.core import DIMENSION_KEYS
from revspan.operators.movements import DELTA_COLUMNS
from revspan.operators.periods import PERIOD_TYPES
from revspan.operators.relational import aggregate, convert_cents_to_money, sums

# Movements reported in the bridge. Excludes deactivation, reactivation, intermittent churn and winback.
BRIDGE_MOVEMENTS = (
    "customer_churn",
    "product_churn",
    "downsell",
    "upsell",
    "cross_sell",
    "new_customer",
)
# Amount columns in waterfall chart order, from left to right.
BRIDGE_AMOUNTS = (
    "bop_arr",
    "customer_churn",
    "product_churn",
    "downsell",
    "grr",
    "upsell",
    "cross_sell",
    "nrr",
    "new_customer",
    "eop_arr",
)
BRIDGE_ROW_KEY = ("revenue_key", "month_roll", "period_type")


def with_retention(movements: DataFrame) -> DataFrame:
    """Add gross (``grr``: after losses) and net (``nrr``: after losses and expansion) retained revenue."""
    grr_expr = "bop_arr + customer_churn + product_churn + downsell"
    return movements.selectExpr(
        "*", f"{grr_expr} AS grr", f"{grr_expr} + upsell + cross_sell AS nrr"
    )


def build_bridge_rows(movements: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the published bridge with one row per input row, appending any ``extra_cols``."""
    columns = [
        "revenue_key",
        *DIMENSION_KEYS,
        "month_roll",
        "period_type",
        *BRIDGE_AMOUNTS,
        "volume",
        *extra_cols,
    ]
    return convert_cents_to_money(
        with_retention(movements).selectExpr(*columns), BRIDGE_AMOUNTS
    )


def sum_movements(movements: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the bridge amounts in cents and count ``segments`` by period type, month and ``group_cols``."""
    totals = aggregate(
        movements,
        [*group_cols, "period_type", "month_id"],
        "count(*) AS segments",
        *sums("bop_arr", *BRIDGE_MOVEMENTS, "eop_arr"),
    )
    return with_retention(
        totals.selectExpr("*", f"{month_start('month_id')} AS month_roll")
    )


def aggregate_bridge(movements: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate movements into published bridge totals by period type, month and ``group_cols``."""
    totals = sum_movements(movements, group_cols)
    return totals.selectExpr(
        *group_cols,
        "period_type",
        "month_roll",
        "segments",
        *cents_to_money_columns(*BRIDGE_AMOUNTS),
    )


def movements_from_bridge(bridge: DataFrame) -> DataFrame:
    """Reconstruct movements from a published bridge."""
    other_cols = [name for name in bridge.columns if name not in BRIDGE_AMOUNTS]
    cents_exprs = (
        f"{to_cents(name)} AS {name}"
        for name in ("bop_arr", *BRIDGE_MOVEMENTS, "eop_arr")
    )
    return bridge.selectExpr(
        *other_cols, f"{month_id('month_roll')} AS month_id", *cents_exprs
    )


def aggregate_published_bridge(
    bridge: DataFrame, group_cols: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Aggregate a published bridge like ``aggregate_bridge``, appending any ``measures``. Dates are grouped as is."""
    keys = [*group_cols, "period_type", "month_roll"]
    sum_exprs = (
        f"sum({to_cents(name)}) AS {name}"
        for name in ("bop_arr", *BRIDGE_MOVEMENTS, "eop_arr")
    )
    measure_exprs = (f"{measure} AS {name}" for name, measure in measures.items())
    totals = with_retention(
        aggregate(bridge, keys, "count(*) AS segments", *sum_exprs, *measure_exprs)
    )
    return totals.selectExpr(
        *keys, "segments", *cents_to_money_columns(*BRIDGE_AMOUNTS), *measures
    )


def unpivot_to_waterfall(bridge: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a published bridge into ``kpi`` and ``kpi_value`` rows, dropping zeros except for closing ARR."""
    unpivoted = bridge.unpivot(list(id_cols), list(BRIDGE_AMOUNTS), "kpi", "kpi_value")
    return unpivoted.filter("kpi_value != 0 OR kpi = 'eop_arr'")


def movements_from_tables(delta_df: DataFrame, period_df: DataFrame) -> DataFrame:
    """Reconstruct movements from the published delta and period tables."""
    balances = period_df.selectExpr(
        "period_revenue_key AS revenue_key",
        "month_roll",
        "volume",
        "arr",
        *(f"arr_{name}" for name in PERIOD_TYPES),
    )
    joined = delta_df.withColumnRenamed("delta_revenue_key", "revenue_key").join(
        balances, ["revenue_key", "month_roll"]
    )
    stack_args = ", ".join(
        f"'{name}', arr_{name}, "
        + ", ".join(
            f"{name}_{DELTA_COLUMNS[movement]}" for movement in BRIDGE_MOVEMENTS
        )
        for name in PERIOD_TYPES
    )
    stack_expr = f"stack({len(PERIOD_TYPES)}, {stack_args}) AS (period_type, bop_arr, {', '.join(BRIDGE_MOVEMENTS)})"
    return movements_from_bridge(
        joined.selectExpr(
            "revenue_key",
            *DIMENSION_KEYS,
            "month_roll",
            "arr AS eop_arr",
            "volume",
            stack_expr,
        )
    )
