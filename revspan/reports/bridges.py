"""The standard bridge aggregated at company, product family and customer level."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, cents_to_money_columns, ratio
from revspan.operators.bridge import BRIDGE_AMOUNTS, BRIDGE_MOVEMENTS, sum_movements
from revspan.operators.movements import MOVEMENTS
from revspan.operators.relational import aggregate, join_lookup, sums
from revspan.operators.series import with_year_and_offset
from revspan.plans.model import billing_model
from revspan.sources.folders import materialize

CUBE_DIMENSIONS = ("customer_level_2", "customer_region", "product_level_1")
_RETENTION_RATES = (
    f"{ratio('grr', 'bop_arr')} AS grr_rate",
    f"{ratio('nrr', 'bop_arr')} AS nrr_rate",
)


def company_bridge(movements: DataFrame) -> DataFrame:
    """Aggregate the bridge by period type and month, with retention rates and any ``unexplained`` ARR."""
    return sum_movements(movements).selectExpr(
        "period_type",
        "month_roll",
        "segments",
        *cents_to_money_columns(*BRIDGE_AMOUNTS),
        f"{from_cents('eop_arr - nrr - new_customer')} AS unexplained",
        *_RETENTION_RATES,
    )


def family_movements(movements: DataFrame) -> DataFrame:
    """Sum all ten movements by product family. Overlapping movements or unclassified changes leave a ``residual``."""
    group_keys = ["product_level_1", "period_type"]
    return aggregate(
        movements, [*group_keys, "month_id"], *sums("bop_arr", *MOVEMENTS, "eop_arr")
    ).selectExpr(
        *group_keys,
        f"{month_start('month_id')} AS month_roll",
        *cents_to_money_columns("bop_arr", *MOVEMENTS),
        f"{from_cents(' - '.join(['eop_arr', 'bop_arr', *MOVEMENTS]))} AS residual",
        *cents_to_money_columns("eop_arr"),
    )


def _aggregate_cube(df: DataFrame, fixed_keys: list[str], *measures: str) -> DataFrame:
    grouping_sets = [
        [*fixed_keys, *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return df.groupingSets(grouping_sets, *fixed_keys, *CUBE_DIMENSIONS).agg(
        *map(F.expr, ["int(grouping_id()) AS rolled_up", *measures])
    )


def retention_by_slice(movements: DataFrame) -> DataFrame:
    """Compute monthly retention for every subset of ``CUBE_DIMENSIONS`` from a single period type's movements.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first as the most significant bit.
    For exact customer counts, the cube expands customer-year rows with month bitmaps
    instead of segment-month rows. ``movements`` is read twice.
    """
    cube_keys = ["rolled_up", *CUBE_DIMENSIONS]
    customer_year_keys = ["customer_level_1", "january"]
    opening_rows = with_year_and_offset(movements.filter("bop_arr != 0"))
    yearly_bitmaps = aggregate(
        opening_rows,
        [*customer_year_keys, *CUBE_DIMENSIONS],
        "bit_or(shiftleft(1, offset)) AS months",
    )
    counts_expr = f"array({', '.join(f'sum(getbit(months, {offset}))' for offset in range(12))}) AS counts"
    customer_counts = (
        aggregate(
            _aggregate_cube(
                yearly_bitmaps, customer_year_keys, "bit_or(months) AS months"
            ),
            ["january", *cube_keys],
            counts_expr,
        )
        .selectExpr("*", "posexplode(counts) AS (offset, customers)")
        .selectExpr("january + offset AS month_id", *cube_keys, "customers")
    )
    amount_columns = ("bop_arr", "grr", "nrr", "eop_arr")
    totals = _aggregate_cube(
        sum_movements(movements, CUBE_DIMENSIONS), ["month_id"], *sums(*amount_columns)
    )
    return join_lookup(
        totals, customer_counts, ["month_id", *cube_keys], "left"
    ).selectExpr(
        f"{month_start('month_id')} AS month_roll",
        *cube_keys,
        *cents_to_money_columns(*amount_columns),
        "nvl(customers, 0) AS opening_customers",
        *_RETENTION_RATES,
    )


def waterfall_by_customer(movements: DataFrame) -> DataFrame:
    """Return each customer's waterfall bars with their chart order (``step``), omitting zeros except closing ARR."""
    group_keys = ["customer_level_1", "period_type", "month_roll"]
    unpivot_expr = (
        f"posexplode(array({', '.join(BRIDGE_AMOUNTS)})) AS (position, kpi_value)"
    )
    unpivoted = sum_movements(movements, ["customer_level_1"]).selectExpr(
        *group_keys, unpivot_expr
    )
    return unpivoted.filter(
        f"kpi_value != 0 OR position = {BRIDGE_AMOUNTS.index('eop_arr')}"
    ).selectExpr(
        *group_keys,
        f"array{BRIDGE_AMOUNTS}[position] AS kpi",
        "position + 1 AS step",
        *cents_to_money_columns("kpi_value"),
    )


def top_movers(movements: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top customers by absolute amount per movement, month and period type, with their ``share`` of the total.

    Spark keeps only each group's ``top_k`` rows per partition before the window shuffle,
    so no task sorts all of a month's customers.
    """
    group_keys = ["period_type", "month_roll", "movement"]
    unpivoted = movements.selectExpr(
        "*", f"posexplode(array({', '.join(BRIDGE_MOVEMENTS)})) AS (at, amount)"
    )
    nonzero_movements = unpivoted.filter("amount != 0").selectExpr(
        "*", f"array{BRIDGE_MOVEMENTS}[at] AS movement"
    )
    customer_totals = aggregate(
        nonzero_movements, [*group_keys, "customer_level_1"], *sums("amount")
    )
    customer_totals = materialize(customer_totals.filter("amount != 0"))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY abs(amount) DESC, customer_level_1)"
    top_customers = customer_totals.selectExpr("*", f"{rank_expr} AS position").filter(
        f"position <= {top_k}"
    )
    return join_lookup(
        top_customers,
        aggregate(customer_totals, group_keys, "sum(abs(amount)) AS moved"),
        group_keys,
    ).selectExpr(
        *group_keys,
        "position",
        "customer_level_1",
        *cents_to_money_columns("amount"),
        f"{ratio('abs(amount)', 'moved')} AS share",
    )


def bridge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the company-wide ARR bridge and retention rates for each month and period type."""
    return company_bridge(billing_model(spark, data_dir).movements())


def ten_bucket_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bridge per product family, including the pauses and reactivations not shown in the standard bridge."""
    return family_movements(billing_model(spark, data_dir).movements())


def retention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report twelve-month retention for every slice of sector, region and product family, for dashboards."""
    return retention_by_slice(
        billing_model(spark, data_dir).share_context().movements(["ltm"])
    )


def customer_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's ARR waterfall so that charts can drill down to a single account."""
    return billing_model(spark, data_dir).carrying().per_customer(waterfall_by_customer)


def top_arr_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten customers that contribute most to each bridge movement in each month."""
    return top_movers(billing_model(spark, data_dir).movements())
