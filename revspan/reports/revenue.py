"""Revenue reports that do not depend on the ARR bridge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions.dates import month_diff, month_start, utc_date
from revspan.functions.money import from_cents, cents_to_money_columns, ratio, to_cents
from revspan.operators import star
from revspan.operators.core import DIMENSION_KEYS, build_month_spine, get_valid_lines
from revspan.operators.relational import aggregate, sums
from revspan.plans.model import billing_model
from revspan.settings import ModelSettings
from revspan.sources.inputs import read_billing_lines
from revspan.sources.mapping import DIMENSION_GROUPS, STANDARD_MAPPING

# Number of subsequent month ends over which a month's ARR restatements are tracked.
RESTATEMENT_MONTHS = 12


def quarterly_revenue(
    facts: DataFrame, calendar: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Aggregate revenue and its recurring share by quarter, sector, product family and billing company.

    ``dimensions`` maps each of the three join keys to its dimension table. Facts are
    pre-aggregated by quarter before the dimension joins.
    """
    # Safe to broadcast: the calendar has one row per month of four-digit years, so at most 120,000.
    quarters = F.broadcast(
        calendar.selectExpr("month_roll AS month", "year", "quarter")
    )
    quarterly_facts = aggregate(
        facts.join(quarters, "month"),
        [*DIMENSION_KEYS, "year", "quarter"],
        f"sum({to_cents('revenue')}) AS revenue",
        f"sum({to_cents('mrr')}) AS recurring_revenue",
        *sums("volume"),
    )
    group_columns = [
        "year",
        "quarter",
        "customer_level_2",
        "product_level_1",
        "other_dim_2",
    ]
    totals = aggregate(
        star.star_join(quarterly_facts, dimensions),
        group_columns,
        *sums("revenue", "recurring_revenue", "volume"),
        "count(DISTINCT customer_level_1) AS customers",
    )
    return totals.selectExpr(
        *group_columns,
        *cents_to_money_columns("revenue", "recurring_revenue"),
        "volume",
        "customers",
        f"{ratio('recurring_revenue', 'revenue')} AS recurring_share",
    )


def restated_arr(source: DataFrame) -> DataFrame:
    """Compare each product family's monthly ARR, as reported ``lag_months`` later, with its final value."""
    lines = get_valid_lines(source, keep=("posted_at",)).filter("mrr != 0")
    lag_expr = f"{month_diff('month', utc_date('posted_at'))} AS lag"
    arr_by_lag = aggregate(
        lines,
        ["product_level_1", "month", lag_expr],
        f"12 * sum({to_cents('mrr')}) AS arr",
    )
    cumulative_sums = ", ".join(
        f"sum(IF(lag <= {lag_months}, arr, 0))"
        for lag_months in range(RESTATEMENT_MONTHS + 1)
    )
    monthly_arr = aggregate(
        arr_by_lag,
        ["product_level_1", "month"],
        f"array({cumulative_sums}) AS reported",
        "sum(arr) AS final_arr",
    )
    return monthly_arr.selectExpr(
        "*", "posexplode(reported) AS (lag_months, reported_arr)"
    ).selectExpr(
        "product_level_1 AS service_line",
        "month",
        "lag_months",
        *cents_to_money_columns("reported_arr", "final_arr"),
        f"{ratio('reported_arr', 'final_arr')} AS completeness",
    )


def trailing_twelve_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ARR, with usage and one-off revenue annualised as a trailing twelve-month sum."""
    return (
        billing_model(spark, data_dir, ModelSettings(direct_mrr=True))
        .carrying()
        .months()
        .selectExpr(
            "revenue_key AS monthly_revenue_key",
            "customer_key",
            "product_key",
            "revenue_type",
            "month_roll",
            f"{month_start('last_active')} AS last_active_month",
            f"{from_cents('mrr')} AS mrr",
            f"{from_cents('arr')} AS arr",
        )
    )


def star_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query quarterly revenue and its recurring share from the star schema."""
    core = billing_model(spark, data_dir).core
    dimensions = {
        f"{group}_key": star.dimension(core, STANDARD_MAPPING, group)
        for group in DIMENSION_GROUPS
    }
    return quarterly_revenue(
        star.facts(core), star.calendar_dimension(build_month_spine(core)), dimensions
    )


def arr_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's ARR was restated by late-arriving lines and credit notes."""
    return restated_arr(read_billing_lines(spark, data_dir))
