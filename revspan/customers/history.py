"""Customer ARR and attribute history."""

from pyspark.sql import DataFrame, SparkSession

from revspan.customers.ledger import arr_at, get_arr_lines
from revspan.functions.dates import month_id, month_start
from revspan.functions.money import from_cents, cents_to_money_columns, to_cents
from revspan.operators.core import build_core_rows
from revspan.operators.relational import aggregate, get_max_row_per_key, sums
from revspan.operators.series import aggregate_to_series, value_at
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.mapping import STANDARD_MAPPING

PROFILE_LEVELS = STANDARD_MAPPING.customer_levels[1:]


def compute_monthly_arr(core: DataFrame) -> DataFrame:
    """Compute each customer's monthly ARR, product count and cumulative active months.

    Rows run from the customer's first month with MRR through the dataset's last billed month.
    """
    arr_rows = core.selectExpr(
        "IF(mrr != 0, customer_name, NULL) AS customer_name",
        "product_key",
        f"{month_id('month')} AS month_id",
        f"12 * {to_cents('mrr')} AS arr",
    )
    # Keep rows without a paying customer under a null name so they count towards the last billed month.
    by_product = aggregate(
        arr_rows, ["customer_name", "month_id", "product_key"], *sums("arr")
    )
    by_product = by_product.selectExpr("*", "int(arr > 0) AS products")
    histories = materialize(
        aggregate_to_series(by_product, ["customer_name"], "arr", "products")
    )
    last_month = aggregate(histories, [], "max(last_month)").scalar()
    customer_months = (
        histories.filter("customer_name IS NOT NULL")
        .withColumn("last_month", last_month)
        .selectExpr("*", "explode(sequence(first_month, last_month)) AS month_id")
        .selectExpr(
            "customer_name",
            "month_id",
            f"{arr_at('month_id')} AS arr",
            f"{from_cents(arr_at('month_id - 1'))} AS arr_lm",
            f"{from_cents(arr_at('month_id - 12'))} AS arr_ltm",
            f"{value_at('products_series', 'month_id')} AS products",
        )
    )
    return customer_months.selectExpr(
        "customer_name",
        f"{month_start('month_id')} AS month_roll",
        *cents_to_money_columns("arr"),
        "arr_lm",
        "arr_ltm",
        "products",
        "count_if(arr > 0) OVER (PARTITION BY customer_name ORDER BY month_id) AS active_months",
    )


def build_attribute_versions(source: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each customer's most frequent profile per month; ``valid_to`` is exclusive."""
    keys = ["customer_name", "month_id"]
    lines = get_arr_lines(source).filter("customer_name IS NOT NULL")
    profiles = aggregate(lines, [*keys, *PROFILE_LEVELS], *sums("volume"))
    monthly_profiles = get_max_row_per_key(profiles, keys, ["volume", *PROFILE_LEVELS])
    profile = f"array({', '.join(PROFILE_LEVELS)})"
    window = "OVER (PARTITION BY customer_name ORDER BY month_id)"
    changes = monthly_profiles.selectExpr(
        "*", f"lag({profile}) {window} <=> {profile} AS unchanged"
    ).filter("NOT unchanged")
    return changes.selectExpr(
        "customer_name",
        f"row_number() {window} AS version_no",
        f"{month_start('month_id')} AS valid_from",
        f"{month_start(f'lead(month_id) {window}')} AS valid_to",
        *PROFILE_LEVELS,
    )


def customer_monthly_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-by-month ARR table for investor and finance reporting."""
    return compute_monthly_arr(build_core_rows(read_billing_lines(spark, data_dir)))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer attributes from billing lines."""
    return build_attribute_versions(read_billing_lines(spark, data_dir))
