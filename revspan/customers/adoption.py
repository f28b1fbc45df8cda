"""Product adoption order and cross-sell paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revspan.customers.ledger import get_arr_lines
from revspan.functions.columns import all_not_null
from revspan.functions.money import cents_to_money_columns, ratio
from revspan.operators.relational import aggregate, join_lookup, sums
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines


def compute_product_adoptions(
    source: DataFrame, product_columns: Sequence[str]
) -> DataFrame:
    """Return the first positive-ARR month (``adopted_in``) and its ARR (``landed_arr``) per customer and product."""
    keys = ["customer_name", *product_columns]
    monthly_arr = aggregate(
        get_arr_lines(source).filter(all_not_null(keys)),
        [*keys, "month_id"],
        *sums("arr"),
    )
    return aggregate(
        monthly_arr.filter("arr > 0"),
        keys,
        "min(month_id) AS adopted_in",
        "min_by(arr, month_id) AS landed_arr",
    )


def compute_family_adoption_paths(source: DataFrame) -> DataFrame:
    """Count the customers that adopted one product family after another, for each ordered pair.

    Billing lines are aggregated to one row per customer and family before the self-join, so
    the cost per customer depends on catalogue size rather than billing volume. The median
    is exact, computed from customer counts per adoption lag in months.
    """
    adoptions = materialize(compute_product_adoptions(source, ["product_level_1"]))
    earlier = adoptions.selectExpr(
        "customer_name", "product_level_1 AS from_family", "adopted_in AS from_month"
    )
    later = adoptions.withColumnRenamed("product_level_1", "to_family")
    path_keys = ["from_family", "to_family"]
    totals_by_lag = aggregate(
        earlier.join(later, "customer_name").filter("from_month < adopted_in"),
        [*path_keys, "adopted_in - from_month AS months"],
        "count(*) AS customers",
        *sums("landed_arr"),
    )
    paths = aggregate(
        totals_by_lag,
        path_keys,
        *sums("customers", "landed_arr"),
        "percentile(months, 0.5, customers) AS median_months",
    )
    return join_lookup(
        paths,
        aggregate(earlier, ["from_family"], "count(*) AS from_adopters"),
        ["from_family"],
    ).selectExpr(
        *path_keys,
        "customers",
        "from_adopters",
        f"{ratio('customers', 'from_adopters')} AS follow_rate",
        "median_months",
        *cents_to_money_columns("landed_arr"),
    )


def cross_sell_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-sell paths between product families, with time to adoption and landed ARR."""
    return compute_family_adoption_paths(read_billing_lines(spark, data_dir))
