"""Build the revenue report with each customer's lifetime value to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions.money import from_cents, cents_to_money_columns
from revspan.operators.core import DIMENSION_KEYS
from revspan.operators.relational import aggregate, join_lookup
from revspan.operators.segments import explode_segment_months
from revspan.operators.series import (
    sum_series_by_key,
    slice_series,
    running_totals,
    running_total_at,
)
from revspan.settings import ModelSettings

_CUSTOMER_KEY = ["customer_level_1"]


def merge_customer_contracts(contracts: DataFrame) -> DataFrame:
    """Merge contracts into one per ``customer_level_1``, using the earliest join and latest churn months."""
    return aggregate(
        contracts,
        _CUSTOMER_KEY,
        "min(customer_join_month) AS customer_join_month",
        "max(customer_churn_month) AS customer_churn_month",
    )


def with_lifetime(segments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Left join contracts (one per ``customer_level_1``) and customer running totals, sliced to each segment's months."""
    histories = running_totals(
        sum_series_by_key(segments, _CUSTOMER_KEY, to_date="run_rate_series"),
        _CUSTOMER_KEY,
        "to_date",
    )
    joined = join_lookup(
        segments,
        join_lookup(contracts, histories, _CUSTOMER_KEY),
        _CUSTOMER_KEY,
        "left",
        nulls_match=False,
    )
    return joined.withColumn(
        "to_date_series",
        F.expr(slice_series("to_date_series", "first_reported", "last_reported")),
    )


def build_revenue_report(
    segments: DataFrame, settings: ModelSettings, weight: str = "1"
) -> DataFrame:
    """Explode segments from ``with_lifetime`` into monthly rows with ``cltv`` and new-customer and churn flags.

    ``cltv`` is the customer's cumulative MRR multiplied by ``weight``, up to and including the
    churn month. It is 0 for later months and for segments without a contract.
    """
    mrr_to_date = f"{running_total_at('to_date_series', 'month_id')} div 12"
    months = explode_segment_months(segments, settings).selectExpr(
        "*",
        f"IF(month_roll <= customer_churn_month, {mrr_to_date} * {weight}, 0) AS cltv",
    )
    return months.selectExpr(
        "revenue_key",
        *DIMENSION_KEYS,
        "revenue_type",
        "month_roll",
        f"{from_cents('arr')} AS ltm_revenue",
        *cents_to_money_columns("mrr", "cltv"),
        "volume",
        "IF(month_roll = customer_join_month, 1, 0) AS is_customer_new",
        "IF(month_roll = customer_churn_month, 1, 0) AS is_customer_churn",
    )
