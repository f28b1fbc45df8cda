"""Derive start, end and churn months for customers and their products.

These transformations operate on *spans*: rows with level columns and the month ids ``first_paid``
and ``last_paid`` that bound their MRR. The churn month is the month after the last paid month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revspan.functions.dates import month_id, month_start
from revspan.functions.money import as_money
from revspan.operators.relational import aggregate, join_lookup, sums
from revspan.sources.mapping import ColumnMapping


def get_paid_spans(core_df: DataFrame) -> DataFrame:
    """Convert each core row with non-zero MRR to a one-month span."""
    month_expr = month_id("month")
    return core_df.filter("mrr != 0").selectExpr(
        "*", f"{month_expr} AS first_paid", f"{month_expr} AS last_paid"
    )


def compute_customer_terms(
    spans: DataFrame, customer_cols: Sequence[str] = ("buyer_id",)
) -> DataFrame:
    """Compute the ``joined`` and ``churned`` month ids for each customer."""
    return aggregate(
        spans,
        customer_cols,
        "min(first_paid) AS joined",
        "max(last_paid) + 1 AS churned",
    )


def _compute_product_terms(
    spans: DataFrame, holding_cols: Sequence[str], family_cols: Sequence[str]
) -> DataFrame:
    """Compute product terms. A product churns only once the customer stops paying for its entire family."""
    holdings = aggregate(
        spans, holding_cols, "min(first_paid) AS started", "max(last_paid) AS ended"
    )
    return join_lookup(
        holdings,
        aggregate(spans, family_cols, "max(last_paid) + 1 AS dropped"),
        family_cols,
    )


def build_customer_contracts(spans: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the join, end and churn months for each combination of customer levels."""
    return compute_customer_terms(spans, mapping.customer_levels).selectExpr(
        *mapping.customer_levels,
        f"{month_start('joined')} AS customer_join_month",
        f"{month_start('churned - 1')} AS customer_end_month",
        f"{month_start('churned')} AS customer_churn_month",
    )


def build_product_contracts(spans: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the start, end and churn months for each holding."""
    return _compute_product_terms(
        spans, mapping.levels, ["customer_level_1", "product_level_1"]
    ).selectExpr(
        *mapping.levels,
        f"{month_start('started')} AS product_start_month",
        f"{month_start('ended')} AS product_end_month",
        f"{month_start('dropped')} AS product_churn_month",
    )


def build_customer_contracts_with_arr(
    core_df: DataFrame, mapping: ColumnMapping
) -> DataFrame:
    """Build customer contracts with ``billed_months``, ``join_arr`` and ``end_arr``."""
    monthly_mrr = aggregate(
        core_df.filter("mrr != 0"), [*mapping.customer_levels, "month"], *sums("mrr")
    )
    return aggregate(
        monthly_mrr,
        mapping.customer_levels,
        "min(month) AS customer_join_month",
        "max(month) AS customer_end_month",
        "add_months(max(month), 1) AS customer_churn_month",
        "count(*) AS billed_months",
        f"{as_money('12 * min_by(mrr, month)')} AS join_arr",
        f"{as_money('12 * max_by(mrr, month)')} AS end_arr",
    )


def compute_holding_terms(spans: DataFrame) -> DataFrame:
    """Compute the ``started`` and ``dropped`` month ids and the customer terms for each ``holding_id``.

    The narrow term tables are joined first so that the segments are shuffled only once.
    """
    product_terms = _compute_product_terms(
        spans, ["holding_id", "family_id", "buyer_id"], ["family_id"]
    )
    return join_lookup(product_terms, compute_customer_terms(spans), ["buyer_id"]).drop(
        "family_id", "buyer_id", "ended"
    )
