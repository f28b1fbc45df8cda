"""Detect months with anomalous churn, downsell or upsell, and attribute them to dimension slices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions.money import cents_to_money_columns, ratio
from revspan.operators.relational import aggregate, sums
from revspan.plans.model import billing_model
from revspan.sources.folders import materialize

WATCHED_MOVEMENTS = ("customer_churn", "product_churn", "downsell", "upsell")
SLICE_COLUMNS = {
    "customer": "customer_level_1",
    "sector": "customer_level_2",
    "region": "customer_region",
    "product_family": "product_level_1",
    "billing_company": "other_dim_2",
}
# Standard outlier threshold for the modified z-score (Iglewicz and Hoaglin), and the scale factors
# that estimate a standard deviation from the median and mean absolute deviations.
SCORE_LIMIT = 3.5
MEDIAN_DEVIATION_FACTOR = 1.4826
MEAN_DEVIATION_FACTOR = 1.2533


def detect_anomalous_months(
    movements: DataFrame, score_limit: float = SCORE_LIMIT
) -> DataFrame:
    """Find months where a monitored movement, as a fraction of opening ARR, deviates strongly from its ``usual_rate``.

    The baseline rate and its dispersion are medians over all months, making them robust to
    outliers. The month after the data ends is excluded because every customer appears to churn.
    """
    totals = aggregate(
        movements, ["month_roll"], *sums("bop_arr", "eop_arr", *WATCHED_MOVEMENTS)
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in WATCHED_MOVEMENTS)
    movement_window = "OVER (PARTITION BY movement)"
    robust_stddev_expr = f"""coalesce(
        nullif({MEDIAN_DEVIATION_FACTOR} * median(abs(rate - usual_rate)) {movement_window}, 0),
        {MEAN_DEVIATION_FACTOR} * avg(abs(rate - usual_rate)) {movement_window})"""
    return (
        totals.filter("bop_arr > 0 AND eop_arr != 0")
        .selectExpr(
            "month_roll",
            "bop_arr",
            f"stack({len(WATCHED_MOVEMENTS)}, {stack_args}) AS (movement, amount)",
        )
        .selectExpr(
            "*",
            "amount / bop_arr AS rate",
            f"median(amount / bop_arr) {movement_window} AS usual_rate",
        )
        .selectExpr(
            "month_roll",
            "movement",
            "amount",
            "bigint(round(usual_rate * bop_arr)) AS expected",
            "usual_rate",
            f"{ratio('rate - usual_rate', robust_stddev_expr)} AS score",
        )
        .filter(f"abs(score) > {score_limit}")
    )


def explain_anomalies(
    movements: DataFrame, score_limit: float = SCORE_LIMIT
) -> DataFrame:
    """Return the slices that deviate from their expected amount, per anomalous month and ``dimension``.

    Expected amounts use the company-wide baseline rate. ``excess_share`` is the slice's share of
    the month's total deviation, and is negative if the slice deviates in the opposite direction.
    ``movements`` must contain a single period type.
    """
    # Small enough to broadcast: at most one row per monitored movement and calendar month.
    anomalies = F.broadcast(
        materialize(detect_anomalous_months(movements, score_limit))
    )
    amount_expr = f"CASE movement {' '.join(f"WHEN '{name}' THEN {name}" for name in WATCHED_MOVEMENTS)} END AS slice_amount"
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in SLICE_COLUMNS.items()
    )
    anomaly_keys = ["month_roll", "movement"]
    unpivoted = movements.join(anomalies, "month_roll").selectExpr(
        *anomaly_keys,
        "bop_arr",
        amount_expr,
        f"stack({len(SLICE_COLUMNS)}, {stack_args}) AS (dimension, slice)",
    )
    slices = (
        aggregate(
            unpivoted,
            [*anomaly_keys, "dimension", "slice"],
            *sums("bop_arr", "slice_amount"),
        )
        .join(anomalies, anomaly_keys)
        .selectExpr("*", "bigint(round(usual_rate * bop_arr)) AS slice_expected")
        .selectExpr(
            "*",
            f"{ratio('slice_amount - slice_expected', 'amount - expected')} AS excess_share",
        )
    )
    return slices.filter("slice_amount != slice_expected").selectExpr(
        *anomaly_keys,
        *cents_to_money_columns("amount", "expected"),
        "score",
        "dimension",
        "slice",
        *cents_to_money_columns("slice_amount", "slice_expected"),
        "excess_share",
    )


def bridge_anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous months in the month-on-month bridge and identify the customers and products driving them."""
    return explain_anomalies(
        billing_model(spark, data_dir).share_context().movements(["lm"])
    )
