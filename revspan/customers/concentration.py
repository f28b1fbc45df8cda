"""ARR concentration among the largest customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.customers.ledger import billing_ledger
from revspan.functions.dates import month_start
from revspan.functions.money import cents_to_money_columns
from revspan.operators.relational import aggregate

TOP_COUNTS = (1, 10, 100)
# Bands are 1/128 wide in ln(ARR), under one percent, so a month has a few thousand at most.
_ARR_BAND_EXPR = "floor(128 * ln(arr)) AS band"
_REACHES_TARGET = "(larger_arr < target AND target <= larger_arr + run_arr)"


def _contains_rank_expr(top: int) -> str:
    """Build a predicate for the group containing rank ``top``, capped at the active customer count."""
    return f"(larger < least({top}, active_customers) AND least({top}, active_customers) <= larger + customers)"


def _top_n_arr_expr(top: int) -> str:
    """Build an aggregate for the total ARR of the ``top`` largest customers, over groups of equal ``arr``."""
    return f"max(IF({_contains_rank_expr(top)}, larger_arr + (least({top}, active_customers) - larger) * arr, 0))"


def compute_concentration(active_arr: DataFrame) -> DataFrame:
    """Compute exact monthly top-N shares, the customer count covering 80% of ARR and the Herfindahl index.

    Expects ``month_id`` and ``arr`` per active customer. To avoid a full sort per month,
    customers are binned into narrow ARR bands, and only the bands containing a threshold
    are ranked, by distinct amount.
    """
    banded_arr = active_arr.selectExpr("month_id", "arr", _ARR_BAND_EXPR)
    bands = aggregate(
        banded_arr,
        ["month_id", "band"],
        "count(*) AS customers",
        "sum(arr) AS run_arr",
        "sum(pow(arr, 2)) AS squares",
    )
    month_window = "OVER (PARTITION BY month_id)"
    cumulative_window = "OVER (PARTITION BY month_id ORDER BY band DESC)"
    bands = bands.selectExpr(
        "*",
        f"sum(customers) {cumulative_window} - customers AS larger",
        f"sum(run_arr) {cumulative_window} - run_arr AS larger_arr",
        f"sum(customers) {month_window} AS active_customers",
        f"sum(run_arr) {month_window} AS total_arr",
        f"sum(squares) {month_window} AS total_squares",
    ).selectExpr("*", "total_arr - total_arr div 5 AS target")
    month_columns = [
        "month_id",
        "active_customers",
        "total_arr",
        "total_squares",
        "target",
    ]
    cutoff_bands = bands.filter(
        " OR ".join([_REACHES_TARGET, *map(_contains_rank_expr, TOP_COUNTS)])
    )
    cutoff_bands = cutoff_bands.selectExpr(
        *month_columns, "band", "larger", "larger_arr"
    )

    # Safe to broadcast: at most four bands per month contain a threshold.
    amount_counts = aggregate(
        banded_arr.join(F.broadcast(cutoff_bands), ["month_id", "band"]),
        [*cutoff_bands.columns, "arr"],
        "count(*) AS customers",
    )
    band_window = "OVER (PARTITION BY month_id, band ORDER BY arr DESC)"
    ranked_amounts = amount_counts.selectExpr(
        *month_columns,
        "arr",
        "customers",
        "arr * customers AS run_arr",
        f"larger + sum(customers) {band_window} - customers AS larger",
        f"larger_arr + sum(arr * customers) {band_window} - arr * customers AS larger_arr",
    )
    top_shares = {f"top_{top}_share": _top_n_arr_expr(top) for top in TOP_COUNTS}
    return aggregate(
        ranked_amounts,
        month_columns,
        *(f"{top_arr} / total_arr AS {name}" for name, top_arr in top_shares.items()),
        f"max(IF({_REACHES_TARGET}, larger + (target - larger_arr + arr - 1) div arr, 0)) AS customers_for_80",
    ).selectExpr(
        f"{month_start('month_id')} AS month",
        "active_customers",
        *cents_to_money_columns("total_arr"),
        *top_shares,
        "customers_for_80",
        "least(total_squares / pow(total_arr, 2), 1D) AS hhi",
    )


def arr_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the largest customers' share of ARR for each month."""
    return compute_concentration(billing_ledger(spark, data_dir).active_arr())
