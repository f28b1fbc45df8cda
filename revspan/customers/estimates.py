"""Approximate customer metrics from sketches and bootstrap resampling."""

from pyspark.sql import DataFrame, SparkSession

from revspan.customers.ledger import CustomerLedger, arr_at, billing_ledger
from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, ratio
from revspan.operators.core import get_valid_lines
from revspan.operators.relational import aggregate, spread
from revspan.sources.inputs import read_billing_lines
from revspan.sources.warehouse import Warehouse

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
RESAMPLES = 256
# Poisson(1) CDF: P(X <= k) for k = 0, 1, ..., accurate to well within 1e-6.
_POISSON_CDF = (
    0.3678794,
    0.7357589,
    0.9196986,
    0.9810118,
    0.9963402,
    0.9994058,
    0.9999168,
    0.9999898,
    0.9999989,
)


def build_customer_sketches(source: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of billed customer names per product family and month."""
    lines = get_valid_lines(source).filter(
        "customer_name IS NOT NULL AND product_level_1 IS NOT NULL"
    )
    # Hash names first because the sketch ignores empty strings.
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(customer_name), {SKETCH_LOG_SIZE}) AS sketch"
    )
    return aggregate(lines, ["product_level_1", "month"], sketch_expr)


def estimate_billed_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per family for each billed month and its trailing twelve months.

    Rows with a null family hold the rollup across all families.
    """
    with_rollup = sketches.selectExpr(
        "month", "sketch", "explode(array(product_level_1, NULL)) AS product_level_1"
    )
    rolling_counts = aggregate(
        with_rollup.selectExpr("*", "explode(sequence(0, 11)) AS age"),
        ["product_level_1", "add_months(month, age) AS month"],
        "count_if(age = 0) > 0 AS billed",
        "hll_sketch_estimate(hll_union_agg(IF(age = 0, sketch, NULL))) AS month_customers",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS ltm_customers",
    )
    return rolling_counts.filter("billed").drop("billed")


def estimate_arr_quantiles(ledger: CustomerLedger) -> DataFrame:
    """Estimate monthly ARR quantiles for active customers; each is an observed value, never interpolated."""
    quantiles_expr = f"percentile_approx(arr, array{tuple(QUANTILES.values())}, {QUANTILE_ACCURACY}) AS estimates"
    return aggregate(
        ledger.active_arr(),
        ["month_id"],
        "count(*) AS active_customers",
        quantiles_expr,
    ).selectExpr(
        f"{month_start('month_id')} AS month",
        "active_customers",
        *(
            f"{from_cents(f'estimates[{index}]')} AS {name}"
            for index, name in enumerate(QUANTILES)
        ),
    )


def bootstrap_net_retention_intervals(
    ledger: CustomerLedger, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute twelve-month net retention with its bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap, deriving each weight from a hash of the customer name and
    resample number. Resamples are therefore deterministic, need no shared state and are
    partially aggregated within each task. Resample 0 is the original data.
    """
    arr_pairs = ledger.customers.selectExpr(
        "xxhash64(customer_name) AS seed",
        f"""transform(
            filter(active_months, month -> month + 12 <= {ledger.last_month}),
            month -> struct(month + 12 AS month_id, {arr_at("month")} AS opening, {arr_at("month + 12")} AS closing)
        ) AS years""",
    )
    draws = spread(arr_pairs, "seed", sized_like=ledger.customers).selectExpr(
        "*", f"explode(sequence(0, {resamples})) AS resample"
    )
    draws = draws.selectExpr(
        "*", "shiftrightunsigned(xxhash64(seed, resample), 11) / pow(2, 53) AS uniform"
    )
    weight_expr = f"IF(resample = 0, 1, {' + '.join(f'int(uniform > {cutoff}D)' for cutoff in _POISSON_CDF)}) AS weight"
    weighted_arr = (
        draws.selectExpr("resample", "years", weight_expr)
        .filter("weight > 0")
        .selectExpr("*", "inline(years)")
    )
    rates = aggregate(
        weighted_arr,
        ["month_id", "resample"],
        "count(*) AS customers",
        f"{ratio('sum(weight * closing)', 'sum(weight * opening)')} AS rate",
    )
    observed_filter = "FILTER (WHERE resample = 0)"
    resampled_filter = "FILTER (WHERE resample > 0)"
    return aggregate(
        rates,
        [f"{month_start('month_id')} AS month"],
        f"max(customers) {observed_filter} AS customers",
        f"max(rate) {observed_filter} AS nrr_rate",
        f"round(stddev(rate) {resampled_filter}, 12) AS std_error",
        f"percentile(rate, 0.025) {resampled_filter} AS low",
        f"percentile(rate, 0.975) {resampled_filter} AS high",
    )


def approx_billed_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a customer sketch per product family and month, and estimate monthly and yearly counts from them."""
    table = Warehouse(spark, output).table("analysis", "billed_customer_sketches")
    return estimate_billed_customers(
        table.replace(
            build_customer_sketches(read_billing_lines(spark, data_dir))
        ).read()
    )


def approx_arr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of customer ARR, for size bands and typical deal size."""
    return estimate_arr_quantiles(billing_ledger(spark, data_dir))


def nrr_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for twelve-month net retention with a customer-level bootstrap."""
    return bootstrap_net_retention_intervals(billing_ledger(spark, data_dir))
