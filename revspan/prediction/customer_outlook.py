"""Churn risk and next-year revenue predictions for active customers."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.customers.ledger import CustomerLedger, arr_at, billing_ledger
from revspan.functions.money import from_cents, cents_to_money_columns, ratio
from revspan.operators.relational import aggregate, join_lookup
from revspan.operators.series import sum_between
from revspan.prediction.features import (
    fit,
    build_feature_snapshots,
    build_training_examples,
)
from revspan.prediction.results import store_results
from revspan.sources.folders import materialize
from revspan.sources.warehouse import Warehouse

CHURN_HORIZON = 6
VALUE_HORIZON = 12

_CHURNED = f"{arr_at(f'as_of + {CHURN_HORIZON}')} <= 0"
_NEXT_YEAR_CENTS = (
    f"({sum_between('arr_series', 'as_of + 1', f'as_of + {VALUE_HORIZON}')} div 12)"
)


def churn_risks(ledger: CustomerLedger, cut_off: int) -> DataFrame:
    """Predict the ``risk`` that a customer active at the cut-off is inactive six months later (logistic regression)."""
    examples = build_training_examples(ledger, cut_off, CHURN_HORIZON)
    smoothed_log_odds = "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1))"
    score = fit(
        LogisticRegression(regParam=0.001),
        examples,
        f"int({_CHURNED})",
        smoothed_log_odds,
    )
    return build_feature_snapshots(ledger, f"as_of = {cut_off}").selectExpr(
        "customer_name",
        *cents_to_money_columns("arr"),
        f"{_CHURNED} AS churned",
        f"1 / (1 + exp(-{score.sql()})) AS risk",
    )


def evaluate_churn_predictions(backtest: DataFrame) -> DataFrame:
    """Compute calibration metrics and the exact area under the ROC curve.

    Scores are ranked within narrow buckets, so the single-partition window sees at most 10,001 bucket totals.
    """
    risk_counts = aggregate(
        backtest,
        ["risk"],
        "count_if(churned) AS left",
        "count_if(NOT churned) AS stayed",
    )
    risk_counts = risk_counts.selectExpr(
        "*", f"{CHURN_HORIZON} AS horizon", "floor(10000 * risk) AS band"
    )
    bucket_offsets = aggregate(
        risk_counts, ["horizon", "band"], "sum(stayed) AS stayed"
    ).selectExpr(
        "band",
        "sum(stayed) OVER (PARTITION BY horizon ORDER BY band) - stayed AS below",
    )
    negatives_below_expr = "below + sum(stayed) OVER (PARTITION BY band ORDER BY risk) - stayed / 2 AS outranked"
    ranked_df = join_lookup(risk_counts, bucket_offsets, ["band"]).selectExpr(
        "*", negatives_below_expr
    )
    return aggregate(
        ranked_df,
        [],
        "nvl(sum(left + stayed), 0) AS customers",
        f"{ratio('sum(left)', 'sum(left + stayed)')} AS churned_share",
        f"{ratio('sum(risk * (left + stayed))', 'sum(left + stayed)')} AS mean_risk",
        f"{ratio('sum(left * outranked)', 'double(sum(left)) * sum(stayed)')} AS area_under_roc",
    )


def next_year_values(ledger: CustomerLedger, cut_off: int) -> DataFrame:
    """Predict recurring revenue over the next twelve months for customers active at the cut-off.

    Fits a ridge regression to the log ratio of that revenue to current ARR.
    """
    examples = build_training_examples(ledger, cut_off, VALUE_HORIZON)
    log_growth = f"log1p(greatest({_NEXT_YEAR_CENTS}, 0) / 100) - log1p(arr / 100)"
    score = fit(
        LinearRegression(regParam=0.01, solver="normal"),
        examples,
        log_growth,
        "nvl(avg(label), 0)",
    )
    return build_feature_snapshots(ledger, f"as_of = {cut_off}").selectExpr(
        "customer_name",
        *cents_to_money_columns("arr"),
        f"{from_cents(_NEXT_YEAR_CENTS)} AS actual_revenue",
        f"greatest(expm1(log1p(arr / 100) + least({score.sql()}, 10)), 0) AS predicted_revenue",
    )


def evaluate_value_predictions(backtest: DataFrame) -> DataFrame:
    """Compute the root mean squared logarithmic error (RMSLE) of the predictions and a flat-ARR baseline."""
    error_exprs = (
        f"sqrt(avg(pow(log1p({prediction_column}) - log1p(greatest(actual_revenue, 0)), 2))) AS {name}"
        for name, prediction_column in (
            ("log_error", "predicted_revenue"),
            ("flat_arr_log_error", "arr"),
        )
    )
    return aggregate(backtest, [], "count(*) AS customers", *error_exprs)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write six-month churn risk scores for currently active customers, and return the backtest."""
    ledger = billing_ledger(spark, data_dir)
    cut_offs = (ledger.last_month - CHURN_HORIZON, ledger.last_month)
    backtest, predictions = run_concurrently(
        spark, (partial(churn_risks, ledger, month) for month in cut_offs)
    )
    backtest = materialize(backtest)
    store_results(
        Warehouse(spark, output),
        churn_risk=predictions.drop("churned"),
        churn_risk_quality=evaluate_churn_predictions(backtest),
    )
    return backtest


def next_year_customer_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write twelve-month revenue predictions for currently active customers, and return the backtest."""
    ledger = billing_ledger(spark, data_dir)
    cut_offs = (ledger.last_month - VALUE_HORIZON, ledger.last_month)
    backtest, predictions = run_concurrently(
        spark, (partial(next_year_values, ledger, month) for month in cut_offs)
    )
    backtest = materialize(backtest)
    store_results(
        Warehouse(spark, output),
        customer_value=predictions.drop("actual_revenue"),
        customer_value_quality=evaluate_value_predictions(backtest),
    )
    return backtest
