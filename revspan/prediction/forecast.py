"""ARR forecasts by product family."""

from pyspark.sql import DataFrame, SparkSession

from revspan.customers.ledger import arr_at, get_arr_lines
from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, ratio
from revspan.operators.relational import aggregate
from revspan.operators.series import filter_month_ids, aggregate_to_series
from revspan.prediction.results import store_results
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.warehouse import Warehouse

HORIZON = 6
# The trend is fitted to the last year. The level is a median of the last quarter, so it is robust to one outlier month.
TREND_MONTHS = 12
LEVEL_MONTHS = 3


def build_family_arr_series(source: DataFrame) -> tuple[DataFrame, int]:
    """Return each product family's ``arr_series`` and the id of the last billed month overall."""
    family_series = materialize(
        aggregate_to_series(get_arr_lines(source), ["product_level_1"], "arr")
    )
    (last_month,) = aggregate(family_series, [], "nvl(max(last_month), 0)").first()
    return family_series.filter("product_level_1 IS NOT NULL"), last_month


def forecast_family_arr(family_series: DataFrame, cut_off: int) -> DataFrame:
    """Extrapolate a least-squares trend six months from the recent level, for each family with ARR at the cut-off."""
    start_month = f"greatest(array_min({filter_month_ids('arr_series', '> 0')}), {cut_off - TREND_MONTHS + 1})"
    active_families = family_series.filter(f"{arr_at(str(cut_off))} > 0")
    training_df = active_families.selectExpr(
        "*", f"explode(sequence({start_month}, {cut_off})) AS month_id"
    ).selectExpr(
        "product_level_1",
        f"month_id - ({cut_off}) AS offset",
        f"{arr_at('month_id')} / 100 AS arr",
    )
    slope_df = training_df.selectExpr(
        "*",
        "round(nvl(regr_slope(arr, offset) OVER (PARTITION BY product_level_1), 0), 4) AS slope",
    )
    trends = aggregate(
        slope_df.filter(f"offset > -{LEVEL_MONTHS}"),
        ["product_level_1", "slope"],
        "median(arr - slope * offset) AS level",
    )
    forecast_months = active_families.join(trends, "product_level_1").selectExpr(
        "*", f"explode(sequence(1, {HORIZON})) AS horizon"
    )
    return forecast_months.selectExpr(
        "product_level_1",
        f"{month_start(f'{cut_off} + horizon')} AS month",
        "horizon",
        f"{from_cents(arr_at(str(cut_off)))} AS cut_off_arr",
        f"{from_cents(arr_at(f'{cut_off} + horizon'))} AS actual_arr",
        "greatest(level + slope * horizon, 0) AS forecast_arr",
    )


def evaluate_forecasts(backtest: DataFrame) -> DataFrame:
    """Compute total absolute error as a fraction of actual ARR (WAPE) for the forecast and a flat-ARR baseline."""
    error_exprs = (
        f"{ratio(f'sum(abs({prediction_column} - actual_arr))', 'sum(actual_arr)')} AS {name}"
        for name, prediction_column in (
            ("relative_error", "forecast_arr"),
            ("flat_arr_relative_error", "cut_off_arr"),
        )
    )
    return aggregate(backtest, [], "count(*) AS forecasts", *error_exprs)


def arr_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product family's ARR forecast for the next six months, and return the backtest."""
    family_series, last_month = build_family_arr_series(
        read_billing_lines(spark, data_dir)
    )
    backtest = materialize(forecast_family_arr(family_series, last_month - HORIZON))
    store_results(
        Warehouse(spark, output),
        arr_forecast=forecast_family_arr(family_series, last_month).drop("actual_arr"),
        arr_forecast_quality=evaluate_forecasts(backtest),
    )
    return backtest.drop("cut_off_arr")
