"""Reports that decompose ARR changes into price and volume effects."""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, cents_to_money_columns, ratio
from revspan.operators.core import from_scaled_volume
from revspan.operators.peers import build_peer_series
from revspan.operators.periods import stack_periods
from revspan.operators.price_volume import SPLIT_COLUMNS, with_price_volume_effects
from revspan.operators.relational import aggregate, sums
from revspan.operators.series import explode_nonzero_months, aggregate_to_series
from revspan.plans.model import RevenueModel, billing_model
from revspan.settings import ModelSettings


def price_volume_effects(model: RevenueModel) -> DataFrame:
    """Compute price and volume effects by customer levels, product levels, revenue type, month and period type."""
    dimension_columns = [*model.mapping.levels, "revenue_type"]
    segment_months = model.months().selectExpr("peer_id", "month_id", "1 AS segments")
    segment_counts = aggregate_to_series(segment_months, ["peer_id"], "segments")
    peer_series = segment_counts.join(
        build_peer_series(model.segments, model.settings, ["arr", "volume"]), "peer_id"
    )
    peers = peer_series.join(
        model.segments.selectExpr("peer_id", *dimension_columns).distinct(), "peer_id"
    )
    peer_months = explode_nonzero_months(model.spread(peers, "peer_id"), "segments")
    return with_price_volume_effects(
        stack_periods(peer_months, model.settings), model.settings
    ).selectExpr(
        *dimension_columns,
        f"{month_start('month_id')} AS month_roll",
        "period_type",
        f"{from_cents('peer_arr')} AS arr",
        *cents_to_money_columns("prior_arr"),
        f"{from_scaled_volume('peer_volume', model.settings)} AS volume",
        f"{from_scaled_volume('prior_volume', model.settings)} AS prior_volume",
        f"{from_cents('peer_arr - prior_arr')} AS sum_arr_delta",
        "price_effect / 100 AS abs_price_delta",
        "volume_effect / 100 AS abs_volume_delta",
        "int(price_effect != 0) AS price_change",
        "int(volume_effect != 0) AS volume_change",
        f"{ratio('price_effect', 'peer_arr - prior_arr')} AS percentage_price_change",
    )


def price_volume_by_family(movements: DataFrame) -> DataFrame:
    """Sum upsell, downsell and their price and volume components by product family, period type and month."""
    group_keys = ["product_level_1", "period_type", "month_roll"]
    totals = aggregate(
        movements, group_keys, *sums("upsell", "downsell", *SPLIT_COLUMNS)
    )
    return totals.selectExpr(
        *group_keys, *cents_to_money_columns("upsell", "downsell"), *SPLIT_COLUMNS
    )


def price_volume_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer-product pair's ARR change into price and volume effects for all four period types."""
    return price_volume_effects(billing_model(spark, data_dir))


def seat_price_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product family's upsell and downsell into price and volume effects, using billed seats as volume."""
    settings = ModelSettings(volume_column="quantity", price_volume=True)
    return price_volume_by_family(billing_model(spark, data_dir, settings).movements())
