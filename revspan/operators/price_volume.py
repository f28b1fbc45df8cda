"""Decompose ARR changes into price and volume effects."""

from pyspark.sql import DataFrame

from revspan.operators.peers import peer_opening_rule
from revspan.operators.periods import STACKED_PERIODS, apply_rules
from revspan.operators.series import value_at
from revspan.settings import ModelSettings

SPLIT_COLUMNS = ("upsell_price", "upsell_volume", "downsell_price", "downsell_volume")


def with_price_volume_effects(
    df: DataFrame, settings: ModelSettings, priced_where: str = "true"
) -> DataFrame:
    """Add ``price_effect`` and ``volume_effect`` (doubles, in cents) for each row's peer group.

    ``df`` must be stacked by period and include the ARR and volume series from ``build_peer_series``.
    The price effect is the change in ARR per unit at current volume; the volume effect is the change
    in units at the prior price. If either volume is zero or ``priced_where`` does not hold, the price
    is undefined and the entire change is attributed to volume.
    """
    current_rules = {
        f"peer_{name}": value_at(f"peer_{name}_series", "month_id")
        for name in ("arr", "volume")
    }
    prior_rules = {
        f"prior_{name}": peer_opening_rule(name, settings) for name in ("arr", "volume")
    }
    totals = apply_rules(df, STACKED_PERIODS, current_rules | prior_rules)
    has_price = f"({priced_where}) AND peer_volume != 0 AND prior_volume != 0"
    # Cross-multiply using exact decimals so that an unchanged price gives exactly 0.
    price_numerator = "CAST(peer_arr AS DECIMAL(19)) * prior_volume - CAST(prior_arr AS DECIMAL(19)) * peer_volume"
    volume_numerator = "double(peer_volume - prior_volume) * prior_arr"
    return totals.selectExpr(
        "*",
        f"IF({has_price}, double({price_numerator}) / prior_volume, 0) + 0D AS price_effect",
        f"IF({has_price}, {volume_numerator} / prior_volume, peer_arr - prior_arr) + 0D AS volume_effect",
    )


def with_price_volume_split(movements: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``SPLIT_COLUMNS``: upsell and downsell in currency units, allocated pro rata to price and volume effects."""
    return with_price_volume_effects(
        movements, settings, priced_where="upsell != 0 OR downsell != 0"
    ).selectExpr(
        "*",
        *(
            f"IF({movement} = 0, 0, {movement} / 100 * ({effect}_effect / (peer_arr - prior_arr))) + 0D"
            f" AS {movement}_{effect}"
            for movement in ("upsell", "downsell")
            for effect in ("price", "volume")
        ),
    )
