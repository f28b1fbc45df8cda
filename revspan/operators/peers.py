"""Aggregate peer groups: segments with the same customer levels, product levels and revenue type.

Growth is evaluated per peer group, including only the segments still reported in each month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.operators.periods import period_lengths
from revspan.operators.relational import join_lookup
from revspan.operators.segments import explode_segment_months
from revspan.operators.series import (
    sum_series_by_key,
    slice_series,
    aggregate_to_series,
    value_at,
)
from revspan.settings import ModelSettings


def build_peer_series(
    segments: DataFrame, settings: ModelSettings, measures: Sequence[str] = ("arr",)
) -> DataFrame:
    """Sum each measure by ``peer_id`` into ``peer_<measure>_series``.

    A period's opening value is normally a lagged value of that series. If the lag could include a segment that is
    no longer reported, ``peer_<measure>_openings`` is added with one series of opening values per period.
    """
    totals = sum_series_by_key(
        segments, ["peer_id"], **{f"peer_{name}": f"{name}_series" for name in measures}
    )
    if not settings.looks_past_tail:
        return totals
    lengths = period_lengths(settings)
    for name in measures:
        lag_exprs = (
            f"{value_at(f'{name}_series', f'month_id - {n}')} AS {period}"
            for period, n in lengths.items()
        )
        months = explode_segment_months(segments, settings).selectExpr(
            "peer_id", "month_id", *lag_exprs
        )
        openings_expr = f"array({', '.join(f'{period}_series' for period in lengths)}) AS peer_{name}_openings"
        totals = totals.join(
            aggregate_to_series(months, ["peer_id"], *lengths).selectExpr(
                "peer_id", openings_expr
            ),
            "peer_id",
        )
    return totals


def with_peers(
    segments: DataFrame, peers: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Join the output of ``build_peer_series`` to segments, slicing each series to the months the segment needs."""
    lookback_start = f"first_reported - {settings.longest_period}"
    slice_exprs = {
        name: (
            slice_series(name, lookback_start, "last_reported")
            if name.endswith("_series")
            else f"transform({name}, series -> {slice_series('series', 'first_reported', 'last_reported')})"
        )
        for name in peers.columns[1:]
    }
    joined = join_lookup(segments, peers, ["peer_id"], "left")
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in slice_exprs.items()}
    )


def peer_opening_rule(measure: str, settings: ModelSettings) -> str:
    """Return the rule for a measure's opening value, summed over the reported peers."""
    if settings.looks_past_tail:
        return value_at(f"peer_{measure}_openings[{{slot}}]", "month_id")
    return value_at(f"peer_{measure}_series", "month_id - {n}")


def peer_change(settings: ModelSettings) -> dict[str, str]:
    """Return the rule for the peer group's change in ARR over a period."""
    return {
        "peer_change": f"{value_at('peer_arr_series', 'month_id')} - {peer_opening_rule('arr', settings)}"
    }
