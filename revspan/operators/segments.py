"""Operators for segments, stored as one row each with their monthly amounts in series.

The model joins and aggregates at this grain and explodes to months only in its final,
shuffle-free step. The dense monthly rows, which far outnumber the billing lines, are
therefore never sorted or shuffled.
"""

from pyspark.sql import DataFrame

from revspan.functions.billing import is_recurring
from revspan.functions.columns import all_not_null
from revspan.functions.dates import fiscal_position, month_start
from revspan.functions.keys import binary_hash_key, hash_key
from revspan.operators.core import from_scaled_volume, key_columns, unpack_dimensions
from revspan.operators.relational import aggregate, join_lookup
from revspan.operators.series import (
    series_month_ids,
    filter_month_ids,
    series_from_years,
    sum_between,
    value_at,
    with_amounts,
)
from revspan.settings import TAIL_MONTHS, ModelSettings
from revspan.sources.mapping import ColumnMapping


def build_segment_variants(
    yearly_df: DataFrame, mapping: ColumnMapping, settings: ModelSettings
) -> DataFrame:
    """Aggregate yearly totals into one row per distinct dimension combination that has revenue.

    Combinations whose ``revenue_key`` collides are variants of one segment. The one that sorts highest
    has ``leads`` set and represents the segment. ``run_rate_series`` (twelve times MRR, in cents)
    and ``volume_series`` cover all variants. ``first_paid`` and ``last_paid``, the first and last
    months with MRR, are computed per variant because contracts use exact dimension values.
    """
    dimension_exprs = [
        f"dimensions[{index}]" for index in range(len(mapping.dimensions))
    ]
    has_mrr_expr = (
        "true"
        if settings.supplies_mrr
        else is_recurring(dimension_exprs[mapping.dimensions.index("revenue_type")])
    )
    # A month whose lines net to zero counts as not billed.
    month_sources = {"billed": "cents"}
    mrr_expr = "amount"
    paid_col = "billed"
    is_primary_expr = "place = 0"
    if settings.mrr_column:
        # Separately supplied MRR can still be nonzero in such a month. It then counts only toward contracts.
        month_sources["paid"], mrr_expr, paid_col = "mrr", "mrr[at]", "paid"
        is_primary_expr = "dimensions <=> array_max(filter(years, year -> size(year.billed) > 0).dimensions)"
    year_months_expr = "sequence(january, january + 11)"
    billed_df = yearly_df.selectExpr("*", f"{has_mrr_expr} AS has_mrr").selectExpr(
        "dimensions",
        "has_mrr",
        "january",
        *(
            f"filter({year_months_expr}, (month, at) -> {amounts_col}[at] != 0) AS {name}"
            for name, amounts_col in month_sources.items()
        ),
        f"transform(cents, (amount, at) -> IF(has_mrr AND amount != 0, 12 * {mrr_expr}, 0)) AS run_rate",
        "zip_with(cents, volume, (amount, units) -> IF(amount != 0, units, 0)) AS volume",
    )
    keyed_df = billed_df.filter(
        " OR ".join(f"size({name}) > 0" for name in month_sources)
    ).selectExpr(
        f"{hash_key(dimension_exprs, settings.key_separator)} AS revenue_key",
        "struct(*) AS year",
    )
    variants_df = aggregate(
        keyed_df, ["revenue_key"], "collect_list(year) AS years"
    ).selectExpr(
        "*",
        "posexplode(sort_array(array_distinct(years.dimensions), false)) AS (place, dimensions)",
    )
    paid_months_expr = f"flatten(filter(years, year -> year.has_mrr AND year.dimensions = dimensions).{paid_col})"
    return variants_df.selectExpr(
        "revenue_key",
        *unpack_dimensions(mapping),
        f"{is_primary_expr} AS leads",
        f"array_min({paid_months_expr}) AS first_paid",
        f"array_max({paid_months_expr}) AS last_paid",
        "array_min(flatten(years.billed)) AS first_reported",
        f"array_max(flatten(years.billed)) + {TAIL_MONTHS} AS last_reported",
        *(
            f"{series_from_years('years', measure)} AS {measure}_series"
            for measure in ("run_rate", "volume")
        ),
    ).selectExpr("*", *key_columns(mapping, settings)[1:], *grouping_ids(mapping))


def grouping_ids(mapping: ColumnMapping) -> list[str]:
    """Return expressions for compact customer, product family, holding and peer ids, plus ``has_levels``."""
    return [
        f"{binary_hash_key(mapping.customer_levels)} AS buyer_id",
        f"{binary_hash_key(['customer_level_1', 'product_level_1'])} AS family_id",
        f"{binary_hash_key(mapping.levels)} AS holding_id",
        f"{binary_hash_key([*mapping.levels, 'revenue_type'])} AS peer_id",
        f"{all_not_null(mapping.levels)} AS has_levels",
    ]


def with_run_rate_arr(segments_df: DataFrame) -> DataFrame:
    """Add ``arr_series`` as twelve times MRR."""
    return segments_df.selectExpr("*", "run_rate_series AS arr_series")


def with_trailing_arr(segments_df: DataFrame) -> DataFrame:
    """Add ``arr_series`` and ``last_active`` when MRR is supplied for every revenue type.

    Recurring MRR is multiplied by twelve. Non-recurring MRR is summed over the trailing twelve
    months, up to the last month in which the customer paid anything for the product.
    """
    join_keys = ["customer_key", "product_key"]
    last_active_df = aggregate(
        segments_df,
        join_keys,
        f"max(array_max({filter_month_ids('run_rate_series', '!= 0')})) AS last_active",
    )
    trailing_sum_expr = f"IF(month <= last_active, {sum_between('run_rate_series', 'month - 11', 'month')} div 12, 0L)"
    trailing_series = with_amounts(
        "run_rate_series",
        f"transform({series_month_ids('run_rate_series', 12)}, month -> {trailing_sum_expr})",
    )
    arr_expr = f"IF({is_recurring('revenue_type')}, run_rate_series, {trailing_series}) AS arr_series"
    return join_lookup(segments_df, last_active_df, join_keys).selectExpr("*", arr_expr)


def explode_segment_months(
    segments_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Explode each segment to one row per month, from its first billed month through twelve months after its last.

    Adds ``month_id``, ``month_roll``, ``ytd_helper`` and the month's ``mrr``, ``arr``
    (both in cents) and ``volume``.
    """
    return segments_df.selectExpr(
        "*", "explode(sequence(first_reported, last_reported)) AS month_id"
    ).selectExpr(
        "*",
        f"{month_start('month_id')} AS month_roll",
        f"{fiscal_position('month_id', settings.fiscal_start_month)} AS ytd_helper",
        f"{value_at('run_rate_series', 'month_id')} div 12 AS mrr",
        f"{value_at('arr_series', 'month_id')} AS arr",
        f"{from_scaled_volume(value_at('volume_series', 'month_id'), settings)} AS volume",
    )
