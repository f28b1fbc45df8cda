"""Audits that explain why billing data is excluded from the bridge or distorts it."""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.billing import is_recurring, line_status
from revspan.functions.dates import month_start
from revspan.functions.keys import binary_hash_key, hash_key
from revspan.functions.money import from_cents, cents_to_money_columns, to_cents
from revspan.functions.text import ascii_lower, identifier, literal
from revspan.operators.contracts import build_customer_contracts_with_arr
from revspan.operators.core import (
    build_core_rows,
    get_key_dimensions,
    map_lines,
    get_valid_lines,
)
from revspan.operators.relational import aggregate, join_lookup, join_many_to_many, sums
from revspan.operators.series import explode_nonzero_months
from revspan.plans.model import RevenueModel, billing_model
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines, create_small_dataframe
from revspan.sources.mapping import STANDARD_MAPPING, ColumnMapping

# A spike is MRR above SPIKE_FACTOR times the median, for segments with at least SPIKE_MIN_MONTHS billed months.
SPIKE_FACTOR = 10
SPIKE_MIN_MONTHS = 6


def find_key_collisions(
    lines: DataFrame, mapping: ColumnMapping = STANDARD_MAPPING
) -> DataFrame:
    """Find hash keys shared by multiple dimension value combinations (``variants``) in valid lines or core rows.

    ``overcounted_mrr`` is the extra MRR that join fan-out on the key would produce.
    ``blanks_only`` is true if treating nulls as empty strings would resolve the collision.
    """
    yearly_totals = aggregate(
        lines,
        [*mapping.dimensions, "year(month)"],
        "bit_count(bit_or(shiftleft(1, month(month)))) AS fact_rows",
        f"sum({to_cents('mrr')}) AS mrr",
    )
    stack_args = ", ".join(
        f"'{key}', array({', '.join(columns)})"
        for key, columns in get_key_dimensions(mapping).items()
    )
    unpivoted = yearly_totals.selectExpr(
        f"stack(4, {stack_args}) AS (key_name, parts)", "fact_rows", "mrr"
    )
    key_columns = ["key_name", "key_value"]
    variants = aggregate(
        unpivoted, ["key_name", "parts"], *sums("fact_rows", "mrr")
    ).selectExpr(
        "*",
        "md5(array_join(parts, '')) AS key_value",
        "transform(parts, part -> coalesce(part, '')) AS filled",
    )
    totals = aggregate(
        variants.repartition(*key_columns),
        key_columns,
        "count(*) AS variants",
        "count(DISTINCT filled) = 1 AS blanks_only",
        *sums("fact_rows", "mrr"),
    )
    return totals.filter("variants > 1").selectExpr(
        *key_columns,
        "variants",
        "fact_rows",
        *cents_to_money_columns("mrr"),
        f"{from_cents('mrr * (variants - 1)')} AS overcounted_mrr",
        "blanks_only",
    )


def summarize_line_outcomes(source: DataFrame) -> DataFrame:
    """Aggregate lines and revenue by month and outcome (``fate``): ``in_bridge`` or the first exclusion reason."""
    dimensions = STANDARD_MAPPING.dimensions
    status_expr = f"{line_status('revenue', 'month')} AS status"
    exclusion_reason_expr = f"CASE WHEN status != 'ok' THEN status WHEN NOT {is_recurring('revenue_type')} THEN 'not_recurring' END"
    lines = map_lines(source, keep=("line_id",)).selectExpr("*", status_expr)
    core = aggregate(
        lines,
        [
            f"{hash_key(dimensions)} AS revenue_key",
            binary_hash_key(dimensions),
            "month",
            f"{exclusion_reason_expr} AS own_fate",
        ],
        "count(*) AS volume",
        "count(DISTINCT line_id) AS distinct_lines",
        f"nvl(sum({to_cents('revenue')}), 0) AS cents",
    )
    bridge_keys = RevenueModel.from_source(source).contracted.selectExpr(
        "revenue_key", "true AS bridged"
    )
    outcome_expr = """CASE
        WHEN own_fate IS NOT NULL THEN own_fate
        WHEN cents = 0 THEN 'nets_to_zero'
        WHEN bridged THEN 'in_bridge'
        ELSE 'not_matched' END AS fate"""
    # Rows with the same line_id are duplicates and fall in the same group, so distinct counts are additive.
    return aggregate(
        join_lookup(core, bridge_keys, ["revenue_key"], "left"),
        ["month", outcome_expr],
        "sum(volume) AS lines",
        "sum(volume - distinct_lines) AS repeated_lines",
        f"{from_cents('sum(cents)')} AS revenue",
    )


def profile_text_columns(source: DataFrame) -> DataFrame:
    """Profile all string columns in a single scan: nulls, blanks, spelling variants and the most frequent value."""
    string_columns = [
        name for name, data_type in source.dtypes if data_type == "string"
    ]
    unpivoted = source.selectExpr(
        f"posexplode(array({', '.join(map(identifier, string_columns))})) AS (position, value)"
    )
    zero_counts = create_small_dataframe(
        source.sparkSession,
        [(i, None, 0) for i in range(len(string_columns))],
        "position INT, value STRING, rows BIGINT",
    )
    value_counts = aggregate(
        unpivoted, ["position", "value"], "count(*) AS rows"
    ).unionByName(zero_counts)
    column_stats = aggregate(
        value_counts,
        ["position"],
        "sum(IF(value IS NULL, rows, 0)) AS null_count",
        "sum(IF(value = '', rows, 0)) AS empty_count",
        "sum(IF(value != trim(value), rows, 0)) AS padded_count",
        "count(value) AS distinct_values",
        f"count(DISTINCT {ascii_lower('trim(value)')}) AS distinct_folded",
        "max(length(value)) AS max_length",
        "min(IF(value IS NULL, NULL, struct(-rows AS rarity, value))) AS top",
    )
    return column_stats.selectExpr(
        f"array({', '.join(map(literal, string_columns))})[position] AS column_name",
        *column_stats.columns[1:-1],
        "top.value AS top_value",
        "nvl(-top.rarity, 0) AS top_count",
    )


def find_reclassifications(
    core: DataFrame, mapping: ColumnMapping = STANDARD_MAPPING
) -> DataFrame:
    """Find contracts that churn in the same month that another contract starts for the same ``customer_level_1``."""
    levels = [name for name in mapping.customer_levels if name != "customer_level_1"]
    contracts = materialize(
        build_customer_contracts_with_arr(core, mapping).filter(
            "customer_level_1 IS NOT NULL"
        )
    )
    levels_struct = f"struct({', '.join(levels)})"
    churned_contracts = contracts.selectExpr(
        "customer_level_1",
        "customer_churn_month AS month",
        f"{levels_struct} AS old",
        "end_arr",
    )
    new_contracts = contracts.selectExpr(
        "customer_level_1",
        "customer_join_month AS month",
        f"{levels_struct} AS new",
        "join_arr",
    )
    changed_level_args = "".join(
        f", IF(old.{name} <=> new.{name}, NULL, '{name.removeprefix('customer_level_')}')"
        for name in levels
    )
    return join_many_to_many(
        churned_contracts, new_contracts, ["customer_level_1", "month"], salt_by="old"
    ).selectExpr(
        "customer_level_1",
        "month",
        f"concat_ws(','{changed_level_args}) AS changed_levels",
        "end_arr AS arr_before",
        "join_arr AS arr_after",
    )


def find_mrr_spikes(model: RevenueModel) -> DataFrame:
    """Find months where a segment's MRR far exceeds its median, computed from its series array without a shuffle."""
    billed_amounts = model.segments.selectExpr(
        "*",
        "sort_array(filter(run_rate_series.amounts, amount -> amount > 0)) AS amounts",
    )
    segment_stats = billed_amounts.filter(
        f"size(amounts) >= {SPIKE_MIN_MONTHS}"
    ).selectExpr(
        "revenue_key",
        "customer_level_1",
        "bigint(size(amounts)) AS billed_months",
        "get(amounts, int((size(amounts) - 1) / 2)) + get(amounts, int(size(amounts) / 2)) AS twice_median",
        "run_rate_series",
    )
    spikes = explode_nonzero_months(segment_stats, "run_rate").filter(
        f"2 * run_rate > {SPIKE_FACTOR} * twice_median"
    )
    return spikes.selectExpr(
        "revenue_key",
        f"{month_start('month_id')} AS month_roll",
        "customer_level_1",
        f"{from_cents('run_rate div 12')} AS mrr",
        "billed_months",
        "(twice_median div 12) / 200 AS median_mrr",
        "2 * run_rate / twice_median AS ratio",
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash keys shared by multiple dimension rows, and the MRR overcounted by joining on them."""
    return find_key_collisions(get_valid_lines(read_billing_lines(spark, data_dir)))


def source_to_bridge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all billing lines to the bridge, reporting how much is included and why the rest is excluded."""
    return summarize_line_outcomes(read_billing_lines(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the billing lines for nulls and spelling variants that split customers or drop them from the bridge."""
    return profile_text_columns(read_billing_lines(spark, data_dir))


def reclassified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false churn: customers that churn and rejoin in the same month because an attribute changed."""
    return find_reclassifications(build_core_rows(read_billing_lines(spark, data_dir)))


def mrr_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors, which would appear as a false upsell followed by a false downsell."""
    return find_mrr_spikes(billing_model(spark, data_dir))
