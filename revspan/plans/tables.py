"""Jobs that refresh a single model table directly from the billing lines.

Each job computes only what its table needs, overwrites the table in its layer under
``output`` and returns the stored data. ``build.full_build`` writes all tables at once.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.functions.billing import is_recurring
from revspan.functions.keys import hash_key
from revspan.operators import contracts, star
from revspan.operators.bridge import unpivot_to_waterfall
from revspan.operators.core import (
    DIMENSION_KEYS,
    HAS_REVENUE,
    build_core_rows,
    map_lines,
    build_month_spine,
    unpack_dimensions,
    get_valid_lines,
    aggregate_year_totals,
)
from revspan.operators.relational import aggregate
from revspan.plans.build import quarantine_invalid_months
from revspan.plans.model import billing_model
from revspan.plans.stored import model_table, refresh_views
from revspan.settings import DEFAULT_SETTINGS, ModelSettings
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.mapping import STANDARD_MAPPING
from revspan.sources.splits import small_splits
from revspan.sources.warehouse import Warehouse


def _publish(
    df: DataFrame,
    table_name: str,
    output: str | None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    warehouse = Warehouse(df.sparkSession, output)
    table = model_table(warehouse, table_name)
    with small_splits(warehouse.spark):
        table.replace(df, mapping=STANDARD_MAPPING.entries, settings=asdict(settings))
    refresh_views(warehouse, [table_name])
    return table.read()


def _build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_month_spine(get_valid_lines(read_billing_lines(spark, data_dir)))


def _build_dimension(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Build a dimension table, reading only the group's source columns and deduplicating before hashing."""
    columns = STANDARD_MAPPING.group(group)
    distinct_df = (
        get_valid_lines(read_billing_lines(spark, data_dir))
        .selectExpr(*columns)
        .distinct()
    )
    return distinct_df.selectExpr(f"{hash_key(columns)} AS {group}_key", *columns)


def _build_paid_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holding's first and last paid month from recurring year totals, without hashing or exploding."""
    recurring_lines = map_lines(read_billing_lines(spark, data_dir)).filter(
        f"{HAS_REVENUE} AND {is_recurring('revenue_type')}"
    )
    paid_months = ", ".join(
        f"IF(cents[{offset}] != 0, january + {offset}, NULL)" for offset in range(12)
    )
    year_totals = aggregate_year_totals(recurring_lines).selectExpr(
        *unpack_dimensions(STANDARD_MAPPING), "january", "cents"
    )
    bounds = (
        f"min(least({paid_months})) AS first_paid",
        f"max(greatest({paid_months})) AS last_paid",
    )
    with small_splits(spark):
        return materialize(
            aggregate(year_totals, STANDARD_MAPPING.levels, *bounds).filter(
                "first_paid IS NOT NULL"
            )
        )


def core_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue, MRR and volume by dimensions and month, and quarantine lines without a valid month."""
    source = read_billing_lines(spark, data_dir)
    warehouse = Warehouse(spark, output)
    core_df = build_core_rows(source)
    stored_df, _ = run_concurrently(
        spark,
        [
            lambda: _publish(core_df, "core_revenue", warehouse.location),
            lambda: quarantine_invalid_months(source, STANDARD_MAPPING, warehouse),
        ],
    )
    return stored_df


def core_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the month spine, from the first billed month through twelve months after the last."""
    return _publish(_build_calendar(spark, data_dir), "core_calendar", output)


def dim_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the calendar dimension: each reported month with its year, month number, quarter and labels."""
    return _publish(
        star.calendar_dimension(_build_calendar(spark, data_dir)),
        "dim_calendar",
        output,
    )


def dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each billed combination of customer attributes with its surrogate key."""
    return _publish(
        _build_dimension(spark, data_dir, "customer"), "dim_customer", output
    )


def dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each billed product with its surrogate key."""
    return _publish(_build_dimension(spark, data_dir, "product"), "dim_product", output)


def dim_other(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each billing company with its surrogate key."""
    return _publish(_build_dimension(spark, data_dir, "other"), "dim_other", output)


def fact_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema's fact table of keys and measures."""
    return _publish(
        star.facts(build_core_rows(read_billing_lines(spark, data_dir))),
        "fact_revenue",
        output,
    )


def customer_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's join, end and churn month, based on recurring revenue."""
    df = contracts.build_customer_contracts(
        _build_paid_spans(spark, data_dir), STANDARD_MAPPING
    )
    return _publish(df, "customer_contract", output)


def customer_product_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the start, end and churn month for each customer and product with recurring revenue."""
    df = contracts.build_product_contracts(
        _build_paid_spans(spark, data_dir), STANDARD_MAPPING
    )
    return _publish(df, "customer_product_contract", output)


def monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a gap-filled monthly series of MRR, ARR and volume for each segment."""
    return _publish(
        billing_model(spark, data_dir).monthly_revenue(), "monthly_revenue", output
    )


def period_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each segment's ARR compared with one, three and twelve months earlier and the last fiscal year end."""
    return _publish(
        billing_model(spark, data_dir).period_revenue(), "period_revenue", output
    )


def customer_lifecycle_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write new, churned and existing customer flags for each segment month."""
    return _publish(
        billing_model(spark, data_dir).customer_lifecycle_events(),
        "customer_lifecycle_events",
        output,
    )


def customer_product_lifecycle_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write retained and churned product flags for each segment month of an existing customer."""
    df = billing_model(spark, data_dir).customer_product_lifecycle_events()
    return _publish(df, "customer_product_lifecycle_events", output)


def customer_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next months with ARR per customer month. This intermediate table is not stored."""
    return billing_model(spark, data_dir).customer_gap_months()


def customer_product_revenue_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cross-sell, upsell, downsell, pause, reactivation and winback flags for each segment month."""
    df = billing_model(spark, data_dir).customer_product_revenue_events()
    return _publish(df, "customer_product_revenue_events", output)


def delta_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ten signed ARR movements per segment month for each of the four period types."""
    return _publish(
        billing_model(spark, data_dir).delta_revenue(), "delta_revenue", output
    )


def rpt_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue per segment month with customer lifetime value to date."""
    return _publish(billing_model(spark, data_dir).rpt_revenue(), "rpt_revenue", output)


def rpt_revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the bridge from opening to closing ARR for every segment, month and period type."""
    df = (
        billing_model(spark, data_dir, settings)
        .carrying(*DIMENSION_KEYS)
        .rpt_revenue_bridge()
    )
    return _publish(df, "rpt_revenue_bridge", output, settings)


def price_volume_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bridge with upsell and downsell split into price and volume effects."""
    return rpt_revenue_bridge(spark, data_dir, output, ModelSettings(price_volume=True))


def rpt_waterfall(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bridge unpivoted to KPI name and value rows, for waterfall charts."""
    return _publish(
        unpivot_to_waterfall(billing_model(spark, data_dir).rpt_revenue_bridge()),
        "rpt_waterfall",
        output,
    )
