"""Contracted ARR bridge, based on signed contract terms rather than billed revenue."""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.dates import month_diff
from revspan.functions.money import from_cents
from revspan.operators.bridge import build_bridge_rows, aggregate_published_bridge
from revspan.operators.core import from_scaled_volume, to_scaled_volume
from revspan.plans.model import RevenueModel
from revspan.settings import ModelSettings
from revspan.sources.inputs import read_input
from revspan.sources.mapping import ColumnMapping
from revspan.sources.warehouse import Warehouse
from revspan.subscriptions.schedule import (
    INSTALMENT,
    quarantine_invalid,
    valid_contract_terms,
)

CONTRACT_MAPPING = ColumnMapping.of(
    [
        ("customer_name", "customer_level_1", "customer"),
        ("revenue_type", "revenue_type", None),
        ("service_line", "product_level_1", "product"),
        ("subservice", "product_level_2", "product"),
        ("month", "month", None),
        ("revenue", "revenue", None),
    ]
)
CONTRACT_SETTINGS = ModelSettings(mrr_column="instalment", volume_column="month_share")


def _share(total: str, part: str, whole: str) -> str:
    """Return SQL for ``total * part / whole``, rounded half away from zero.

    Dividing first avoids BIGINT overflow without expensive decimal arithmetic.
    """
    remainder_share = f"(2L * ({total} % {whole}) * {part} + IF({total} < 0, -{whole}, {whole})) div (2L * {whole})"
    return f"({total} div {whole} * {part} + {remainder_share})"


def recognized_revenue_lines(subscriptions: DataFrame) -> DataFrame:
    """Return one line per valid contract and calendar month that overlaps its term.

    ``revenue`` is the contract value prorated by day, ``instalment`` is the amount due that month, and
    ``month_share`` is the fraction of the month covered. Prorated values are rounded half away from zero.
    """
    contract_months = valid_contract_terms(subscriptions).selectExpr(
        "*",
        "datediff(end_date, start_date) + 1 AS term_days",
        f"explode(sequence(1, {month_diff('start_date', 'end_date')} + 1)) AS instalment_no",
    )
    with_month = contract_months.selectExpr(
        "*", "add_months(trunc(start_date, 'MM'), instalment_no - 1) AS month"
    )
    days_expr = "datediff(least(end_date, last_day(month)), greatest(start_date, month)) + 1 AS days"
    return with_month.selectExpr(
        "*", days_expr, "day(last_day(month)) AS month_days"
    ).selectExpr(
        "customer_name",
        "service_line",
        "subservice",
        "'Recurring' AS revenue_type",
        "month",
        f"{from_cents(_share('cents', 'days', 'term_days'))} AS revenue",
        f"{from_cents(f'IF(instalment_no <= term_months, {INSTALMENT}, 0)')} AS instalment",
        f"{from_scaled_volume(_share('10000', 'days', 'month_days'), CONTRACT_SETTINGS)} AS month_share",
    )


def contracted_arr_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the contracted ARR bridge, including future months, and return its totals per product family."""
    subscriptions = read_input(spark, data_dir, "subscriptions")
    warehouse = Warehouse(spark, output)
    quarantine_invalid(subscriptions, warehouse)
    model = RevenueModel.from_source(
        recognized_revenue_lines(subscriptions), CONTRACT_MAPPING, CONTRACT_SETTINGS
    )
    table = warehouse.table("reporting", "contracted_bridge").replace(
        build_bridge_rows(model.movements(), "product_level_1")
    )
    volume_expr = from_scaled_volume(
        f"sum({to_scaled_volume('volume', CONTRACT_SETTINGS)})", CONTRACT_SETTINGS
    )
    return aggregate_published_bridge(
        table.read(), ["product_level_1"], volume=volume_expr
    )
