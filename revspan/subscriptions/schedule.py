"""Monthly billing schedules for signed contracts, and reconciliation against actual billing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.concurrency import run_concurrently
from revspan.functions.columns import prevent_filter_pushdown
from revspan.functions.dates import month_diff, parse_month
from revspan.functions.money import from_cents, cents_to_money_columns, to_cents
from revspan.operators.relational import aggregate, sums
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines, read_input
from revspan.sources.warehouse import Warehouse

# The reason a contract cannot be billed, or null if it is valid.
CONTRACT_REJECT_REASON = """CASE
    WHEN start_date IS NULL THEN 'missing_start_date'
    WHEN end_date IS NULL THEN 'missing_end_date'
    WHEN contract_value IS NULL THEN 'missing_value'
    WHEN end_date < start_date THEN 'ends_before_start' END"""
# The amount due for instalment_no, in cents. The last instalment includes the remainder.
INSTALMENT = (
    "cents div term_months + IF(instalment_no = term_months, cents % term_months, 0)"
)


def valid_contract_terms(subscriptions: DataFrame) -> DataFrame:
    """Return the valid contracts with their value as ``cents`` and their instalment count as ``term_months``."""
    month_span = month_diff("start_date", "end_date")
    return subscriptions.filter(f"{CONTRACT_REJECT_REASON} IS NULL").selectExpr(
        "*",
        f"{month_span} + IF(add_months(start_date, {month_span}) <= end_date, 1, 0) AS term_months",
        f"{to_cents('contract_value')} AS cents",
    )


def quarantine_invalid(subscriptions: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the invalid contracts and their rejection ``reason``."""
    invalid = subscriptions.selectExpr(
        "*", f"{CONTRACT_REJECT_REASON} AS reason"
    ).filter("reason IS NOT NULL")
    warehouse.table("quarantine", "subscriptions").replace(invalid)


def billing_schedule(subscriptions: DataFrame) -> DataFrame:
    """Return one row per valid contract and billing month.

    A contract is billed on each monthly anniversary of its start date. Instalments are equal amounts in
    whole cents, with the remainder added to the last, so they sum exactly to the contract value.
    """
    return (
        valid_contract_terms(subscriptions)
        .selectExpr("*", "explode(sequence(1, term_months)) AS instalment_no")
        .selectExpr(
            "contract_id",
            "add_months(trunc(start_date, 'MM'), instalment_no - 1) AS month",
            "customer_name",
            "service_line",
            "subservice",
            "term_months",
            f"{from_cents(INSTALMENT)} AS revenue",
        )
    )


def find_billing_mismatches(lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the contract months where billing differs from the schedule, up to the latest billed month overall."""
    join_keys = ["contract_id", "month"]
    charges = lines.filter(
        "contract_id IS NOT NULL AND revenue IS NOT NULL"
    ).selectExpr(
        "line_id",
        "contract_id",
        f"{prevent_filter_pushdown(parse_month('month'))} AS month",
        f"{to_cents('revenue')} AS billed",
    )
    billed = materialize(
        aggregate(
            charges.filter("month IS NOT NULL").distinct(), join_keys, *sums("billed")
        )
    )
    due_instalments = billing_schedule(subscriptions).filter(
        F.expr("month") <= aggregate(billed, [], "max(month)").scalar()
    )
    expected = due_instalments.selectExpr(
        *join_keys, f"{to_cents('revenue')} AS expected"
    )
    with_difference = billed.join(expected, join_keys, "full").selectExpr(
        "*", "nvl(billed, 0) - nvl(expected, 0) AS difference"
    )
    status_expr = """CASE
        WHEN billed IS NULL THEN 'unbilled'
        WHEN expected IS NULL THEN 'uncontracted'
        WHEN difference > 0 THEN 'overbilled'
        ELSE 'underbilled' END AS status"""
    return with_difference.filter("difference != 0").selectExpr(
        *join_keys,
        *cents_to_money_columns("expected", "billed", "difference"),
        status_expr,
    )


def contract_month_spread(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write signed contracts as monthly rows in the model's input format, and quarantine invalid contracts."""
    subscriptions = read_input(spark, data_dir, "subscriptions")
    warehouse = Warehouse(spark, output)
    writes = [
        partial(
            warehouse.table("source", "contract_months").replace,
            billing_schedule(subscriptions),
        ),
        partial(quarantine_invalid, subscriptions, warehouse),
    ]
    return run_concurrently(spark, writes)[0].read()


def contract_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile contracted and billed revenue to find missing, incorrect and uncontracted charges."""
    return find_billing_mismatches(
        read_billing_lines(spark, data_dir),
        read_input(spark, data_dir, "subscriptions"),
    )
