"""The five data quality tests. Each returns its failing rows, so an empty result is a pass."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.functions.billing import is_recurring
from revspan.functions.columns import prevent_filter_pushdown
from revspan.functions.dates import month_diff, month_id
from revspan.functions.money import as_money
from revspan.operators import star
from revspan.operators.bridge import (
    BRIDGE_AMOUNTS,
    movements_from_bridge,
    with_retention,
)
from revspan.operators.core import DIMENSION_KEYS
from revspan.operators.relational import (
    aggregate,
    join_lookup,
    convert_cents_to_money,
    build_measured_keys,
    sums,
    find_duplicate_rows,
)
from revspan.plans.build import build_all
from revspan.plans.model import RevenueModel, billing_model
from revspan.plans.stored import model_table
from revspan.settings import TAIL_MONTHS
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines, create_small_dataframe
from revspan.sources.mapping import DIMENSION_GROUPS, STANDARD_MAPPING
from revspan.sources.warehouse import Warehouse

TESTED_TABLES = (
    "core_revenue",
    "dim_customer",
    "dim_product",
    "dim_other",
    "monthly_revenue",
    "rpt_revenue_bridge",
)
_CUSTOMER_PRODUCT_KEYS = ("customer_key", "product_key")
_CUSTOMER_FAMILY_KEYS = ("customer_level_1", "product_level_1")
_BALANCE_GROUP_KEYS = (*_CUSTOMER_FAMILY_KEYS, "month_roll", "period_type")
_MONTH_PERIOD_STRUCT = "struct(month_roll, period_type)"

# Maps each group total reported by the balance test to the bridge column it sums.
_NET_AMOUNTS = {
    "net_bop": "bop_arr",
    "net_downsell": "downsell",
    "net_upsell": "upsell",
    "net_cross_sell": "cross_sell",
    "net_nrr": "nrr",
    "net_new_customer": "new_customer",
    "net_customer_churn": "customer_churn",
    "net_product_churn": "product_churn",
    "net_eop": "eop_arr",
}


def _month_bitmap_exprs(date_column: str) -> tuple[str, str]:
    """Encode months as bits in 64-bit words, so a segment's rows are pre-aggregated before the shuffle that counts them."""
    return (
        f"shiftright({month_id(date_column)}, 6) AS word",
        f"shiftleft(1L, {month_id(date_column)} & 63) AS bit",
    )


def surplus_records(core: DataFrame) -> DataFrame:
    """Return duplicate core rows per customer, product, month and revenue type, excluding the first (``rn`` >= 2)."""
    key_columns = [*_CUSTOMER_PRODUCT_KEYS, "month", "revenue_type"]
    detail_columns = ["revenue_key", "other_key", "revenue", "mrr", "volume"]
    duplicate_count_expr = "count(*) - nvl(bit_count(bit_or(bit)), 0) AS surplus"
    duplicate_counts = aggregate(
        core.selectExpr("*", *_month_bitmap_exprs("month")),
        [*_CUSTOMER_PRODUCT_KEYS, "revenue_type", "word"],
        duplicate_count_expr,
    )
    candidates = materialize(
        join_lookup(
            core.selectExpr(*key_columns, *detail_columns),
            duplicate_counts.filter("surplus > 0"),
            _CUSTOMER_PRODUCT_KEYS,
            "semi",
        )
    )
    return find_duplicate_rows(candidates, key_columns, detail_columns).selectExpr(
        *key_columns, "rn", *detail_columns
    )


def mrr_mismatches(
    core: DataFrame,
    monthly: DataFrame,
    dimensions: Sequence[DataFrame],
    by: Sequence[str],
) -> DataFrame:
    """Return the keys whose core MRR differs from their monthly MRR when joined to the three dimensions.

    Duplicate dimension keys cause that join to fan out. The fan-out is computed from
    row counts instead of generating the duplicated rows.
    """
    joined = aggregate(monthly, DIMENSION_KEYS, *sums("mrr"))
    for key, dimension in zip(DIMENSION_KEYS, dimensions, strict=True):
        duplicate_keys = aggregate(dimension, [key], f"count(*) AS {key}_rows").filter(
            f"{key}_rows > 1"
        )
        joined = join_lookup(joined, duplicate_keys, [key], "left")
    fanout_expr = " * ".join(f"nvl({key}_rows, 1)" for key in DIMENSION_KEYS)
    reported_mrr = aggregate(
        joined, by, f"{as_money(f'sum(mrr * ({fanout_expr}))')} AS monthly_revenue"
    )
    core_mrr = aggregate(core, by, f"{as_money('sum(mrr)')} AS revenue")
    return core_mrr.join(reported_mrr, list(by)).filter("revenue != monthly_revenue")


def incomplete_series(core: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return recurring customer-product pairs whose month count differs from their billed span plus ``TAIL_MONTHS``."""
    expected = aggregate(
        core.filter(f"revenue != 0 AND {is_recurring('revenue_type')}"),
        _CUSTOMER_PRODUCT_KEYS,
        "min(month) AS min_month",
        "max(month) AS max_month",
        f"bigint({month_diff('min(month)', 'max(month)')} + 1 + {TAIL_MONTHS}) AS expected_months",
    )
    month_bits = monthly.selectExpr(
        *_CUSTOMER_PRODUCT_KEYS, *_month_bitmap_exprs("month_roll")
    )
    month_counts = aggregate(
        month_bits,
        [*_CUSTOMER_PRODUCT_KEYS, "word"],
        "bit_count(bit_or(bit)) AS actual_month",
    )
    actual = aggregate(month_counts, _CUSTOMER_PRODUCT_KEYS, *sums("actual_month"))
    return expected.join(actual, list(_CUSTOMER_PRODUCT_KEYS)).filter(
        "expected_months != actual_month"
    )


def _find_unbalanced_movements(movements: DataFrame) -> DataFrame:
    """Return the few rows whose movements do not reconcile to closing ARR, with the difference as ``gap``."""
    gap_expr = f"{prevent_filter_pushdown('nrr + new_customer - eop_arr')} AS gap"
    return with_retention(movements).selectExpr("*", gap_expr).filter("gap != 0")


def _find_unbalanced_periods(unbalanced_movements: DataFrame) -> DataFrame:
    """Collect the (month, period type) pairs with a nonzero net gap into ``cells``, per customer and product family."""
    unbalanced_groups = aggregate(
        unbalanced_movements, _BALANCE_GROUP_KEYS, *sums("gap")
    ).filter("gap != 0")
    return aggregate(
        unbalanced_groups,
        _CUSTOMER_FAMILY_KEYS,
        f"collect_list({_MONTH_PERIOD_STRUCT}) AS cells",
    )


def _filter_unbalanced_groups(movements: DataFrame) -> DataFrame:
    """Return the rows of groups listed in the ``cells`` column that remain unbalanced after rounding to whole units."""
    flagged_movements = with_retention(
        movements.filter(f"array_contains(cells, {_MONTH_PERIOD_STRUCT})")
    )
    candidates = materialize(
        flagged_movements.selectExpr(
            "revenue_key", "customer_key", *_BALANCE_GROUP_KEYS, *BRIDGE_AMOUNTS
        )
    )
    sum_exprs = (f"sum({amount}) AS {name}" for name, amount in _NET_AMOUNTS.items())
    totals = aggregate(candidates, _BALANCE_GROUP_KEYS, *sum_exprs)
    failing_groups = totals.filter(
        "round(net_nrr + net_new_customer, -2) != round(net_eop, -2)"
    )
    return convert_cents_to_money(
        join_lookup(candidates, failing_groups, _BALANCE_GROUP_KEYS),
        [*BRIDGE_AMOUNTS, *_NET_AMOUNTS],
    )


def find_unbalanced_rows(model: RevenueModel) -> DataFrame:
    """Return the bridge rows of each customer, product family, month and period that does not reconcile to closing ARR.

    Both sides are compared in whole currency units. Full totals are computed only for
    the few groups with a nonzero net gap. The movements are read twice.
    """
    return _filter_unbalanced_groups(
        model.movements_with(
            _find_unbalanced_periods(_find_unbalanced_movements(model.movements())),
            _CUSTOMER_FAMILY_KEYS,
        )
    )


def unbalanced_stored_rows(bridge: DataFrame, monthly: DataFrame) -> DataFrame:
    """Run the ``find_unbalanced_rows`` check on a published bridge, shuffling it at most once (by segment) with no sort."""
    movements = movements_from_bridge(bridge)
    family_lookup = materialize(
        monthly.selectExpr(
            "monthly_revenue_key AS revenue_key", *_CUSTOMER_FAMILY_KEYS
        ).distinct()
    )
    unbalanced_periods = _find_unbalanced_periods(
        _find_unbalanced_movements(movements).join(family_lookup, "revenue_key")
    )
    segments = materialize(
        join_lookup(family_lookup, unbalanced_periods, _CUSTOMER_FAMILY_KEYS)
    )
    keys = build_measured_keys(segments, ["revenue_key"])
    if keys.is_broadcast:
        movements = movements.join(keys.rows, "revenue_key", "semi")
    return _filter_unbalanced_groups(
        movements.join(segments.hint("shuffle_hash"), "revenue_key")
    )


def run_data_tests(warehouse: Warehouse) -> DataFrame:
    """Test the stored tables, overwrite each test's table of failing rows, and report which tests pass."""
    core, *dimensions, monthly, bridge = (
        model_table(warehouse, name).read() for name in TESTED_TABLES
    )
    tests = {
        "check_bridge_balance": partial(unbalanced_stored_rows, bridge, monthly),
        "check_unique_record": partial(surplus_records, core),
        "check_customer_granularity": partial(
            mrr_mismatches, core, monthly, dimensions, ["customer_key"]
        ),
        "check_product_granularity": partial(
            mrr_mismatches, core, monthly, dimensions, _CUSTOMER_PRODUCT_KEYS
        ),
        "check_missing_months": partial(incomplete_series, core, monthly),
    }

    def run_test(name: str, test: Callable[[], DataFrame]) -> tuple[str, int, bool]:
        failure_count = warehouse.table("quality", name).replace(test()).read().count()
        return name, failure_count, failure_count == 0

    results = run_concurrently(
        warehouse.spark, (partial(run_test, name, test) for name, test in tests.items())
    )
    return create_small_dataframe(
        warehouse.spark,
        results,
        "check_name STRING, failing_rows BIGINT, passed BOOLEAN",
    )


def _core_and_monthly(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    model = billing_model(spark, data_dir)
    return model.core, model.monthly_revenue()


def _check_granularity(
    spark: SparkSession, data_dir: str, by: Sequence[str]
) -> DataFrame:
    core, monthly = _core_and_monthly(spark, data_dir)
    return mrr_mismatches(
        core,
        monthly,
        [star.dimension(core, STANDARD_MAPPING, group) for group in DIMENSION_GROUPS],
        by,
    )


def check_unique_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate revenue records for the same customer, product, month and revenue type."""
    return surplus_records(billing_model(spark, data_dir).core)


def check_customer_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose MRR would be misstated in a report on the star schema."""
    return _check_granularity(spark, data_dir, ["customer_key"])


def check_product_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer-product pairs whose MRR would be misstated in a report on the star schema."""
    return _check_granularity(spark, data_dir, _CUSTOMER_PRODUCT_KEYS)


def check_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recurring customer-product pairs with too few or too many monthly rows."""
    return incomplete_series(*_core_and_monthly(spark, data_dir))


def check_bridge_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bridge rows of customer and product family groups that do not reconcile."""
    return find_unbalanced_rows(
        billing_model(spark, data_dir)
        .carrying("customer_key", *_CUSTOMER_FAMILY_KEYS)
        .share_context()
    )


def data_test_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build any tested tables that are missing or stale in ``output``, then run all five tests."""
    warehouse = Warehouse(spark, output)
    build_all(
        read_billing_lines(spark, data_dir),
        STANDARD_MAPPING,
        warehouse,
        tables=TESTED_TABLES,
    )
    return run_data_tests(warehouse)
