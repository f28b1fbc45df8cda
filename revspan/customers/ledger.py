"""ARR history with one row per customer, used as the base for customer analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.dates import month_id, month_range
from revspan.functions.money import to_cents
from revspan.operators.core import get_valid_lines
from revspan.operators.relational import aggregate
from revspan.operators.series import (
    filter_month_ids,
    explode_nonzero_months,
    aggregate_to_series,
    value_at,
)
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines


def arr_at(month: str) -> str:
    """Build an expression for a ledger customer's ARR in the given month, in cents."""
    return value_at("arr_series", month)


def get_arr_lines(source: DataFrame) -> DataFrame:
    """Return valid billing lines with ``month_id`` and ``arr`` (in cents) added."""
    return get_valid_lines(source).selectExpr(
        "*", f"{month_id('month')} AS month_id", f"12 * {to_cents('mrr')} AS arr"
    )


@dataclass(frozen=True)
class CustomerLedger:
    """ARR history of the customers that were *active* (had positive ARR) in at least one month.

    Attributes:
        customers: ``customer_name``, ``arr_series``, the sorted ``active_months``, and
            ``first_active`` and ``last_active``.
        first_month: Id of the earliest billed month in the dataset.
        last_month: Id of the latest billed month; less than ``first_month`` if there is none.
    """

    customers: DataFrame
    first_month: int
    last_month: int

    @classmethod
    def from_source(cls, source: DataFrame) -> "CustomerLedger":
        """Build and checkpoint the ledger in a single scan of four billing columns."""
        histories = aggregate_to_series(get_arr_lines(source), ["customer_name"], "arr")
        histories = materialize(
            histories.selectExpr(
                "*", f"{filter_month_ids('arr_series', '> 0')} AS active_months"
            )
        )
        month_bounds = aggregate(
            histories, [], "nvl(min(first_month), 0)", "nvl(max(last_month), -1)"
        ).first()
        customers = histories.filter(
            "customer_name IS NOT NULL AND size(active_months) > 0"
        ).selectExpr(
            "*",
            "array_min(active_months) AS first_active",
            "array_max(active_months) AS last_active",
        )
        return cls(customers, *month_bounds)

    def months(self, end_month: str | None = None) -> DataFrame:
        """Explode to one row per customer and month, with ``month_id`` and ``arr``.

        Rows run from the first active month through ``last_month``, or ``end_month`` if earlier.
        """
        end_expr = (
            f"least({end_month}, {self.last_month})"
            if end_month
            else str(self.last_month)
        )
        months = self.customers.selectExpr(
            "*", f"explode({month_range('first_active', end_expr)}) AS month_id"
        )
        return months.selectExpr("*", f"{arr_at('month_id')} AS arr")

    def active_arr(self) -> DataFrame:
        """Return ``month_id`` and ``arr`` for each customer's active months."""
        return explode_nonzero_months(self.customers, "arr").filter("arr > 0")


def billing_ledger(spark: SparkSession, data_dir: str) -> CustomerLedger:
    """Build the customer ledger from the billing lines in ``data_dir``."""
    return CustomerLedger.from_source(read_billing_lines(spark, data_dir))
