"""Streams that recompute each affected customer, since a late line or credit note can change their history.

Each stream appends the batch's aggregates to its own core table, recomputes the batch's
customers from that table, and replaces their rows in the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revspan.functions.billing import is_recurring
from revspan.incremental.revenue_store import BY_CUSTOMER, CUSTOMER, RevenueStore
from revspan.operators.bridge import aggregate_bridge
from revspan.operators.contracts import build_customer_contracts_with_arr
from revspan.operators.core import merge_core_rows, build_core_rows
from revspan.plans.model import RevenueModel
from revspan.sources.folders import materialize
from revspan.sources.mapping import STANDARD_MAPPING
from revspan.sources.splits import small_splits
from revspan.sources.warehouse import Warehouse
from revspan.streaming.runner import is_batch_committed, read_stream, start

LIVE_CONTRACTS_TABLE = ("live", "customer_contract", BY_CUSTOMER)
LIVE_BRIDGE_TABLE = ("live", "customer_bridge", BY_CUSTOMER)


def start_contracts_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each customer's join, end and churn month and deletes fully credited customers."""
    core_table = warehouse.table("live", "customer_contract_core", BY_CUSTOMER)
    table = warehouse.table(*LIVE_CONTRACTS_TABLE)
    customer_keys = STANDARD_MAPPING.customer_levels

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_core = materialize(build_core_rows(batch_df))
        if not is_batch_committed(core_table, batch_id):
            core_table.append(batch_core, batch_id=batch_id)
        core = (
            merge_core_rows(core_table.lookup(batch_core, customer_keys))
            if table.exists()
            else batch_core
        )
        table.upsert(
            build_customer_contracts_with_arr(core, STANDARD_MAPPING).drop("join_arr"),
            customer_keys,
            removed=batch_core,
        )

    return start(
        lines.filter(is_recurring("is_recurring")),
        write_batch,
        warehouse,
        "customer_contract",
        every,
    )


def start_bridge_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each customer's month-on-month bridge, including earlier months."""
    store = RevenueStore(warehouse, "live", "customer_bridge")
    table = warehouse.table(*LIVE_BRIDGE_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_model = RevenueModel.from_source(batch_df)
        batch_core = batch_model.core
        if not is_batch_committed(store.sums, batch_id):
            store.add(batch_core, batch_id=batch_id)
        affected_customers, model = (
            store.affected_model(batch_core) if table.exists() else (None, batch_model)
        )
        bridge = model.carrying().per_customer(
            lambda movements: aggregate_bridge(movements, *CUSTOMER), ["lm"]
        )
        table.upsert(bridge.drop("period_type"), CUSTOMER, removed=affected_customers)

    return start(lines, write_batch, warehouse, "customer_bridge", every)


def stream_customer_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live customer contracts from the available billing lines and credit notes."""
    warehouse = Warehouse(spark, output)
    with small_splits(spark):
        start_contracts_stream(
            read_stream(spark, data_dir, "billing_lines"), warehouse
        ).awaitTermination()
    return warehouse.table(*LIVE_CONTRACTS_TABLE).read()


def stream_bridge_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live bridge per customer and month from the available billing lines."""
    warehouse = Warehouse(spark, output)
    with small_splits(spark):
        start_bridge_stream(
            read_stream(spark, data_dir, "billing_lines"), warehouse
        ).awaitTermination()
    return warehouse.table(*LIVE_BRIDGE_TABLE).read()
