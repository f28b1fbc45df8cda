"""Access to the model tables that a build has written to a warehouse."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.dates import month_id
from revspan.functions.money import from_cents, to_cents
from revspan.functions.text import identifier, literal
from revspan.operators import bridge, lifetime, price_volume
from revspan.operators.core import DIMENSION_KEYS, to_scaled_volume
from revspan.operators.peers import build_peer_series, with_peers
from revspan.operators.periods import stacked_period_columns
from revspan.operators.relational import aggregate, union_all
from revspan.operators.segments import grouping_ids
from revspan.operators.series import aggregate_to_series
from revspan.settings import ModelSettings
from revspan.sources.folders import materialize
from revspan.sources.inputs import create_small_dataframe
from revspan.sources.mapping import ColumnMapping
from revspan.sources.warehouse import StoredTable, Warehouse

# The layers and their tables, both in dependency order.
LAYERS = {
    "core": ("core_revenue", "core_calendar"),
    "datamart": (
        "dim_calendar",
        "dim_customer",
        "dim_product",
        "dim_other",
        "fact_revenue",
    ),
    "analysis": (
        "customer_contract",
        "customer_product_contract",
        "monthly_revenue",
        "period_revenue",
        "customer_lifecycle_events",
        "customer_product_lifecycle_events",
        "customer_product_revenue_events",
        "delta_revenue",
    ),
    "reporting": ("rpt_revenue", "rpt_revenue_bridge", "rpt_waterfall"),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# A table's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = ("mrr", "lm_delta_customer_new", "eop_arr", "kpi_value")
# Catalog table that lists a warehouse's view names and stores their prefix for later builds.
PUBLISHED_VIEWS = ("catalog", "views")


def model_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return the named model table from its warehouse layer."""
    return warehouse.table(LAYER_BY_TABLE[table_name], table_name)


def summarize_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of every stored model table, scanning each once."""
    return summarize_tables(
        warehouse.spark, lambda name: model_table(warehouse, name).read()
    )


def summarize_tables(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the row count and control total of every model table, loading each by name with ``read_table``."""
    tables_df = create_small_dataframe(
        spark, LAYER_BY_TABLE.items(), "table_name STRING, layer STRING"
    )
    amount_dfs = []
    for name in LAYER_BY_TABLE:
        df = read_table(name)
        control_column = next(
            (column for column in CONTROL_COLUMNS if column in df.columns), "NULL"
        )
        amount_dfs.append(
            df.selectExpr(
                f"'{name}' AS table_name", f"{to_cents(control_column)} AS amount"
            )
        )
    totals = aggregate(
        union_all(amount_dfs),
        ["table_name"],
        "count(*) AS rows",
        "sum(amount) AS amount",
    )
    return tables_df.join(totals, "table_name", "left").selectExpr(
        "table_name",
        "layer",
        "nvl(rows, 0) AS row_count",
        f"{from_cents('amount')} AS control_total",
    )


def view_name(prefix: str, table_name: str) -> str:
    """Return the schema-qualified view name for a model table."""
    return f"{identifier(prefix + LAYER_BY_TABLE[table_name])}.{table_name}"


def refresh_views(warehouse: Warehouse, table_names: Iterable[str]) -> list[str]:
    """If the warehouse is published, point these tables' views at the current data. Return the refreshed view names."""
    prefix = warehouse.table(*PUBLISHED_VIEWS).notes().get("prefix")
    views = []
    for name in table_names:
        if prefix is not None and (table := model_table(warehouse, name)).exists():
            # Use a separate, empty schema location so that dropping the schema cannot delete table data.
            schema_location = literal(
                f"{warehouse.location}/catalog/{LAYER_BY_TABLE[name]}"
            )
            schema = identifier(prefix + LAYER_BY_TABLE[name])
            view = view_name(prefix, name)
            table_path = identifier(table.single_folder())
            warehouse.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location}"
            )
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{table_path}"
            )
            views.append(view)
    return views


def register_views(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register a catalog schema per layer and a view per model table. Later builds refresh the views."""
    view_rows = ((name, view_name(prefix, name)) for name in LAYER_BY_TABLE)
    views_df = create_small_dataframe(
        warehouse.spark, view_rows, "table_name STRING, sql_name STRING"
    )
    warehouse.table(*PUBLISHED_VIEWS).replace(views_df, prefix=prefix)
    return refresh_views(warehouse, LAYER_BY_TABLE)


class StoredAnalysis:
    """Builds the reporting tables from a stored analysis layer, for reporting-only rebuilds."""

    def __init__(
        self, warehouse: Warehouse, mapping: ColumnMapping, settings: ModelSettings
    ) -> None:
        self.warehouse = warehouse
        self.mapping = mapping
        self.settings = settings

    def _read(self, table_name: str) -> DataFrame:
        return model_table(self.warehouse, table_name).read()

    @cached_property
    def _segments(self) -> DataFrame:
        """The stored monthly table, aggregated back to one row per segment."""
        months = self._read("monthly_revenue").selectExpr(
            "*",
            "monthly_revenue_key AS revenue_key",
            *grouping_ids(self.mapping),
            f"{month_id('month_roll')} AS month_id",
        )
        segment_keys = [
            "revenue_key",
            *DIMENSION_KEYS,
            "customer_level_1",
            "revenue_type",
            "peer_id",
        ]
        amounts = months.selectExpr(
            *segment_keys,
            "month_id",
            f"12 * {to_cents('mrr')} AS run_rate",
            f"{to_cents('arr')} AS arr",
            f"{to_scaled_volume('volume', self.settings)} AS volume",
        )
        series_df = aggregate_to_series(
            amounts, segment_keys, "run_rate", "arr", "volume"
        )
        return materialize(
            series_df.withColumnsRenamed(
                {"first_month": "first_reported", "last_month": "last_reported"}
            )
        )

    def rpt_revenue(self) -> DataFrame:
        """Build the revenue report from the stored monthly and contract tables."""
        segments = lifetime.with_lifetime(
            self._segments,
            lifetime.merge_customer_contracts(self._read("customer_contract")),
        )
        return lifetime.build_revenue_report(segments, self.settings)

    def rpt_revenue_bridge(self) -> DataFrame:
        """Build the revenue bridge from the stored delta and period tables."""
        movements = bridge.movements_from_tables(
            self._read("delta_revenue"), self._read("period_revenue")
        )
        if not self.settings.price_volume:
            return bridge.build_bridge_rows(movements)
        peers = build_peer_series(self._segments, self.settings, ["arr", "volume"])
        spans = self._segments.selectExpr(
            "revenue_key", "peer_id", "first_reported", "last_reported"
        )
        joined_df = movements.join(
            with_peers(spans, peers, self.settings), "revenue_key"
        )
        split_df = price_volume.with_price_volume_split(
            joined_df.selectExpr("*", *stacked_period_columns(self.settings)),
            self.settings,
        )
        return bridge.build_bridge_rows(split_df, *price_volume.SPLIT_COLUMNS)
