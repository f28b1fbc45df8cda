"""Build and store the tables of all four layers from a billing table and a column mapping."""

import hashlib
import json
from collections.abc import Collection
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from revspan import __version__
from revspan.concurrency import run_concurrently
from revspan.functions.keys import row_digest
from revspan.operators import star
from revspan.operators.bridge import unpivot_to_waterfall
from revspan.operators.core import (
    build_core_rows,
    build_month_spine,
    quarantine_reason,
    get_quarantined_lines,
)
from revspan.operators.relational import aggregate
from revspan.plans.model import RevenueModel
from revspan.plans.stored import (
    LAYER_BY_TABLE,
    LAYERS,
    StoredAnalysis,
    model_table,
    refresh_views,
    register_views,
    summarize_stored_tables,
)
from revspan.settings import DEFAULT_SETTINGS, ModelSettings
from revspan.sources.folders import Folder, materialize, scratch_folder
from revspan.sources.inputs import (
    input_path,
    read_billing_lines,
    read_source,
    create_small_dataframe,
    get_source_version,
)
from revspan.sources.mapping import (
    STANDARD_MAPPING,
    STANDARD_MAPPING_CSV,
    ColumnMapping,
    read_mapping,
)
from revspan.sources.mapping_rules import require_valid
from revspan.sources.splits import small_splits
from revspan.sources.warehouse import MissingTableError, StoredTable, Warehouse

# The joins for events and movements run concurrently with these tables, the last stage that does not need them.
# Their results cannot be reused on retry, so deferring them avoids wasted work if the build fails earlier.
_CONTEXT_SIBLING_TABLES = (
    "period_revenue",
    "customer_lifecycle_events",
    "customer_product_lifecycle_events",
)
# Tables within a stage are written concurrently and depend only on tables from earlier stages.
_BUILD_STAGES = (
    ("core_revenue",),
    ("core_calendar",),
    LAYERS["datamart"],
    ("monthly_revenue", "customer_contract", "customer_product_contract"),
    _CONTEXT_SIBLING_TABLES,
    ("customer_product_revenue_events", "delta_revenue"),
    ("rpt_revenue", "rpt_revenue_bridge"),
    ("rpt_waterfall",),
)
_QUARANTINE_TABLE = ("quarantine", "billing_lines")


def quarantine_invalid_months(
    source: DataFrame, mapping: ColumnMapping, warehouse: Warehouse
) -> None:
    """Quarantine the lines excluded from the core table because they have no valid month."""
    warehouse.table(*_QUARANTINE_TABLE).replace(get_quarantined_lines(source, mapping))


class _ModelBuilder:
    """Writes model tables in dependency order, each from tables that are already stored."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: DataFrame | None,
        mapping: ColumnMapping,
        settings: ModelSettings,
    ) -> None:
        self.warehouse = warehouse
        self.source = source
        self.mapping = mapping
        self.settings = settings

    def write(
        self, table_names: Collection[str], fingerprint: str | None = None
    ) -> None:
        metadata = {
            "fingerprint": fingerprint,
            "mapping": self.mapping.entries,
            "settings": asdict(self.settings),
        }
        for stage in _BUILD_STAGES:
            pending = [name for name in stage if name in table_names]
            tasks = [
                partial(
                    model_table(self.warehouse, name).replace,
                    self._rows(name),
                    **metadata,
                )
                for name in pending
            ]
            if stage == _CONTEXT_SIBLING_TABLES and "delta_revenue" in table_names:
                tasks.insert(0, self._model.share_context)
            with small_splits(self.warehouse.spark):
                run_concurrently(self.warehouse.spark, tasks)

    def _stored(self, name: str) -> DataFrame:
        return model_table(self.warehouse, name).read()

    @cached_property
    def _model(self) -> RevenueModel:
        return RevenueModel.from_revenue(
            self._stored("core_revenue"), self.mapping, self.settings
        )

    @property
    def _reports(self) -> RevenueModel | StoredAnalysis:
        """Use the model's segments for reports to avoid rejoining the stored monthly rows."""
        return self._model

    def _rows(self, name: str) -> DataFrame:
        match name:
            case "core_revenue":
                return build_core_rows(self.source, self.mapping, self.settings)
            case "core_calendar":
                return build_month_spine(self._stored("core_revenue"))
            case "dim_calendar":
                return star.calendar_dimension(self._stored("core_calendar"))
            case "dim_customer" | "dim_product" | "dim_other":
                return star.dimension(
                    self._stored("core_revenue"),
                    self.mapping,
                    name.removeprefix("dim_"),
                )
            case "fact_revenue":
                return star.facts(self._stored("core_revenue"))
            case "rpt_revenue" | "rpt_revenue_bridge":
                return getattr(self._reports, name)()
            case "rpt_waterfall":
                return unpivot_to_waterfall(self._stored("rpt_revenue_bridge"))
            case _:
                return getattr(self._model, name)()


class _LayerBuilder(_ModelBuilder):
    """Builds a single layer. Its reports must reflect the stored analysis layer."""

    @property
    def _reports(self) -> StoredAnalysis:
        return StoredAnalysis(self.warehouse, self.mapping, self.settings)


def _inspect(source: DataFrame, mapping: ColumnMapping) -> tuple[str, DataFrame]:
    """Return an order-independent digest of the source and the lines to quarantine, using a single scan.

    Valid lines are aggregated into one group, while invalid lines keep their values and are counted per partition.
    """
    flagged_df = source.selectExpr(
        "struct(*) AS line",
        f"{row_digest(source.dtypes)} AS digest",
        f"{quarantine_reason(source, mapping)} AS quarantine_reason",
    ).selectExpr(
        "*",
        "IF(quarantine_reason IS NULL, NULL, struct(line, spark_partition_id())) AS held",
    )
    grouped_df = materialize(
        aggregate(
            flagged_df,
            ["quarantine_reason", "held"],
            "count(*) AS lines",
            "sum(digest) AS digest",
        )
    )
    checksum_row = aggregate(grouped_df, [], "sum(lines)", "sum(digest)").first()
    exploded_df = grouped_df.filter("quarantine_reason IS NOT NULL").selectExpr(
        "*", "explode(sequence(1, lines))"
    )
    quarantined_df = exploded_df.selectExpr("held.line.*", "quarantine_reason")
    return str(tuple(checksum_row)), quarantined_df


def build_all(
    source: DataFrame,
    mapping: ColumnMapping,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
    *,
    tables: Collection[str] = tuple(LAYER_BY_TABLE),
    resume: bool = True,
    publish_as: str | None = None,
    source_version: str | None = None,
) -> list[str]:
    """Write the tables, all 18 by default, and return the names of those reused from an earlier run.

    An invalid mapping is rejected before anything is written. Each table is committed
    with a fingerprint of the source, mapping and settings, so rerunning an interrupted
    build reuses completed tables with a matching fingerprint and rebuilds the rest.
    ``tables`` must include its upstream dependencies. Passing ``source_version``, which must
    change whenever the source rows do, skips the scan that computes their digest.

    With ``publish_as``, the tables are registered as views in one catalog schema per layer,
    named with that prefix. Once published, a warehouse stays published on later builds.
    """
    require_valid(mapping, source)
    if source_version is None:
        source_version, quarantined_df = _inspect(source, mapping)
    else:
        quarantined_df = get_quarantined_lines(source, mapping)
    fingerprint_inputs = [
        __version__,
        source.dtypes,
        source_version,
        mapping.entries,
        asdict(settings),
    ]
    fingerprint = hashlib.sha256(json.dumps(fingerprint_inputs).encode()).hexdigest()

    def is_current(table: StoredTable) -> bool:
        return resume and table.notes().get("fingerprint") == fingerprint

    reused = [name for name in tables if is_current(model_table(warehouse, name))]
    tasks = [
        partial(
            _ModelBuilder(warehouse, source, mapping, settings).write,
            set(tables) - set(reused),
            fingerprint,
        )
    ]
    if "core_revenue" in tables and not is_current(
        quarantine_table := warehouse.table(*_QUARANTINE_TABLE)
    ):
        tasks.append(
            partial(quarantine_table.replace, quarantined_df, fingerprint=fingerprint)
        )
    run_concurrently(warehouse.spark, tasks)
    if publish_as is None:
        refresh_views(warehouse, tables)
    else:
        register_views(warehouse, publish_as)
    return reused


def build_from_source(
    source: str,
    mapping: ColumnMapping,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
    source_format: str | None = None,
    **options,
) -> list[str]:
    """Run ``build_all`` on a path or a catalog table name.

    Changes are detected from file names, sizes and modification times, so a resumed build whose
    core and quarantine tables are complete reads no billing lines.
    """
    # List files before reading, so a file that arrives in between triggers a rebuild instead of stale reuse.
    version = get_source_version(warehouse.spark, source, source_format)
    source_df = read_source(warehouse.spark, source, source_format)
    return build_all(
        source_df, mapping, warehouse, settings, source_version=version, **options
    )


def build_layer(
    warehouse: Warehouse,
    layer: str,
    source: DataFrame | None = None,
    mapping: ColumnMapping = STANDARD_MAPPING,
    **settings,
) -> list[str]:
    """Rebuild one layer's tables from the stored upstream layers and return their names.

    Only the core layer takes a ``source`` and a ``mapping``. The others use the mapping
    and settings stored with their upstream tables; keyword arguments override individual settings.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    if layer == "core":
        if source is None:
            raise ValueError("the core layer is built from a source table")
        require_valid(mapping, source)
        quarantine_invalid_months(source, mapping, warehouse)
    else:
        upstream = list(LAYER_BY_TABLE)[: list(LAYER_BY_TABLE).index(LAYERS[layer][0])]
        if missing := [
            name for name in upstream if not model_table(warehouse, name).exists()
        ]:
            raise MissingTableError(
                f"cannot build the {layer} layer without {', '.join(missing)}"
            )
        metadata = model_table(
            warehouse, "delta_revenue" if layer == "reporting" else "core_revenue"
        ).notes()
        mapping = ColumnMapping.of(metadata["mapping"])
        settings = metadata["settings"] | settings
    _LayerBuilder(warehouse, source, mapping, ModelSettings(**settings)).write(
        LAYERS[layer]
    )
    refresh_views(warehouse, LAYERS[layer])
    return list(LAYERS[layer])


def dry_run(
    source: DataFrame,
    mapping: ColumnMapping,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build every table from an empty copy of the source and list the stored columns with their types.

    Output goes to the warehouse's ``dry_run`` folder, so production tables are never overwritten.
    """
    require_valid(mapping, source)
    dry_run_warehouse = Warehouse(warehouse.spark, f"{warehouse.location}/dry_run")
    empty_df = (
        dry_run_warehouse.table("source", "billing_lines")
        .replace(source.limit(0))
        .read()
    )
    build_all(empty_df, mapping, dry_run_warehouse, settings, resume=False)
    columns_df = create_small_dataframe(
        warehouse.spark,
        (
            (name, *column)
            for name in LAYER_BY_TABLE
            for column in model_table(dry_run_warehouse, name).read().dtypes
        ),
        "table_name STRING, column_name STRING, data_type STRING",
    )
    report_df = columns_df.join(
        summarize_stored_tables(dry_run_warehouse), "table_name"
    )
    return report_df.selectExpr(
        "table_name", "column_name", "layer", "data_type", "row_count"
    )


def load_mapping(spark: SparkSession, mapping_file: str | None) -> ColumnMapping:
    """Read a mapping file. If none is given, first stage the standard mapping where the cluster can read it."""
    if mapping_file is None:
        mapping_file = Folder(spark, scratch_folder(spark)).create_text(
            "mapping.csv", STANDARD_MAPPING_CSV
        )
    return read_mapping(spark, mapping_file)


def full_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping_file: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and store the full model from the billing lines, and report each table's row count and control total."""
    warehouse = Warehouse(spark, output)
    build_from_source(
        input_path(data_dir, "billing_lines"),
        load_mapping(spark, mapping_file),
        warehouse,
        settings,
    )
    return summarize_stored_tables(warehouse)


def empty_source_dry_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping_file: str | None = None,
) -> DataFrame:
    """Validate a mapping without reading any billing lines, and report the schemas a build would write."""
    return dry_run(
        read_billing_lines(spark, data_dir),
        load_mapping(spark, mapping_file),
        Warehouse(spark, output),
    )
