"""Tests for building, resuming, rebuilding and validating a warehouse, mostly through the CLI."""

import shutil
from pathlib import Path

import pytest

from revspan.cli import main
from revspan.plain_sql import plain_sql
from revspan.plans.build import (
    build_all,
    build_from_source,
    build_layer,
    empty_source_dry_run,
)
from revspan.plans.catalog import catalog_publish
from revspan.plans.stored import (
    LAYER_BY_TABLE,
    LAYERS,
    model_table,
    summarize_stored_tables,
)
from revspan.quality.data_tests import check_unique_record
from revspan.settings import ModelSettings
from revspan.sources.inputs import input_path, read_billing_lines
from revspan.sources.mapping import (
    STANDARD_MAPPING,
    STANDARD_MAPPING_CSV,
    ColumnMapping,
    MappingError,
)
from revspan.sources.warehouse import MissingTableError, Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import make_change, append_input_file, line, lines
from tests.stopping import stopped_at


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    output = str(tmp_path_factory.mktemp("built"))
    assert (
        main(
            [
                "build",
                "--source",
                input_path(awkward_dir, "billing_lines"),
                "--output",
                output,
            ]
        )
        == 0
    )
    return Warehouse(spark, output)


@pytest.fixture
def warehouse(spark, built, tmp_path) -> Warehouse:
    """Return a copy of the fully built warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(built.location, tmp_path / "copy"))


def folders(warehouse: Warehouse) -> dict[str, list[str]]:
    return {
        name: model_table(warehouse, name).current_folders() for name in LAYER_BY_TABLE
    }


@pytest.mark.parametrize("name", LAYER_BY_TABLE)
def test_build_writes_every_table(built, awkward_dir, name):
    assert_matches_sql(model_table(built, name).read(), name, awkward_dir)


def test_lines_with_missing_or_invalid_month_are_quarantined(built, awkward_dir):
    expected = run_sql(
        f"SELECT line_id FROM billing_lines WHERE ({plain_sql('readable_month')}) IS NULL",
        awkward_dir,
    )
    quarantined = built.table("quarantine", "billing_lines").read().collect()
    assert sorted(row.line_id for row in quarantined) == sorted(
        expected["line_id"].to_pylist()
    )
    assert {row.quarantine_reason for row in quarantined} == {
        "missing_month",
        "unreadable_month",
    }


def test_interrupted_build_resumes_without_reusing_uncommitted_table(
    spark, awkward_dir, tmp_path
):
    source_df = read_billing_lines(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path)
    tables = ["core_revenue", "dim_product", "monthly_revenue"]
    with stopped_at("monthly_revenue", committed=False):
        build_all(source_df, STANDARD_MAPPING, warehouse, tables=tables)
    assert list(Path(tmp_path, "analysis", "monthly_revenue").glob("data-*/*.parquet"))
    assert (
        build_all(
            source_df.orderBy("revenue"), STANDARD_MAPPING, warehouse, tables=tables
        )
        == tables[:2]
    )
    assert_matches_sql(
        model_table(warehouse, "monthly_revenue").read(), "monthly_revenue", awkward_dir
    )


def test_tables_are_rebuilt_when_source_mapping_or_settings_change(
    spark, frame, tmp_path
):
    def run_build(rows, mapping=STANDARD_MAPPING, **settings):
        return build_all(
            frame(rows),
            mapping,
            Warehouse(spark, tmp_path),
            ModelSettings(**settings),
            tables=["core_revenue"],
        )

    billing_line = line("Acme", 1, customer_size=None)
    moved_null_line = billing_line | {"customer_size": "x", "customer_type": None}
    truncated_mapping = ColumnMapping(STANDARD_MAPPING.entries[:-1])
    assert [run_build([billing_line]), run_build([billing_line])] == [
        [],
        ["core_revenue"],
    ]
    assert not run_build([billing_line | {"line_id": -1}])
    assert not run_build([moved_null_line])
    assert not run_build([moved_null_line], truncated_mapping)
    assert not run_build([moved_null_line], truncated_mapping, fiscal_start_month=1)


def test_build_detects_changes_by_file_listing_and_recovers_interrupted_quarantine(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "revspan.plans.build._inspect", lambda *_: pytest.fail("the rows were digested")
    )
    source_path = input_path(tmp_path, "billing_lines")
    warehouse = Warehouse(spark, tmp_path / "out")

    def build_and_read_quarantine():
        reused = build_from_source(
            source_path, STANDARD_MAPPING, warehouse, tables=["core_revenue"]
        )
        return reused, sorted(
            row.line_id
            for row in warehouse.table("quarantine", "billing_lines").read().collect()
        )

    append_input_file(
        tmp_path,
        "billing_lines",
        [line("Acme", 1), line("Acme", 1) | {"line_id": -1, "month": None}],
    )
    with stopped_at("billing_lines", committed=False):
        build_and_read_quarantine()
    assert build_and_read_quarantine() == (["core_revenue"], [-1])
    append_input_file(
        tmp_path, "billing_lines", [line("Acme", 2) | {"line_id": -2, "month": "soon"}]
    )
    assert build_and_read_quarantine() == ([], [-2, -1])
    assert build_and_read_quarantine() == (["core_revenue"], [-2, -1])


@pytest.mark.parametrize("layer", ["datamart", "analysis", "reporting"])
def test_rebuild_replaces_only_target_layer(warehouse, awkward_dir, layer):
    before = folders(warehouse)
    assert main(["rebuild", layer, "--output", warehouse.location]) == 0
    assert (
        tuple(
            name for name, after in folders(warehouse).items() if after != before[name]
        )
        == LAYERS[layer]
    )
    for name in LAYERS[layer][-3:]:
        assert_matches_sql(model_table(warehouse, name).read(), name, awkward_dir)


def test_rebuild_adds_price_volume_split_to_existing_warehouse(warehouse, awkward_dir):
    assert (
        main(["rebuild", "reporting", "--price-volume", "--output", warehouse.location])
        == 0
    )
    assert_matches_sql(
        model_table(warehouse, "rpt_revenue_bridge").read(),
        "price_volume_bridge",
        awkward_dir,
    )


def test_rebuild_fails_before_writing_if_upstream_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="fact_revenue"):
        build_layer(Warehouse(spark, tmp_path), "analysis")
    assert not list(tmp_path.iterdir())


def test_invalid_mapping_is_rejected_before_writing(
    spark, awkward_dir, tmp_path, capsys
):
    mapping_file = tmp_path / "mapping.csv"
    mapping_file.write_text(STANDARD_MAPPING_CSV.replace("\nregion,", "\nsales_area,"))
    options = [
        "--source",
        input_path(awkward_dir, "billing_lines"),
        "--mapping",
        str(mapping_file),
    ]
    for command in ("build", "dry-run"):
        assert main([command, *options, "--output", str(tmp_path / "out")]) == 2
        assert (
            "unknown_source (sales_area -> customer_region)" in capsys.readouterr().err
        )
    assert not (tmp_path / "out").exists()


def test_extra_customer_levels_need_no_code_change(spark, built, awkward_dir, tmp_path):
    # The extra levels duplicate an already mapped level, so the customer grain is unchanged.
    extra_levels = [
        ("is_organic", f"customer_level_{level}", "customer") for level in range(10, 40)
    ]
    warehouse = Warehouse(spark, tmp_path)
    build_all(
        read_billing_lines(spark, awkward_dir),
        ColumnMapping.of([*STANDARD_MAPPING.entries, *extra_levels]),
        warehouse,
    )
    assert "customer_level_39" in model_table(warehouse, "delta_revenue").read().columns
    assert_same_rows(summarize_stored_tables(warehouse), summarize_stored_tables(built))


def test_mapping_error_names_missing_source_column(frame):
    with pytest.raises(MappingError, match="region"):
        STANDARD_MAPPING.source_columns(
            frame(lines("Acme", [1])).drop("region").columns
        )


def test_dry_run_reports_schemas_without_modifying_existing_tables(
    spark, warehouse, awkward_dir
):
    before = folders(warehouse)
    report = empty_source_dry_run(spark, awkward_dir, warehouse.location).collect()
    assert sorted(map(tuple, report)) == sorted(
        (name, column, layer, data_type, 0)
        for name, layer in LAYER_BY_TABLE.items()
        for column, data_type in model_table(warehouse, name).read().dtypes
    )
    assert folders(warehouse) == before
    assert main(["test", "--output", f"{warehouse.location}/dry_run"]) == 0


def test_reported_duplicates_map_to_separate_source_rows(spark, built, awkward_dir):
    dupes_df = check_unique_record(spark, awkward_dir)
    assert_matches_sql(
        dupes_df.selectExpr(*dupes_df.columns[:5]),
        "surplus_record_numbers",
        awkward_dir,
        at_least=1,
    )
    records_df = dupes_df.drop("rn")
    assert records_df.exceptAll(
        model_table(built, "core_revenue").read().selectExpr(*records_df.columns)
    ).isEmpty()


def test_rebuild_refreshes_catalog_and_preserves_unrelated_views(
    spark, warehouse, awkward_dir
):
    assert main(["register", "--output", warehouse.location, "--prefix", "arr_"]) == 0
    assert_matches_sql(
        spark.sql("SELECT * FROM arr_datamart.dim_product"), "dim_product", awkward_dir
    )
    spark.sql("CREATE VIEW arr_reporting.an_analysts_own AS SELECT 1 AS one")
    assert (
        main(["rebuild", "reporting", "--price-volume", "--output", warehouse.location])
        == 0
    )
    assert_matches_sql(
        spark.table("arr_reporting.rpt_revenue_bridge"),
        "price_volume_bridge",
        awkward_dir,
    )
    assert spark.table("arr_reporting.an_analysts_own").count() == 1


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "renewal_rates: How many expiring contracts" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "renewal_rates",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(
        Warehouse(spark, tmp_path).table("results", "renewal_rates").read(),
        "renewal_rates",
        awkward_dir,
    )
