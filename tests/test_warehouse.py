"""Tests for warehouse tables, input sources and the shared folder."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from revspan.cli import main
from revspan.operators import relational
from revspan.plans.model import RevenueModel
from revspan.sources.exports import export_ingest
from revspan.sources.folders import shared_folder
from revspan.sources.inputs import read_source, create_small_dataframe
from revspan.sources.warehouse import (
    MAX_FILES,
    MAX_FOLDERS,
    MissingTableError,
    Warehouse,
    partition_by_hash,
    partition_by_id_range,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import lines


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, tmp_path).table("core", "example")


def test_reading_missing_table_raises(stored):
    assert not stored.exists()
    with pytest.raises(MissingTableError):
        stored.read()


def test_failed_write_preserves_previous_version(spark, stored):
    stored.replace(spark.range(3), origin="first")
    with pytest.raises(Exception, match="executor lost"):
        stored.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('executor lost'), id) AS id"
            ),
            origin="second",
        )
    assert stored.read().count() == 3
    assert stored.notes() == {"origin": "first"}


def test_replacing_table_from_itself_keeps_previous_snapshot_readable(spark, stored):
    snapshot_df = stored.replace(spark.range(3)).read()
    stored.replace(snapshot_df.selectExpr("id + 10 AS id")).append(spark.range(1))
    assert sorted(row.id for row in stored.read().collect()) == [0, 10, 11, 12]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("partition_by", [None, partition_by_hash("key")])
def test_upserts_match_reference_dict(spark, tmp_path, partition_by):
    rng, expected, table = (
        random.Random(1),
        {},
        Warehouse(spark, tmp_path).table("core", "example", partition_by),
    )
    table.replace(create_small_dataframe(spark, [], "key BIGINT, value BIGINT"))
    for step in range(10):
        *upserted_keys, deleted_key = rng.sample([None, *range(6)], 3)
        updates_df = create_small_dataframe(
            spark, [(key, step) for key in upserted_keys], "key BIGINT, value BIGINT"
        )
        table.upsert(
            updates_df,
            ["key"],
            removed=create_small_dataframe(spark, [(deleted_key,)], "key BIGINT"),
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, step)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected.items(), key=str
    )


def test_single_row_upsert_touches_one_partition_and_needs_no_merge_on_read(
    spark, tmp_path, capsys
):
    table = Warehouse(spark, tmp_path).table(
        "core", "example", partition_by_id_range("id")
    )
    initial_folders = set(
        table.replace(
            spark.range(0, 2**22, 2**16).selectExpr("id", "0 AS value")
        ).current_folders()
    )
    updates_df = spark.range(1).selectExpr("id", "1 AS value")
    assert (
        len(initial_folders),
        len(table.lookup(updates_df, ["id"]).inputFiles()),
    ) == (4, 1)
    assert (
        len(initial_folders & set(table.upsert(updates_df, ["id"]).current_folders()))
        == 3
    )
    assert tuple(table.read().selectExpr("count(*)", "sum(value)").first()) == (64, 1)
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("broadcast_bytes", "files"), [(relational.BROADCAST_BYTES, 2), (0, 1)]
)
def test_unchanged_rows_skip_shuffle_only_if_keys_are_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes, files
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    table = Warehouse(spark, tmp_path).table(
        "core", "example", partition_by_id_range("id")
    )
    table.replace(spark.range(50).selectExpr("id", "0 AS value"))
    result_df = table.upsert(
        spark.range(45, 55).selectExpr("id", "1 AS value"), ["id"]
    ).read()
    assert sorted(map(tuple, result_df.collect())) == [
        (key, int(key >= 45)) for key in range(55)
    ]
    assert len(result_df.inputFiles()) == files


def test_repeated_upserts_keep_file_count_bounded(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(
        "core", "example", partition_by_id_range("id")
    )
    for step in range(MAX_FILES + 2):
        assert (
            len(table.upsert(spark.range(step, step + 1), ["id"]).read().inputFiles())
            <= MAX_FILES
        )
    assert sorted(row.id for row in table.read().collect()) == list(
        range(MAX_FILES + 2)
    )


def test_repeated_appends_trigger_compaction(spark, stored):
    for step in range(MAX_FOLDERS + 2):
        stored.append(spark.range(step, step + 1))
    assert len(stored.current_folders()) == 2
    assert sorted(row.id for row in stored.read().collect()) == list(
        range(MAX_FOLDERS + 2)
    )


def test_expired_command_lists_exactly_the_paths_unused_by_latest_versions(
    spark, tmp_path, capsys
):
    table = Warehouse(spark, tmp_path).table("core", "example", "id")
    (expired_data_dir,) = {
        str(Path(folder).parent)
        for folder in table.replace(spark.range(2)).current_folders()
    }
    (expired_partition,) = (
        folder
        for folder in table.replace(spark.range(2)).current_folders()
        if folder.endswith("=0")
    )
    table.upsert(spark.range(1), ["id"]).upsert(spark.range(1), ["id"])
    assert main(["expired", "--output", str(tmp_path)]) == 0
    old_versions = [
        str(path) for path in sorted(Path(table.path).glob("version-*"))[:2]
    ]
    assert capsys.readouterr().out.split() == [
        *old_versions,
        expired_data_dir,
        expired_partition,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("kind", ["parquet", "orc", "csv", "json", "table"])
def test_all_source_formats_produce_same_core_rows(spark, frame, tmp_path, kind):
    source_df = frame(lines('Acme, "Inc"', [1, 2], "19.99", is_recurring="1")).coalesce(
        1
    )
    if kind == "table":
        source_df.createOrReplaceTempView(location := "billing")
    else:
        source_df.write.save(
            location := str(Path(tmp_path, f"billing.{kind}")),
            format=kind,
            header=True,
            escape='"',
        )
    assert_same_rows(
        RevenueModel.from_source(read_source(spark, location)).core,
        RevenueModel.from_source(source_df).core,
    )


def test_export_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    export_ingest(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        export_ingest(spark, awkward_dir, tmp_path), "export_ingest", awkward_dir
    )
    quarantined_df = (
        Warehouse(spark, tmp_path).table("quarantine", "billing_exports").read()
    )
    assert quarantined_df.columns == [
        "record_id",
        "file_name",
        "line_no",
        "raw_line",
        "reason",
    ]
    assert {row.reason for row in quarantined_df.collect()} == {
        "malformed",
        "bad_period",
        "bad_amount",
    }
