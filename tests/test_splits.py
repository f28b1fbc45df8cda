"""Tests that each task aggregates a bounded split of the billing lines, regardless of input size."""

from contextlib import ExitStack

import pytest
from pyspark import TaskContext

from revspan.jobs import all_jobs
from revspan.sources import splits
from revspan.sources.splits import SPLIT_SETTING, small_splits
from tests.comparing import assert_matches_sql
from tests.made_up import append_input_file, lines


@pytest.fixture
def assert_sums_in_small_splits(spark, tmp_path, monkeypatch):
    def run_job(job_name: str) -> None:
        data_dir = append_input_file(
            tmp_path,
            "billing_lines",
            [*lines("Acme", range(1, 13)), *lines("Bolt", [3, 4])],
        )
        input_bytes = sum(
            file.stat().st_size
            for file in tmp_path.rglob("*.parquet")
            if file.is_file()
        )
        monkeypatch.setattr(splits, "SPLIT_BYTES", input_bytes // 20)
        tracker = spark.sparkContext.statusTracker()

        def get_next_stage_id() -> int:
            return (
                spark.sparkContext.parallelize([0], 1)
                .map(lambda _: TaskContext.get().stageId())
                .first()
            )

        first_stage_id = get_next_stage_id()
        assert_matches_sql(
            all_jobs()[job_name](spark, data_dir), job_name, data_dir, at_least=14
        )
        stages = filter(
            None, map(tracker.getStageInfo, range(first_stage_id, get_next_stage_id()))
        )
        assert max(stage.numTasks for stage in stages) >= 20
        assert spark.conf.get(SPLIT_SETTING, None) is None

    return run_job


def test_split_size_stays_set_until_last_context_exits(spark):
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(small_splits(spark))
        second_stack.enter_context(small_splits(spark))
        first_stack.close()
        assert spark.conf.get(SPLIT_SETTING) == str(splits.SPLIT_BYTES)
    assert spark.conf.get(SPLIT_SETTING, None) is None


def test_session_split_size_is_not_overridden(spark):
    spark.conf.set(SPLIT_SETTING, "7m")
    try:
        with small_splits(spark):
            assert spark.conf.get(SPLIT_SETTING) == "7m"
        assert spark.conf.get(SPLIT_SETTING) == "7m"
    finally:
        spark.conf.unset(SPLIT_SETTING)


def test_streaming_facts_are_aggregated_in_small_splits(assert_sums_in_small_splits):
    assert_sums_in_small_splits("stream_fact_revenue")


def test_core_rows_are_aggregated_in_small_splits(assert_sums_in_small_splits):
    assert_sums_in_small_splits("core_revenue")


def test_narrowed_segments_are_aggregated_in_small_splits(assert_sums_in_small_splits):
    assert_sums_in_small_splits("trailing_twelve_arr")


def test_full_segments_are_aggregated_in_small_splits(assert_sums_in_small_splits):
    assert_sums_in_small_splits("monthly_revenue")
