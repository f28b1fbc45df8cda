"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch interruptions."""

import pyarrow.parquet as pq
import pytest
from revspan.sources.warehouse import Warehouse
from revspan.streaming.customers import stream_bridge_refresh, stream_customer_contract
from revspan.streaming.lines import (
    DAILY_POSTINGS_TABLE,
    LIVE_FACTS_TABLE,
    start_facts_stream,
    start_postings_stream,
    stream_billing_ingest,
)
from revspan.streaming.runner import read_stream
from tests.comparing import assert_matches_sql
from tests.made_up import append_input_file, line, lines
from tests.stopping import stopped_at


@pytest.mark.parametrize("job", [stream_customer_contract, stream_bridge_refresh])
def test_later_batch_updates_and_deletes_customers(spark, tmp_path, job):
    first_batch = [
        *lines("Refunded", [1]),
        *lines("Returns", [3]),
        *lines("Bystander", [1, 2]),
    ]
    job(
        spark,
        append_input_file(tmp_path, "billing_lines", first_batch),
        tmp_path / "out",
    )
    append_input_file(
        tmp_path,
        "billing_lines",
        [line("Refunded", 1, -100), *lines("Returns", [2, 4])],
    )
    result_df = job(spark, tmp_path, tmp_path / "out")
    assert {row.customer_level_1 for row in result_df.collect()} == {
        "Returns",
        "Bystander",
    }
    assert_matches_sql(result_df, job.__name__, tmp_path)


def test_ingest_deduplicates_across_any_number_of_batches(spark, tmp_path):
    old_line, late_line, middle_line, new_line = lines("Acme", [1, 2, 20, 40])
    invalid_line = line("Acme", 3, 0)
    for batch in (
        [old_line] * 50,
        [middle_line, invalid_line],
        [late_line],
        [],
        [new_line, middle_line],
        [old_line, new_line, invalid_line],
    ):
        ingested_df = stream_billing_ingest(
            spark, append_input_file(tmp_path, "billing_lines", batch), tmp_path / "out"
        )
    assert_matches_sql(ingested_df, "stream_billing_ingest", tmp_path, at_least=5)


def test_facts_stream_is_stateless_and_rewrites_only_affected_months_across_restart(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")

    def append_and_process(months) -> set[str]:
        for month in months:
            append_input_file(
                tmp_path, "billing_lines", [line("Acme", month), line(None, month, -5)]
            )
        query = start_facts_stream(
            read_stream(spark, tmp_path, "billing_lines", files_per_batch=1), warehouse
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
        return set(warehouse.table(*LIVE_FACTS_TABLE).current_folders())

    initial_folders = append_and_process([1, 2, 3, 1, 4, 2, 1])
    with stopped_at("fact_revenue", committed=True):
        append_and_process([3, 3, 3])
    assert len(initial_folders) == 4
    assert len(initial_folders & append_and_process([])) == 3
    assert_matches_sql(
        warehouse.table(*LIVE_FACTS_TABLE).read(), "stream_fact_revenue", tmp_path
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "billing_lines", lines("Acme", [1]))
    warehouse = Warehouse(spark, tmp_path / "out")
    query = start_postings_stream(
        read_stream(spark, data_dir, "billing_lines"),
        warehouse,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, "billing_lines", lines("Acme", [1, 2]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.table(*DAILY_POSTINGS_TABLE).read(),
        "stream_posting_monitor",
        data_dir,
    )
