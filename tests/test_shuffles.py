"""Tests that jobs minimize shuffles of datasets as large as the billing lines or the revenue bridge."""

import pytest

from revspan.jobs import all_jobs
from revspan.operators import relational
from revspan.plans.model import billing_model
from tests.comparing import assert_matches_sql
from tests.made_up import append_input_file, lines
from tests.shuffles import plan_text, recorded_plans, shuffle_keys


@pytest.fixture
def paused_dir(tmp_path):
    """Write input where a customer billed by two entities has a billing gap that unbalances its bridge."""
    billing_lines = [
        *lines("Acme", [1, 2, 9, 10]),
        *lines("Acme", [1, 2], entity_id=2),
        *lines("Steady", [1, 2, 3]),
    ]
    return append_input_file(tmp_path, "billing_lines", billing_lines)


@pytest.fixture
def plans_of(spark):
    """Provide a helper that runs a job, checks it against the reference SQL, and returns all its query plans."""

    def run_job(job_name: str, data_dir: str) -> list[str]:
        with recorded_plans() as plans:
            result_df = all_jobs()[job_name](spark, data_dir)
        plans.append(plan_text(result_df))
        assert_matches_sql(result_df, job_name, data_dir, at_least=1)
        return plans

    return run_job


def find_semi_joins(column: str, plans: list[str]) -> list[str]:
    return [
        node
        for plan in plans
        for node in plan.splitlines()
        if "LeftSemi" in node and column in node
    ]


def test_restricted_model_reuses_full_model_segments(spark, paused_dir):
    model = billing_model(spark, paused_dir)
    with recorded_plans() as plans:
        restricted_model = model.restricted(
            spark.sql("SELECT 'Acme' AS customer_level_1")
        )
        assert (model.segments.count(), restricted_model.segments.count()) == (3, 2)
    assert len(plans) == 1


def test_unbalanced_groups_are_selected_before_exploding_months(
    plans_of, paused_dir, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    assert not find_semi_joins(
        "period_type", plans_of("check_bridge_balance", paused_dir)
    )


def test_product_contracts_aggregate_billing_lines_once(plans_of, awkward_dir):
    plans = plans_of("customer_product_contract", awkward_dir)
    assert sum(keys.startswith("(dimensions") for keys in shuffle_keys(*plans)) == 1


def test_waterfall_shuffles_monthly_rows_only_for_large_customers(
    plans_of, paused_dir, monkeypatch
):
    monkeypatch.setattr("revspan.plans.model.LARGE_CUSTOMER_SEGMENTS", 1)
    post_explode_plan, _ = plans_of("customer_waterfall", paused_dir)[-1].split(
        "explode(sequence(first_reported", 1
    )
    assert not shuffle_keys(post_explode_plan)


def test_streaming_ingest_uses_one_shuffle_and_no_checkpoint(plans_of, awkward_dir):
    assert [
        len(shuffle_keys(plan))
        for plan in plans_of("stream_billing_ingest", awkward_dir)
    ] == [1, 1, 0]


def test_first_micro_batch_is_aggregated_once(plans_of, paused_dir):
    plans = plans_of("stream_bridge_refresh", paused_dir)
    assert sum(keys.startswith("(dimensions") for keys in shuffle_keys(*plans)) == 1
