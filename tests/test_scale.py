"""Tests that query plans scale to large and skewed data."""

import re
import time
from itertools import product

import pytest
from pyspark.sql import DataFrame

from revspan.customers.ledger import get_arr_lines
from revspan.jobs import all_jobs
from revspan.operators import relational
from revspan.operators.relational import aggregate, join_lookup, join_many_to_many
from revspan.plans.model import RevenueModel, billing_model
from revspan.reports.bridges import top_arr_movers
from revspan.sources.inputs import read_billing_lines
from tests.comparing import assert_matches_sql
from tests.made_up import append_input_file, line, lines

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name, None) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("keys", [["customer"], ["customer", "family"]])
def test_join_to_aggregate_splits_skewed_partition(spark, as_if_large, plan_of, keys):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS customer",
        "id % 3 AS family",
        "md5(string(id)) AS text",
    )
    joined_df = join_lookup(
        skewed_df, aggregate(skewed_df, keys, "count(*) AS size"), keys, "left"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_many_to_many_join_salts_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 1000)
    df = spark.range(900).selectExpr("IF(id % 3 = 0, NULL, id) AS key", "id")
    joined_df = join_many_to_many(
        df, df.where("id != 1").toDF("key", "partner"), ["key"], "left", salt_by="id"
    )
    result_pdf = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["id", "partner"]))
        == 300**2 + 600
    )
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


@pytest.mark.parametrize("name", ["reclassified_customers"])
def test_many_to_many_reports_salt_large_customer_and_match_sql(
    spark, tmp_path, monkeypatch, plan_of, name
):
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 4)
    profiles = product(range(6), range(3))
    skewed_lines = [
        line("Reseller", 3 + size % 2, customer_size=str(size), entity_id=entity_id)
        for size, entity_id in profiles
    ]
    data_dir = append_input_file(
        tmp_path,
        "billing_lines",
        [*skewed_lines, *lines("Small", [3, 4]), line(None, 3)],
    )
    result_df = all_jobs()[name](spark, data_dir)
    assert "hashpartitioning(_part" in plan_of(result_df)
    assert_matches_sql(result_df, name, data_dir, at_least=9)


@pytest.mark.parametrize(
    ("far", "months"),
    [("9999-12-31", 12 * (10000 - 2024) + 12), ("0001-01-01", 12 * 2025)],
)
def test_extreme_date_builds_full_bridge_in_linear_time(frame, far, months):
    other_lines = [line("Acme", 6, entity_id=entity_id) for entity_id in range(2, 202)]
    model = RevenueModel.from_source(
        frame([*lines("Acme", range(1, 13)), line("Acme", 1, month=far), *other_lines])
    )
    start_time = time.monotonic()
    bridge = model.rpt_revenue_bridge().toArrow()
    assert time.monotonic() - start_time < 45
    assert bridge.num_rows == 4 * (months + 13 * len(other_lines))


def test_dense_monthly_rows_are_not_shuffled(spark, awkward_dir, as_if_large, plan_of):
    model = billing_model(spark, awkward_dir)
    for name in (
        "monthly_revenue",
        "period_revenue",
        "delta_revenue",
        "rpt_revenue",
        "rpt_revenue_bridge",
    ):
        plan = plan_of(getattr(model, name)())
        post_explode_plan, _ = plan.split("Generate explode(sequence(first_reported", 1)
        assert not re.search("Exchange|Sort|Window|Join", post_explode_plan)
        assert not re.search(
            "CartesianProduct|NestedLoop|Broadcast|SinglePartition|EvalPython", plan
        )


def test_only_one_money_column_uses_interpreted_evaluation(spark, plan_of):
    cents_df = spark.range(2).selectExpr(
        "id AS opening", "id * -777 AS loss", "nullif(id, 1) AS gain"
    )
    money_df = relational.convert_cents_to_money(cents_df, cents_df.columns)
    assert not re.search(r"array\([^)]*777", plan_of(money_df))
    assert [list(map(str, row)) for row in money_df.collect()] == [
        ["0.00"] * 3,
        ["0.01", "-7.77", "None"],
    ]


def test_top_movers_are_limited_to_ten_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(top_arr_movers(spark, awkward_dir))
    )


def test_customer_analyses_use_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        get_arr_lines(read_billing_lines(spark, awkward_dir)).selectExpr(
            "customer_name", "month_id", "arr"
        )
    )
    assert (
        "ReadSchema: struct<customer_name:string,is_recurring:string,month:string,revenue:decimal(18,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(revenue), Not(EqualTo(revenue,0.00))]" in plan
