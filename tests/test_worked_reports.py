"""Tests reports, data quality checks and stored outputs against hand-calculated values. Month 1 is January 2024."""

from datetime import date
from decimal import Decimal

import pytest

from revspan.jobs import all_jobs
from revspan.sources.warehouse import Warehouse
from tests.made_up import append_input_file, line, lines

JOBS = all_jobs()


@pytest.fixture(scope="module")
def three_customers(tmp_path_factory) -> str:
    """Write three customers: one expands in the last month, one churns after March, one pauses in March and April."""
    billing_lines = [
        *lines("Stays", range(1, 13)),
        line("Stays", 13, 150),
        *lines("Leaves", [1, 2, 3], 300),
        *lines("Pauses", [2, *range(5, 14)], 50),
    ]
    return append_input_file(
        tmp_path_factory.mktemp("three"), "billing_lines", billing_lines
    )


@pytest.fixture(scope="module")
def faulty(tmp_path_factory) -> str:
    """Write input with a customer billed by two entities, a null/empty region key collision, and a billing gap."""
    billing_lines = [
        *(line("Twice", 1, entity_id=entity_id) for entity_id in (1, 2)),
        line("Collides", 1, 10, region=None),
        line("Collides", 2, 20, region=""),
        line("Hole", 1),
        line("Hole", 20, entity_id=2),
    ]
    return append_input_file(
        tmp_path_factory.mktemp("faulty"), "billing_lines", billing_lines
    )


@pytest.fixture
def report(spark):
    def collect_rows(
        job_name: str, data_dir: str, condition: str, columns: str
    ) -> list[tuple]:
        return sorted(
            map(
                tuple,
                JOBS[job_name](spark, data_dir)
                .filter(condition)
                .selectExpr(columns.split())
                .collect(),
            )
        )

    return collect_rows


@pytest.mark.parametrize(
    ("name", "condition", "columns", "expected"),
    [
        ("check_unique_record", "true", "rn revenue", [(2, 100)]),
        ("check_customer_granularity", "true", "revenue monthly_revenue", [(30, 60)]),
        ("check_product_granularity", "true", "revenue monthly_revenue", [(30, 60)]),
        ("check_missing_months", "true", "expected_months actual_month", [(32, 26)]),
        (
            "check_bridge_balance",
            "period_type = 'lm'",
            "customer_level_1 month_roll net_bop net_eop",
            [("Hole", date(2024, 2, 1), 1200, 0), ("Hole", date(2025, 8, 1), 0, 1200)],
        ),
    ],
)
def test_data_quality_checks_detect_injected_faults(
    report, faulty, name, condition, columns, expected
):
    assert report(name, faulty, condition, columns) == expected


@pytest.mark.parametrize(
    ("name", "condition", "columns", "expected"),
    [
        (
            "retention_cube",
            "month_roll = '2025-01-01' AND rolled_up = 7",
            "bop_arr grr nrr eop_arr opening_customers grr_rate nrr_rate",
            [(4800, 1200, 1800, 2400, 2, 0.25, 0.375)],
        ),
        (
            "cohort_retention",
            "cohort_month = '2024-01-01' AND age_months = 12",
            "cohort_customers active_customers start_arr arr cumulative_mrr net_retention gross_retention",
            [(2, 1, 4800, 1800, 2250, 0.375, 0.25)],
        ),
        (
            "customer_survival",
            "tenure_months IN (2, 3, 12)",
            "tenure_months at_risk churned censored round(3*survival,6)",
            [(2, 3, 0, 0, 3), (3, 3, 1, 0, 2), (12, 2, 0, 1, 2)],
        ),
        (
            "logo_bridge",
            "period_type = 'lm' AND month_roll BETWEEN '2024-02-01' AND '2024-05-01'",
            "month(month_roll) bop_customers new_customers returned lost eop_customers",
            [
                (2, 2, 1, 0, 0, 3),
                (3, 3, 0, 0, 1, 2),
                (4, 2, 0, 0, 1, 1),
                (5, 1, 0, 1, 0, 2),
            ],
        ),
        (
            "arr_concentration",
            "month = '2024-01-01'",
            "active_customers total_arr top_1_share top_10_share customers_for_80 hhi",
            [(2, 4800, 0.75, 1, 2, 0.625)],
        ),
        (
            "rpt_revenue",
            "is_customer_churn = 1",
            "month(month_roll) cltv",
            [(2, 500), (2, 1350), (4, 900)],
        ),
    ],
)
def test_reports_match_expected_values_for_three_customers(
    report, three_customers, name, condition, columns, expected
):
    assert report(name, three_customers, condition, columns) == expected


def test_contracts_are_allocated_to_the_cent_and_invalid_ones_quarantined(
    spark, report, tmp_path
):
    base_contract = {
        "customer_name": "Acme",
        "service_line": "Hosting",
        "subservice": "Basic",
        "contract_value": Decimal(100),
    }
    contracts = [
        base_contract
        | {
            "contract_id": 1,
            "start_date": date(2024, 1, 31),
            "end_date": date(2024, 4, 15),
        },
        base_contract
        | {
            "contract_id": 2,
            "start_date": date(2024, 2, 1),
            "end_date": date(2024, 1, 31),
        },
    ]
    data_dir = append_input_file(tmp_path, "subscriptions", contracts)
    monthly_rows = JOBS["contract_month_spread"](
        spark, data_dir, tmp_path / "out"
    ).collect()
    assert sorted((row.month.month, str(row.revenue)) for row in monthly_rows) == [
        (1, "33.33"),
        (2, "33.33"),
        (3, "33.34"),
    ]
    (quarantined_row,) = (
        Warehouse(spark, tmp_path / "out")
        .table("quarantine", "subscriptions")
        .read()
        .collect()
    )
    assert (quarantined_row.contract_id, quarantined_row.reason) == (
        2,
        "ends_before_start",
    )
    active_filter = "period_type = 'lm' AND volume > 0"
    assert report(
        "contracted_arr_bridge",
        data_dir,
        active_filter,
        "month(month_roll) string(eop_arr) string(volume)",
    ) == [
        (1, "399.96", "0.0323"),
        (2, "399.96", "1.0000"),
        (3, "400.08", "1.0000"),
        (4, "0.00", "0.5000"),
    ]


def test_stored_hll_sketches_can_be_merged_downstream(spark, three_customers, tmp_path):
    JOBS["approx_billed_customers"](spark, three_customers, tmp_path)
    sketches_df = (
        Warehouse(spark, tmp_path).table("analysis", "billed_customer_sketches").read()
    )
    assert tuple(
        sketches_df.selectExpr(
            "count(*)", "hll_sketch_estimate(hll_union_agg(sketch))"
        ).first()
    ) == (13, 3)
