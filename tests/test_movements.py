"""Tests for every model rule against hand-calculated results. Baseline revenue is 100 a month, so ARR is 1200."""

from datetime import date
from decimal import Decimal

import pytest

from revspan.operators.movements import MOVEMENTS
from revspan.plans.model import RevenueModel
from revspan.settings import ModelSettings
from tests.made_up import line, lines

HISTORIES = [
    *lines("steady", range(1, 7)),
    *lines("gap of 1", [1, 2, 4, 5, 6]),
    *lines("gap of 2", [1, 2, 5, 6]),
    *lines("gap of 3", [1, 2, 6]),
    *lines("gap of 4", [1, 6]),
    *lines("gap over new year", [-2, -1, 2, 3, 4, 5, 6]),
    *lines("misses a March", [*range(1, 15), *range(16, 30)]),
    *lines("credited beside a gap", [1, 2, 3, 5, 6]),
    line("credited beside a gap", 3, -100, entity_id=2),
    *lines("adds a family", range(1, 7)),
    *lines("adds a family", range(3, 7), 50, service_line="Support"),
    *lines("drops a family", range(1, 7)),
    *lines("drops a family", range(1, 4), 50, service_line="Support"),
    *lines("drops within a family", range(1, 7)),
    *lines("drops within a family", range(1, 4), 50, subservice="Extra"),
    *lines("pays more", range(1, 4)),
    *lines("pays more", range(4, 7), 150),
    *lines("buys more", range(1, 4)),
    *lines("buys more", range(4, 7), 200, quantity=2),
    *lines("usage only", range(1, 7), is_recurring="Re-occurring"),
    *lines("no sector", range(1, 7), customer_sector=None),
    line("cancelled", 1),
    line("cancelled", 1, -100),
]
JOINS = {(1, "new_customer"): 1200}
LEAVES = {(7, "customer_churn"): -1200}


def month_no(month: date) -> int:
    return (month.year - 2024) * 12 + month.month


@pytest.fixture(scope="module")
def model(frame):
    return RevenueModel.from_source(
        frame(HISTORIES),
        settings=ModelSettings(volume_column="quantity", price_volume=True),
    )


@pytest.fixture(scope="module")
def rows(model):
    columns = [
        "customer_name",
        "month_roll",
        "period_type",
        "bop_arr",
        "upsell_price",
        "upsell_volume",
        *MOVEMENTS,
    ]
    return model.movements().selectExpr(*columns).collect()


def collect_movement_totals(rows, customer: str, period_type: str = "lm") -> dict:
    totals = {}
    for row in rows:
        if (row.customer_name, row.period_type) == (customer, period_type):
            for name in MOVEMENTS:
                key = month_no(row.month_roll), name
                totals[key] = totals.get(key, 0) + row[name] // 100
    return {key: amount for key, amount in totals.items() if amount}


@pytest.mark.parametrize(
    ("customer", "expected"),
    [
        ("steady", JOINS | LEAVES),
        ("gap of 1", JOINS | LEAVES | {(3, "downsell"): -1200, (4, "upsell"): 1200}),
        (
            "gap of 2",
            JOINS | LEAVES | {(3, "deactivation"): -1200, (5, "reactivation"): 1200},
        ),
        ("gap of 3", JOINS | LEAVES | {(3, "downsell"): -1200, (6, "upsell"): 1200}),
        (
            "gap of 4",
            JOINS | LEAVES | {(2, "intermittent_churn"): -1200, (6, "winback"): 1200},
        ),
        (
            "gap over new year",
            LEAVES
            | {
                (-2, "new_customer"): 1200,
                (0, "deactivation"): -1200,
                (2, "reactivation"): 1200,
            },
        ),
        (
            "credited beside a gap",
            JOINS | LEAVES | {(3, "deactivation"): -1200, (5, "upsell"): 1200},
        ),
        (
            "adds a family",
            JOINS | {(3, "cross_sell"): 600, (7, "customer_churn"): -1800},
        ),
        (
            "drops a family",
            LEAVES | {(1, "new_customer"): 1800, (4, "product_churn"): -600},
        ),
        (
            "drops within a family",
            LEAVES | {(1, "new_customer"): 1800, (4, "downsell"): -600},
        ),
        ("pays more", JOINS | {(4, "upsell"): 600, (7, "customer_churn"): -1800}),
    ],
)
def test_month_over_month_movements(rows, customer, expected):
    assert collect_movement_totals(rows, customer) == expected


def test_movement_is_reported_throughout_lookback_period(rows):
    expected = {(month, "new_customer"): 1200 for month in (1, 2, 3)} | {
        (month, "upsell"): 600 for month in (4, 5, 6)
    }
    assert collect_movement_totals(rows, "pays more", "l3m") == expected | {
        (month, "customer_churn"): -1800 for month in (7, 8, 9)
    }


def test_ytd_opening_arr_comes_from_prior_fiscal_year_end(rows):
    opening_arr = {
        month_no(row.month_roll): row.bop_arr
        for row in rows
        if (row.customer_name, row.period_type) == ("steady", "ytd")
    }
    assert opening_arr == {
        month: 120000 if 4 <= month <= 15 else 0 for month in range(1, 19)
    }


def test_gap_at_fiscal_year_end_is_winback_throughout_next_year(rows):
    winback_months = {
        month
        for month, name in collect_movement_totals(rows, "misses a March", "ytd")
        if name == "winback"
    }
    assert winback_months == set(range(16, 28))


def test_upsell_is_split_into_price_and_volume(rows):
    april_rows = {
        row.customer_name: row
        for row in rows
        if (month_no(row.month_roll), row.period_type) == (4, "lm")
    }
    assert (
        april_rows["pays more"].upsell_price,
        april_rows["pays more"].upsell_volume,
    ) == (600, 0)
    assert (
        april_rows["buys more"].upsell_price,
        april_rows["buys more"].upsell_volume,
    ) == (0, 1200)


def test_bridge_excludes_usage_only_null_sector_and_net_zero_customers(model, rows):
    monthly_customers = {row.customer_name for row in model.monthly_revenue().collect()}
    assert monthly_customers - {row.customer_name for row in rows} == {
        "usage only",
        "no sector",
    }
    assert "cancelled" not in monthly_customers


def test_model_applies_custom_settings(frame):
    settings = ModelSettings(
        fill_blanks=True, direct_mrr=True, quarterly_lag=2, key_separator="|"
    )
    movements_df = RevenueModel.from_source(
        frame(HISTORIES), settings=settings
    ).movements()
    rows = movements_df.selectExpr(
        "customer_name", "month_roll", "period_type", *MOVEMENTS
    ).collect()
    assert collect_movement_totals(rows, "no sector") == JOINS | LEAVES
    assert sorted(
        month for month, _ in collect_movement_totals(rows, "steady", "l3m")
    ) == [1, 2, 7, 8]
    upsells = {(month, "upsell"): 100 for month in range(2, 7)}
    assert collect_movement_totals(rows, "usage only") == upsells | {
        (1, "new_customer"): 100,
        (7, "customer_churn"): -600,
    }


def test_ended_usage_segment_does_not_affect_active_peer(frame):
    usage_attrs = {"is_recurring": "Re-occurring"}
    ended = line("Acme", 1, 5000, entity_id=2, **usage_attrs)
    active = lines("Acme", range(1, 15), **usage_attrs)
    model = RevenueModel.from_source(
        frame([ended, *active]), settings=ModelSettings(direct_mrr=True)
    )
    # Month 14: the active segment's ARR is 1200, up from 200 a year earlier. The ended segment (5000) has no rows.
    (row,) = (
        model.movements(["ltm"])
        .filter("month_roll = DATE '2025-02-01'")
        .select("upsell", "downsell")
        .collect()
    )
    assert tuple(row) == (100_000, 0)


def test_lag_can_exceed_trailing_reporting_window(frame):
    billing_lines = [
        line("Acme", 1, 5000, entity_id=2),
        line("Acme", 1),
        line("Acme", 25, 150),
    ]
    model = RevenueModel.from_source(
        frame(billing_lines),
        settings=ModelSettings(quarterly_lag=10**12, yearly_lag=24),
    )
    (row,) = model.period_revenue().filter("month_roll = DATE '2026-01-01'").collect()
    assert (row.arr_ltm, row.sum_arr_ltm_delta, row.arr_l3m, row.sum_arr_l3m_delta) == (
        1200,
        600,
        0,
        1800,
    )


def test_mrr_and_fractional_volume_use_configured_columns(frame):
    records = [
        line("Acme", 1, 10, quantity=3),
        line("Acme", 2, 0, quantity=9),
        line("Acme", 3, 5),
        line("Acme", 3, -5),
    ]
    source_df = frame(records).selectExpr(
        "*", "7 * quantity AS fee", "quantity / 4 AS hours"
    )
    settings = ModelSettings(mrr_column="fee", volume_column="hours")
    model = RevenueModel.from_revenue(
        RevenueModel.from_source(source_df, settings=settings).core, settings=settings
    )
    assert sorted(
        map(tuple, model.core.select("revenue", "mrr", "volume").collect())
    ) == [(0, 14, 0.5), (10, 21, 0.75)]
    # March revenue nets to zero, so its MRR extends the contract but is not reported.
    assert model.customer_contract().first().customer_end_month == date(2024, 3, 1)
    rows = model.monthly_revenue().collect()
    assert (len(rows), [(row.arr, row.volume) for row in rows if row.arr]) == (
        13,
        [(252, Decimal("0.75"))],
    )


@pytest.mark.parametrize("month", [0, 13, "4", None])
def test_invalid_fiscal_start_month_is_rejected(month):
    with pytest.raises(ValueError, match="fiscal_start_month"):
        ModelSettings(fiscal_start_month=month)
