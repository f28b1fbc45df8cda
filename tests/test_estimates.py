"""Tests comparing sketch and bootstrap estimates with exact values."""

import numpy as np
import pytest

from revspan.customers.estimates import (
    QUANTILES,
    approx_arr_quantiles,
    approx_billed_customers,
    nrr_confidence_interval,
)
from revspan.plain_sql import plain_sql
from tests.comparing import arr_by_customer, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_billed_customers_is_within_tolerance(spark, data_dir):
    billed_sql = f"SELECT DISTINCT product_level_1, month, customer_name FROM ({plain_sql('core_revenue')})"
    names = {}
    for row in run_sql(billed_sql, data_dir).drop_null().to_pylist():
        for family in (row["product_level_1"], None):
            names.setdefault(
                (family, row["month"].year * 12 + row["month"].month), set()
            ).add(row["customer_name"])
    estimates = approx_billed_customers(spark, data_dir).collect()
    assert len(estimates) == len(names)
    for row in estimates:
        monthly_customers = [
            names.get(
                (row.product_level_1, row.month.year * 12 + row.month.month - lag),
                set(),
            )
            for lag in range(12)
        ]
        assert row.month_customers == pytest.approx(len(monthly_customers[0]), rel=0.03)
        assert row.ltm_customers == pytest.approx(
            len(set().union(*monthly_customers)), rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    arr = arr_by_customer(data_dir)
    estimates = approx_arr_quantiles(spark, data_dir).collect()
    assert len(estimates) == (arr > 0).any().sum()
    for row in estimates:
        amounts = np.sort(arr[row.month][arr[row.month] > 0])
        assert row.active_customers == len(amounts)
        for name, quantile in QUANTILES.items():
            ranks = 1 + np.flatnonzero(np.abs(amounts - float(row[name])) < 0.001)
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.005 * len(amounts) + 1
            )


def test_bootstrap_matches_analytic_standard_error_of_ratio(spark, data_dir):
    arr = arr_by_customer(data_dir)
    intervals = nrr_confidence_interval(spark, data_dir).collect()
    assert len(intervals) == (arr.iloc[:, :-12] > 0).any().sum()
    for row in intervals:
        opening = arr[row.month.replace(year=row.month.year - 1)]
        opening, closing = opening[opening > 0], arr[row.month][opening > 0]
        nrr = closing.sum() / opening.sum()
        assert (row.customers, row.nrr_rate) == (len(opening), pytest.approx(nrr))
        assert row.low <= row.high
        if len(opening) >= 200 and opening.max() <= opening.sum() / 5:
            std_error = np.sqrt(((closing - nrr * opening) ** 2).sum()) / opening.sum()
            assert row.std_error == pytest.approx(std_error, rel=0.35)
            assert (
                nrr - 4 * std_error <= row.low <= nrr <= row.high <= nrr + 4 * std_error
            )


def test_bootstrap_is_deterministic(spark, awkward_dir):
    first, second = (
        sorted(nrr_confidence_interval(spark, awkward_dir).collect()) for _ in range(2)
    )
    assert first == second
