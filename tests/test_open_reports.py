"""Tests for the anomaly report, using synthetic data with an injected anomaly."""

from datetime import date
from itertools import product

import pytest
from revspan.reports.anomalies import bridge_anomaly_drivers
from tests.made_up import append_input_file, line


def test_regional_price_cut_is_detected_and_attributed(spark, tmp_path):
    billing_lines = []
    for i in range(40):
        region = "North" if i % 4 else "South"
        for month in range(1, 25):
            amount = 100 - (3 + month % 3 if (i + month) % 5 == 0 else 0)
            has_price_cut = region == "South" and month >= 13
            billing_lines.append(
                line(f"Firm {i}", month, amount - 40 * has_price_cut, region=region)
            )
    drivers = bridge_anomaly_drivers(
        spark, append_input_file(tmp_path, "billing_lines", billing_lines)
    ).collect()
    assert {(row.month_roll, row.movement) for row in drivers} == {
        (date(2025, 1, 1), "downsell")
    }
    top_region = max(
        (row for row in drivers if row.dimension == "region"),
        key=lambda row: row.excess_share,
    )
    assert top_region.slice == "South"
    assert 0.9 < top_region.excess_share < 1.1
    shares = {
        row.slice: row.excess_share for row in drivers if row.dimension == "customer"
    }
    assert {name for name, share in shares.items() if share > 0.05} == {
        f"Firm {i}" for i in range(0, 40, 4)
    }
    assert sum(shares.values()) == pytest.approx(1, abs=0.001)
