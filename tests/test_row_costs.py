"""Performance regression tests checking that large table builds avoid unnecessary work."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from revspan.plans.build import build_all
from revspan.plans.model import RevenueModel
from revspan.settings import ModelSettings
from revspan.sources.mapping import STANDARD_MAPPING
from revspan.sources.warehouse import StoredTable, Warehouse
from revspan.subscriptions.contracted import recognized_revenue_lines
from tests.made_up import lines
from tests.shuffles import plan_text


def test_context_join_does_not_run_before_monthly_table_is_written(
    spark, frame, tmp_path, monkeypatch
):
    share_context_calls = []
    original_replace = StoredTable.replace

    def interrupt_analysis_write(table, df, **metadata):
        if "/analysis/" in table.path:
            raise InterruptedError
        return original_replace(table, df, **metadata)

    monkeypatch.setattr(StoredTable, "replace", interrupt_analysis_write)
    monkeypatch.setattr(
        RevenueModel, "share_context", lambda model: share_context_calls.append(model)
    )
    with pytest.raises(InterruptedError):
        build_all(
            frame(lines("Acme", [1, 2])), STANDARD_MAPPING, Warehouse(spark, tmp_path)
        )
    assert not share_context_calls


def test_only_ids_and_dates_have_min_max_stats_and_other_columns_remain_filterable(
    spark, tmp_path
):
    df = spark.range(0, 9, 1, 1).selectExpr(
        "id",
        "date_from_unix_date(id) AS day",
        "string(nullif(id, 3)) AS label",
        "CAST(id AS DECIMAL(18,2)) AS amount",
    )
    table = Warehouse(spark, tmp_path).table("core", "rows").replace(df)
    (file,) = Path(table.single_folder()).glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    has_min_max = [
        row_group.column(i).is_stats_set and row_group.column(i).statistics.has_min_max
        for i in range(4)
    ]
    assert has_min_max == [True, True, False, False]
    counts = [
        table.read().filter(predicate).count()
        for predicate in ("label IS NULL", "label = '4'", "amount > 5")
    ]
    assert counts == [1, 1, 3]


def test_codegen_methods_for_widest_tables_stay_within_jit_size_limit(frame, capsys):
    model = RevenueModel.from_source(frame(lines("Acme", [1, 2]))).share_context()
    for df in (model.customer_product_revenue_events(), model.delta_revenue()):
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 5000
        )


@pytest.mark.parametrize("value", ["0.01", "-0.01", "-1000.07", "9999999999999999.99"])
def test_contract_proration_uses_exact_integer_arithmetic(frame, value):
    contract = {
        "start_date": date(2024, 1, 25),
        "end_date": date(2024, 2, 7),
        "contract_value": Decimal(value),
    }
    recognized_df = recognized_revenue_lines(frame([contract], "subscriptions"))
    assert "round(" not in plan_text(
        recognized_df
    ) and "decimal(19,0)" not in plan_text(recognized_df)
    half_value = (Decimal(value) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
    actual = sorted((row.month_share, row.revenue) for row in recognized_df.collect())
    assert actual == [(Decimal("0.2258"), half_value), (Decimal("0.2414"), half_value)]


def test_prices_are_computed_only_for_nonzero_movements(frame):
    billing_df = frame([*lines("Acme", [1]), *lines("Acme", [2], 150)])
    bridge_df = RevenueModel.from_source(
        billing_df, settings=ModelSettings(price_volume=True)
    ).rpt_revenue_bridge()
    assert re.search(
        r"NOT \(downsell#\w+ = 0\)\) AND NOT \(peer_volume", plan_text(bridge_df)
    )
    assert [row.upsell_price for row in bridge_df.collect() if row.upsell] == [600]
