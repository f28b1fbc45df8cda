"""Tests for the prediction jobs: holdout accuracy, target leakage and handling of minimal input."""

from pathlib import Path

import numpy as np
import pytest

from revspan.customers.ledger import CustomerLedger
from revspan.jobs import all_jobs
from revspan.plain_sql import plain_sql
from revspan.prediction.features import build_training_examples
from revspan.sources.warehouse import Warehouse
from tests.comparing import arr_by_customer, assert_same_rows, run_sql
from tests.made_up import append_input_file, lines

JOBS = all_jobs()


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def run(spark, large_dir, tmp_path):
    """Provide a callable that runs a job on the large sample and returns its result and an output table reader."""

    def read_table(name: str):
        return (
            Warehouse(spark, tmp_path)
            .table("prediction", name)
            .read()
            .toArrow()
            .to_pandas()
        )

    return lambda name: (
        JOBS[name](spark, large_dir, tmp_path).toArrow().to_pandas(),
        read_table,
    )


def test_churn_risk_ranks_churned_customers_higher(run, large_dir):
    arr, (backtest, read_table) = arr_by_customer(large_dir), run("churn_risk_scores")
    active = arr[arr.iloc[:, -7] > 0]
    assert len(backtest) == len(active)
    backtest = backtest.set_index("customer_name").loc[active.index]
    assert np.allclose(backtest.arr.astype(float), active.iloc[:, -7])
    assert backtest.churned.equals(active.iloc[:, -1] <= 0)
    risk_diffs = (
        backtest.risk[backtest.churned].to_numpy()[:, None]
        - backtest.risk[~backtest.churned].to_numpy()
    )
    auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert auc >= 0.70
    assert abs(backtest.risk.mean() - backtest.churned.mean()) <= 0.06
    assert read_table("churn_risk_quality").area_under_roc[0] == pytest.approx(
        auc, abs=1e-12
    )
    assert set(read_table("churn_risk").customer_name) == set(
        arr.index[arr.iloc[:, -1] > 0]
    )


def test_customer_value_beats_flat_arr_baseline(run, large_dir):
    arr, (backtest, read_table) = arr_by_customer(large_dir), run(
        "next_year_customer_value"
    )
    active = arr[arr.iloc[:, -13] > 0]
    assert len(backtest) == len(active)
    backtest, actual = (
        backtest.set_index("customer_name").loc[active.index],
        active.iloc[:, -12:].sum(axis=1) / 12,
    )
    assert np.allclose(backtest.actual_revenue.astype(float), actual)
    rmsle, baseline_rmsle = (
        np.sqrt(((np.log1p(predicted) - np.log1p(actual.clip(lower=0))) ** 2).mean())
        for predicted in (backtest.predicted_revenue, active.iloc[:, -13])
    )
    assert rmsle <= 0.98 * baseline_rmsle
    assert read_table("customer_value_quality").log_error[0] == pytest.approx(rmsle)


def test_training_examples_cover_every_labeled_month(frame):
    ledger = CustomerLedger.from_source(frame(lines("Acme", range(1, 73))))
    assert build_training_examples(ledger, ledger.last_month, 12).count() == 60


def test_forecast_beats_flat_arr_baseline(run, large_dir):
    backtest, read_table = run("arr_forecast")
    core_sql = plain_sql("core_revenue")
    totals_sql = f"SELECT product_level_1, month, 12 * sum(mrr)::DOUBLE AS arr FROM ({core_sql}) GROUP BY ALL"
    arr = (
        run_sql(totals_sql, large_dir)
        .drop_null()
        .to_pandas()
        .pivot(index="product_level_1", columns="month", values="arr")
    )
    actual, forecast = (
        backtest.pivot(index="product_level_1", columns="month", values=name)
        for name in ("actual_arr", "forecast_arr")
    )
    actual = actual.to_numpy(float)
    assert np.allclose(actual, arr.iloc[:, -6:])
    wape, baseline_wape = (
        np.abs(predicted.to_numpy() - actual).sum() / actual.sum()
        for predicted in (forecast, arr.iloc[:, [-7]])
    )
    assert wape < min(0.10, baseline_wape)
    assert read_table("arr_forecast_quality").relative_error[0] == pytest.approx(wape)
    assert read_table("arr_forecast").month.min() > arr.columns[-1]


def test_clusters_are_compact_and_converged(run, large_dir):
    clustered, read_table = run("customer_trajectory_clusters")
    recent_arr = arr_by_customer(large_dir).iloc[:, -12:].clip(lower=0)
    assert len(clustered) == (recent_arr.max(axis=1) > 0).sum()
    vectors = recent_arr.loc[clustered.customer_name].to_numpy() / clustered[
        ["peak_arr"]
    ].to_numpy(float)
    assert np.allclose(vectors.max(axis=1), 1)
    assert set(clustered.cluster) == set(range(6))
    centroids = np.array(
        [vectors[clustered.cluster == label].mean(axis=0) for label in range(6)]
    )
    assert ((vectors - centroids[clustered.cluster]) ** 2).sum() <= 0.4 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == clustered.cluster
    ).mean() >= 0.95
    assert np.allclose(
        np.stack(read_table("trajectory_clusters").sort_values("cluster").mean_shape),
        centroids,
    )


def test_clustering_is_deterministic(spark, data_root):
    assert_same_rows(
        *(
            JOBS["customer_trajectory_clusters"](spark, str(data_root / "sf0.01"))
            for _ in range(2)
        )
    )


def test_recommendations_beat_popularity_baseline(run, large_dir):
    arr, (backtest, read_table) = arr_by_customer(large_dir), run(
        "cross_sell_recommendations"
    )
    monthly_sql = f"SELECT customer_name, product_level_1, product_level_2, month FROM ({plain_sql('core_revenue')})"
    adoptions = run_sql(
        f"SELECT * EXCLUDE (month), min(month) FROM ({monthly_sql} GROUP BY ALL HAVING sum(mrr) > 0) GROUP BY ALL",
        large_dir,
    )
    owned, holdout, adopter_counts = set(), set(), {}
    for customer, *product, month in (
        adoptions.drop_null().to_pandas().itertuples(index=False)
    ):
        (owned if month <= arr.columns[-13] else holdout).add((customer, *product))
    for _, *product in owned:
        adopter_counts[tuple(product)] = adopter_counts.get(tuple(product), 0) + 1
    customers = arr.index[arr.iloc[:, -13] > 0]
    popular = sorted(adopter_counts, key=adopter_counts.get, reverse=True)
    baseline = {
        (name, *product)
        for name in customers
        for product in [p for p in popular if (name, *p) not in owned][:5]
    }

    recs = list(
        backtest[["customer_name", "product_level_1", "product_level_2"]].itertuples(
            index=False, name=None
        )
    )
    assert len(set(recs) - owned) == len(recs) == len(baseline)
    assert list(backtest.adopted) == [rec in holdout for rec in recs]
    assert (
        backtest.adopted.sum()
        == read_table("cross_sell_quality").hits[0]
        >= 1.2 * len(baseline & holdout)
    )


def test_sector_prediction_meets_accuracy_threshold(run):
    predicted, read_table = run("missing_sector_prediction")
    holdout = predicted.dropna(subset="known_sector")
    assert predicted.predicted_sector.notna().all()
    assert len(predicted) > len(holdout) >= 1000
    assert (
        (holdout.predicted_sector == holdout.known_sector).mean()
        == read_table("sector_quality").accuracy[0]
        >= 0.6
    )


def write_modified_billing_lines(
    data_dir: Path, source_dir: str, replacement: str
) -> str:
    return append_input_file(
        data_dir,
        "billing_lines",
        run_sql(f"SELECT * REPLACE ({replacement}) FROM billing_lines", source_dir),
    )


@pytest.mark.parametrize(
    ("name", "horizon", "outcome"),
    [
        ("churn_risk_scores", 6, "churned"),
        ("next_year_customer_value", 12, "actual_revenue"),
        ("arr_forecast", 6, "actual_arr"),
        ("cross_sell_recommendations", 12, "adopted"),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, horizon, outcome
):
    cutoff = arr_by_customer(awkward_dir).columns[-1 - horizon]
    is_future = f"({plain_sql('readable_month')}) > DATE '{cutoff}'"
    changes = f"if({is_future}, -revenue, revenue) AS revenue, if({is_future}, 'a', customer_sector) AS customer_sector"
    original_df, modified_df = (
        JOBS[name](spark, data_dir)
        for data_dir in (
            awkward_dir,
            write_modified_billing_lines(tmp_path, awkward_dir, changes),
        )
    )
    assert not original_df.isEmpty()
    assert_same_rows(modified_df.drop(outcome), original_df.drop(outcome))


def test_holdout_sectors_do_not_leak_into_predictions(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.001")
    masked_dir = write_modified_billing_lines(
        tmp_path,
        sample_dir,
        "if(md5(customer_name) < '3', 'Hidden', customer_sector) AS customer_sector",
    )
    original_df, modified_df = (
        JOBS["missing_sector_prediction"](spark, path)
        for path in (sample_dir, masked_dir)
    )
    assert_same_rows(modified_df.drop("known_sector"), original_df.drop("known_sector"))


@pytest.mark.parametrize(
    ("name", "months", "column", "expected"),
    [
        ("churn_risk_scores", [1, 7], "risk", [0.5]),
        ("next_year_customer_value", [1, 13], "predicted_revenue", [1200]),
        ("arr_forecast", [1, 7], "forecast_arr", [1200] * 6),
        ("customer_trajectory_clusters", [1], "cluster", [0]),
        ("cross_sell_recommendations", [1, 13], "position", []),
        ("missing_sector_prediction", [1], "predicted_sector", [None]),
    ],
)
def test_handles_single_customer_with_one_month_of_history(
    spark, tmp_path, name, months, column, expected
):
    data_dir = append_input_file(
        tmp_path, "billing_lines", lines("Acme", months, customer_sector=None)
    )
    assert [
        row[column] for row in JOBS[name](spark, data_dir).collect()
    ] == pytest.approx(expected)
