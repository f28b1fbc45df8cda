"""Cluster customers by their ARR trajectory over the last twelve months."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.customers.ledger import CustomerLedger, arr_at, billing_ledger
from revspan.functions.money import cents_to_money_columns
from revspan.operators.relational import aggregate
from revspan.prediction.results import store_results
from revspan.sources.folders import materialize
from revspan.sources.warehouse import Warehouse

TRAJECTORY_MONTHS = 12
NUM_CLUSTERS = 6
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
NUM_INITIALIZATIONS = 4
TRAJECTORIES_PER_TASK = 500_000


def build_arr_trajectories(ledger: CustomerLedger) -> DataFrame:
    """Return each recently active customer's ``peak_arr`` and ``shape`` (last twelve ARR values divided by the peak)."""
    months = range(ledger.last_month - TRAJECTORY_MONTHS + 1, ledger.last_month + 1)
    recent_arr_expr = f"array({', '.join(f'greatest({arr_at(str(month))}, 0)' for month in months)}) AS recent"
    recent_arr = ledger.customers.filter(f"last_active >= {months[0]}").selectExpr(
        "customer_name", recent_arr_expr
    )
    return recent_arr.selectExpr("*", "array_max(recent) AS peak_arr").selectExpr(
        "customer_name",
        *cents_to_money_columns("peak_arr"),
        "transform(recent, arr -> arr / peak_arr) AS shape",
    )


def with_clusters(trajectories: DataFrame) -> DataFrame:
    """Add a k-means ``cluster`` label to each trajectory.

    Initialization samples by row position, so rows are first partitioned and sorted by customer name,
    with a partition count that depends only on the data. Labels are then reproducible on any Spark cluster.
    """
    row_count = trajectories.count()
    if not row_count:
        return trajectories.selectExpr("*", "0 AS cluster")
    partitioned = trajectories.repartition(
        2 + row_count // TRAJECTORIES_PER_TASK, "customer_name"
    ).sortWithinPartitions("customer_name")
    features = materialize(partitioned.withColumn("features", array_to_vector("shape")))
    # Unlike the block solver, the row solver handles fewer distinct trajectories than clusters.
    k_means = partial(
        KMeans,
        k=NUM_CLUSTERS,
        solver="row",
        maxIter=50,
        tol=1e-3,
        predictionCol="cluster",
    )
    models = run_concurrently(
        trajectories.sparkSession,
        (
            partial(k_means(seed=seed).fit, features)
            for seed in range(NUM_INITIALIZATIONS)
        ),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
    return best_model.transform(features).drop("features")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean trajectory, oldest month first."""
    mean_shape_expr = f"array({', '.join(f'avg(shape[{i}])' for i in range(TRAJECTORY_MONTHS))}) AS mean_shape"
    return aggregate(clustered, ["cluster"], "count(*) AS customers", mean_shape_expr)


def customer_trajectory_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers by ARR trajectory (e.g. steady, growing, declining or new) and store the cluster profiles."""
    clustered = with_clusters(build_arr_trajectories(billing_ledger(spark, data_dir)))
    store_results(
        Warehouse(spark, output), trajectory_clusters=cluster_profiles(clustered)
    )
    return clustered.drop("shape")
