"""Hierarchy traversal and connected components in O(log(depth)) iterations.

Every iteration is checkpointed. High-degree nodes are handled with partial aggregation
and split joins, without ever collecting an adjacency list.
"""

from itertools import count

from pyspark.sql import DataFrame

from revspan.operators.relational import aggregate, join_lookup, union_all
from revspan.sources.folders import materialize, scratch_folder

# Pointer jumps per iteration. Three jumps quadruple the length of the known paths.
JUMPS_PER_PASS = 3
# Checkpointing preserves Spark's size estimate, whose digit count multiplies with every self-join.
# Writing to Parquet at this interval resets the estimate to the actual size.
PASSES_PER_WRITE = 5


def _checkpoint_pass(df: DataFrame, iteration: int) -> DataFrame:
    if iteration % PASSES_PER_WRITE:
        return materialize(df)
    path = f"{scratch_folder(df.sparkSession)}/pass"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its end node."""
    next_paths = known_paths.toDF(
        "root", "next_root", "next_steps", "next_total", "next_arrived"
    )
    return join_lookup(paths, next_paths, ["root"]).selectExpr(
        "id",
        "next_root AS root",
        "steps + next_steps AS steps",
        "total + next_total AS total",
        "next_arrived AS arrived",
    )


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each node, given a unique ``id``, a ``parent`` and an integer ``weight``.

    A root is a node whose parent is null, itself or unknown. Returns ``id``, ``root``,
    ``steps`` and ``total``, the sum of the path's weights excluding the root's. Nodes in
    a cycle and their descendants have no root and are omitted.
    """
    parents = nodes.selectExpr("id AS parent", "true AS found")
    edges = join_lookup(
        nodes.selectExpr("id", "nvl(parent, id) AS parent", "weight"),
        parents,
        ["parent"],
        "left",
    )
    paths = edges.selectExpr("*", "found IS NULL OR parent = id AS arrived").selectExpr(
        "id",
        "IF(arrived, id, parent) AS root",
        "IF(arrived, 0L, 1L) AS steps",
        "CAST(IF(arrived, 0, weight) AS DECIMAL(38)) AS total",
        "arrived",
    )
    paths = materialize(paths)
    resolved_paths = [paths.filter("arrived")]
    for iteration in count(1):
        known_paths = union_all([*resolved_paths[:-1], paths])
        paths = paths.filter("NOT arrived")
        for _ in range(JUMPS_PER_PASS):
            paths = _extend_paths(paths, known_paths)
        paths = _checkpoint_pass(paths, iteration)
        resolved_paths.append(paths.filter("arrived"))
        resolved_count, pending_count = aggregate(
            paths, [], "count_if(arrived)", "count_if(NOT arrived)"
        ).first()
        # Depths are contiguous, so if an iteration resolves nothing, all remaining paths lead to cycles.
        if not resolved_count or not pending_count:
            return union_all(resolved_paths).drop("arrived")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS smallest").toDF(
        "low", "smallest"
    )
    return join_lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "nvl(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges, aggregate(edges, ["high"], "min(low) AS smallest"), ["high"]
    )
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        aggregate(endpoints, ["node"], "bool_or(is_leaf) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``: the smallest id it is connected to.

    The smallest id in each component has no output row. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges)
    for iteration in count(1):
        edges = _checkpoint_pass(
            _small_star(materialize(_large_star(edges))), iteration
        )
        if _is_star_forest(edges):
            return edges.toDF("id", "component")
