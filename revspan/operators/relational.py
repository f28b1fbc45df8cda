"""Aggregation, join and row numbering operators that stay parallel under data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions.columns import all_not_null
from revspan.functions.keys import binary_hash_key
from revspan.functions.money import from_cents
from revspan.functions.text import identifier
from revspan.sources.folders import materialize

# Maximum number of hash buckets per group for row numbering. Each bucket is sorted independently.
NUMBERING_SLICES = 1024
# Broadcast threshold for the estimated in-memory size of a key set.
BROADCAST_BYTES = 64 * 2**20
# Target number of row pairs per salt bucket in a many-to-many join.
PAIRS_PER_TASK = 50_000


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(measures)`` using SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def sums(*columns: str) -> list[str]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [f"sum({column}) AS {column}" for column in columns]


def select_with_codegen_barrier(
    df: DataFrame, columns: dict[str, str], cents_col: str
) -> DataFrame:
    """Select named expressions outside whole-stage codegen. ``cents_col`` is any cents column in ``df``.

    Fusing a wide projection with upstream operators generates a method too large for the JVM to compile.
    Adding a lambda prevents that fusion, so Spark splits the projection into small methods. Lambdas are
    interpreted, so this one sits in an equivalent branch that no realistic amount reaches.
    """
    last_col, last_expr = list(columns.items())[-1]
    projection = columns | {
        last_col: f"IF({cents_col} = {2**63 - 1}, transform(array({last_expr}), same -> same)[0], {last_expr})"
    }
    return df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in projection.items())
    )


def convert_cents_to_money(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Convert ``amount_cols`` from cents to currency amounts, preserving column order."""
    money_exprs = {name: from_cents(name) for name in reversed(amount_cols)}
    other_exprs = {name: name for name in df.columns if name not in money_exprs}
    return select_with_codegen_barrier(
        df, other_exprs | money_exprs, amount_cols[0]
    ).selectExpr(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame, key: str, sized_like: DataFrame) -> DataFrame:
    """Repartition evenly by a high-cardinality key before a step with high fan-out.

    Spark sizes partitions by input bytes, which gives too few for such a step. The
    checkpoint ``sized_like`` sets the partition count, which is scaled by up to eight
    times to use idle cores.
    """
    num_partitions = max(1, sized_like.rdd.getNumPartitions())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_partitions, min(8 * num_partitions, num_cores)),
        F.expr(f"xxhash64({key})"),
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join ``lookup_df``, typically a per-key aggregate, onto ``df``, keeping one copy of the join keys.

    Adaptive query execution (AQE) splits a skewed key only if both join sides come directly
    from a shuffle, which is not true of a side just aggregated by the join keys. Comparing
    with ``<=>`` forces a separate shuffle on each side, so skewed keys can be split. A
    side that turns out to be small is broadcast instead.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(keys))
    # Keep the first key separate so sorts can use prefix comparison. Pack the rest into one
    # struct, since planning time doubles with each additional null-safe comparison.
    first_key, *other_keys = keys
    join_keys = {"_first_key": first_key} | (
        {"_other_keys": f"struct({', '.join(other_keys)})"} if other_keys else {}
    )
    value_cols = [identifier(name) for name in lookup_df.columns if name not in keys]
    lookup_df = lookup_df.selectExpr(
        *(f"{key} AS {alias}" for alias, key in join_keys.items()), *value_cols
    )
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for alias, key in join_keys.items())
    )
    return df.join(lookup_df, condition, how).drop(*join_keys)


class MeasuredKeys(NamedTuple):
    """Distinct keys, the table partitions they belong to, and whether a join will broadcast them."""

    rows: DataFrame
    partitions: set[str]
    is_broadcast: bool


def build_measured_keys(
    df: DataFrame, keys: Sequence[str], partition_by: str | None = None
) -> MeasuredKeys:
    """Return the distinct keys of ``df`` for filtering a large table.

    The key set is checkpointed and its size estimated. A small set is broadcast, so the large
    table is filtered without a shuffle; otherwise both sides are shuffled as usual.
    """
    keys_df = materialize(df.selectExpr(*keys).distinct())
    size_expr = f"sum(octet_length(string(struct(*))) + {16 * len(keys) + 32})"
    partition_sizes = dict(
        aggregate(keys_df, [f"string({partition_by or 0})"], size_expr).collect()
    )
    should_broadcast = sum(partition_sizes.values()) <= BROADCAST_BYTES
    return MeasuredKeys(
        F.broadcast(keys_df) if should_broadcast else keys_df,
        set(partition_sizes),
        should_broadcast,
    )


def build_key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key DataFrame from ``build_measured_keys``, for filtering an unpartitioned table."""
    return build_measured_keys(df, keys).rows


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Join like ``join_lookup`` when both sides may have many rows per key. Both sides are read twice.

    AQE detects skew from input size, so a key with few input rows but very many output pairs stays
    in one task. Such keys are salted here: ``left_df`` rows are bucketed by the ``salt_by`` column, and
    ``right_df`` rows are replicated to every bucket.
    """
    keys_df = left_df.selectExpr(*keys, "true AS _own").union(
        right_df.selectExpr(*keys, "false AS _own")
    )
    num_buckets_expr = f"least(count_if(_own), ceil(count_if(_own) / {PAIRS_PER_TASK} * count_if(NOT _own))) AS _parts"
    skewed_keys_df = materialize(
        aggregate(keys_df, keys, num_buckets_expr).filter("_parts > 1")
    )
    if not skewed_keys_df.count():
        return join_lookup(left_df, right_df, keys, how)

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = join_lookup(df, skewed_keys_df, keys, "left").selectExpr(
            "*", f"{salt_expr} AS _salt"
        )
        salted_key = binary_hash_key([f"string({key})" for key in (*keys, "_salt")])
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted_df.selectExpr(
            *map(identifier, df.columns), f"{salted_key} AS _part"
        ).repartition(num_partitions, "_part")

    replicated_df = salt_and_repartition(
        right_df, "explode(sequence(0, nvl(_parts, 1) - 1))"
    ).drop(*keys)
    return (
        salt_and_repartition(left_df, f"pmod(xxhash64({salt_by}), nvl(_parts, 1))")
        .join(replicated_df, "_part", how)
        .drop("_part")
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_cols`` (nulls lowest), partially aggregated before the shuffle."""
    return aggregate(
        df, keys, f"max(struct({', '.join(order_cols)})) AS greatest"
    ).selectExpr(*keys, "greatest.*")


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all but one row per key, numbered from 2 in ``rn``, without sorting a whole group in one task.

    Each group is bucketed by a hash of ``order_cols``. Each bucket is numbered independently
    and offset by the row count of the preceding buckets. ``df`` is read twice.
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join(order_cols)
    bucketed_df = df.selectExpr(
        "*", f"pmod(xxhash64({order_by}), {NUMBERING_SLICES}) AS slice"
    )
    offsets_df = aggregate(
        bucketed_df, [*keys, "slice"], "count(*) AS size"
    ).selectExpr(
        *keys,
        "slice",
        f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY slice) - size AS earlier",
        f"sum(size) OVER (PARTITION BY {partition_by}) AS group_size",
    )
    row_number_expr = f"earlier + row_number() OVER (PARTITION BY {partition_by}, slice ORDER BY {order_by})"
    duplicates_df = join_lookup(
        bucketed_df, offsets_df.filter("group_size > 1"), [*keys, "slice"]
    )
    return duplicates_df.selectExpr(
        *df.columns, f"CAST({row_number_expr} AS INT) AS rn"
    ).filter("rn > 1")
