"""Cross-sell recommendations: the products each customer is most likely to adopt.

Each customer has a set of *signals*: one per adopted product, one for its sector, and a global
signal shared by all customers. Each signal ranks products by their share of its associated
adoptions, and a product's score is its maximum share across the customer's signals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.customers.adoption import compute_product_adoptions
from revspan.customers.ledger import CustomerLedger, arr_at, get_arr_lines
from revspan.functions.keys import binary_hash_key
from revspan.functions.money import ratio
from revspan.operators.relational import aggregate, join_lookup
from revspan.prediction.results import store_results
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.mapping import STANDARD_MAPPING
from revspan.sources.warehouse import Warehouse

HORIZON = 12
TOP_K = 5
# Pseudo-count added to each signal's total adoptions when computing shares, to down-weight rare signals.
SHRINKAGE = 5
_GLOBAL_SIGNAL_ID = "binary('')"
_SECTOR = binary_hash_key(["sector"])
_PRODUCT = STANDARD_MAPPING.product_levels


def product_adoptions(source: DataFrame) -> DataFrame:
    """Return each customer's products with a compact ``product_id`` and the ``sector`` from its first billed month."""
    sectors = aggregate(
        get_arr_lines(source),
        ["customer_name", "customer_level_2"],
        "min(month_id) AS since",
    )
    initial_sectors = aggregate(
        sectors,
        ["customer_name"],
        "min(struct(since, customer_level_2)).customer_level_2 AS sector",
    )
    adoptions = compute_product_adoptions(source, _PRODUCT).selectExpr(
        "*", f"{binary_hash_key(_PRODUCT)} AS product_id"
    )
    return join_lookup(adoptions, initial_sectors, ["customer_name"])


def _rank_tier_expr(rank: str) -> str:
    """Bucket ranks into tiers (1-8 is tier 3, 9-16 is tier 4, etc.) so an equi-join can select the top ranks."""
    return f"length(bin(greatest({rank}, 8) - 1))"


def _rank_products_by_signal(adoptions: DataFrame) -> DataFrame:
    """Compute the adoption ``share`` and rank ``tier`` of each product per signal.

    Each product is linked only to those adopted immediately before and after it, so a
    customer's links grow linearly with its adoptions rather than quadratically.
    """
    previous_product_expr = "lag(product_id) OVER (PARTITION BY customer_name ORDER BY adopted_in, product_id) AS previous"
    stack_args = f"previous, product_id, product_id, previous, {_SECTOR}, product_id, {_GLOBAL_SIGNAL_ID}, product_id"
    signal_products = (
        adoptions.selectExpr("*", previous_product_expr)
        .selectExpr(f"stack(4, {stack_args}) AS (signal, product_id)")
        .dropna()
    )
    return aggregate(
        signal_products, ["signal", "product_id"], "count(*) AS seen"
    ).selectExpr(
        "signal",
        "product_id",
        f"seen / (sum(seen) OVER (PARTITION BY signal) + {SHRINKAGE}) AS share",
        f"{_rank_tier_expr('row_number() OVER (PARTITION BY signal ORDER BY seen DESC, product_id)')} AS tier",
    )


def _build_customer_signals(
    adoptions: DataFrame, active_customers: DataFrame
) -> DataFrame:
    """Return one row per active customer and signal, with the customer's product count in ``products``."""
    product_counts = aggregate(
        adoptions, ["customer_name", "sector"], "count(*) AS products"
    )
    customers = (
        active_customers.selectExpr("customer_name")
        .join(product_counts, "customer_name", "left")
        .fillna({"products": 0})
    )
    general_signals = customers.selectExpr(
        "*", f"explode(array({_SECTOR}, {_GLOBAL_SIGNAL_ID})) AS signal"
    )
    product_signals = join_lookup(
        adoptions.selectExpr("customer_name", "product_id AS signal"),
        customers,
        ["customer_name"],
    )
    return general_signals.unionByName(product_signals)


def recommend_products(
    adoptions: DataFrame, ledger: CustomerLedger, cutoff_month: int, top_k: int = TOP_K
) -> DataFrame:
    """For each customer active at the cutoff, return the ``top_k`` products adopted only by other customers.

    Each ranking is pruned to the tiers covering the customer's product count plus ``top_k``.
    Lower-ranked products cannot reach the top ``top_k``, so the result matches scoring every product.
    """
    past_adoptions = adoptions.filter(f"adopted_in <= {cutoff_month}")
    signals = _build_customer_signals(
        past_adoptions, ledger.customers.filter(f"{arr_at(str(cutoff_month))} > 0")
    )
    signal_tiers = signals.selectExpr(
        "*",
        f"explode(sequence({_rank_tier_expr('1')}, {_rank_tier_expr(f'products + {top_k}')})) AS tier",
    )
    key_columns = ["customer_name", "product_id"]
    scores = aggregate(
        join_lookup(
            signal_tiers, _rank_products_by_signal(past_adoptions), ["signal", "tier"]
        ),
        key_columns,
        "max(share) AS score",
    )
    candidates = scores.join(
        adoptions.selectExpr(*key_columns, "adopted_in"), key_columns, "left"
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_name ORDER BY score DESC, product_id) AS position"
    ranked = candidates.filter(f"nvl(adopted_in > {cutoff_month}, true)").selectExpr(
        "*", rank_expr
    )
    catalogue = past_adoptions.selectExpr("product_id", *_PRODUCT).distinct()
    return join_lookup(
        ranked.filter(f"position <= {top_k}"), catalogue, ["product_id"]
    ).selectExpr(
        "customer_name", "position", *_PRODUCT, "adopted_in IS NOT NULL AS adopted"
    )


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the top five recommendations per active customer and return a backtest from one year earlier."""
    source = read_billing_lines(spark, data_dir)
    tasks = [
        partial(materialize, product_adoptions(source)),
        partial(CustomerLedger.from_source, source),
    ]
    adoptions, ledger = run_concurrently(spark, tasks)
    backtest = materialize(
        recommend_products(adoptions, ledger, ledger.last_month - HORIZON)
    )
    hit_rate_expr = f"{ratio('count_if(adopted)', 'count(*)')} AS hit_rate"
    store_results(
        Warehouse(spark, output),
        cross_sell=recommend_products(adoptions, ledger, ledger.last_month).drop(
            "adopted"
        ),
        cross_sell_quality=aggregate(
            backtest,
            [],
            "count(*) AS offers",
            "count_if(adopted) AS hits",
            hit_rate_expr,
        ),
    )
    return backtest
