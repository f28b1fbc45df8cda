"""Entity resolution for account records that refer to the same company."""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.text import clean_text
from revspan.operators.graph import connected_components
from revspan.operators.relational import aggregate, join_lookup
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_input

IDENTIFYING_COLUMNS = ("customer_name", "tax_ref", "billing_domain")


def build_identity_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a normalised name, tax number or domain.

    Each account is linked only to the lowest account id with the same match key. This yields
    the same connected components as linking all pairs, with one edge per account and key.
    """
    match_keys_expr = f"posexplode(array({', '.join(map(clean_text, IDENTIFYING_COLUMNS))})) AS (field, value)"
    match_keys = materialize(
        accounts.selectExpr("account_id", match_keys_expr).filter("value != ''")
    )
    key_stats = aggregate(
        match_keys,
        ["field", "value"],
        "min(account_id) AS first_holder",
        "count(*) AS holders",
    )
    edges = join_lookup(
        match_keys, key_stats.filter("holders > 1"), ["field", "value"]
    ).selectExpr("account_id", "first_holder")
    components = connected_components(edges).toDF("account_id", "component")
    members = accounts.join(components, "account_id", "left").selectExpr(
        "account_id", "nvl(component, account_id) AS cluster_id", "customer_name"
    )
    clusters = aggregate(
        members,
        ["cluster_id"],
        "count(*) AS cluster_size",
        "min_by(customer_name, account_id) FILTER (WHERE customer_name IS NOT NULL) AS canonical_name",
    )
    return join_lookup(members.drop("customer_name"), clusters, ["cluster_id"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by company so that spelling variants and renamed customers share a canonical name."""
    return build_identity_clusters(read_input(spark, data_dir, "accounts"))
