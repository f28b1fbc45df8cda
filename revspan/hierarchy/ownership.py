"""Ownership groups: accounts that share an ultimate parent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.operators.bridge import aggregate_bridge
from revspan.operators.graph import trace_to_roots
from revspan.operators.relational import aggregate, join_lookup
from revspan.plans.model import RevenueModel
from revspan.sources.inputs import read_billing_lines, read_input
from revspan.sources.mapping import STANDARD_MAPPING, ColumnMapping

# The standard mapping with the name as its only customer column. The name is later replaced by its ownership group.
GROUP_MAPPING = ColumnMapping.of(
    [
        ("customer_name", "customer_level_1", "customer"),
        *(entry for entry in STANDARD_MAPPING.entries if entry.dimension != "customer"),
    ]
)


def _resolve_root_accounts(accounts: DataFrame) -> DataFrame:
    paths = trace_to_roots(
        accounts.selectExpr("account_id AS id", "parent_id AS parent", "0 AS weight")
    )
    return paths.selectExpr(
        "id AS account_id", "root AS root_id", "int(steps) AS depth"
    )


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Return each account's ultimate parent, depth and group size; all are null if its parent chain has a cycle."""
    account_roots = _resolve_root_accounts(accounts)
    root_names = accounts.selectExpr(
        "account_id AS root_id", "customer_name AS root_name"
    )
    groups = aggregate(account_roots, ["root_id"], "count(*) AS group_accounts").join(
        root_names, "root_id"
    )
    return (
        accounts.selectExpr("account_id")
        .join(join_lookup(account_roots, groups, ["root_id"]), "account_id", "left")
        .selectExpr(
            "account_id",
            "root_id",
            "root_name",
            "depth",
            "group_accounts",
            "root_id IS NULL AS in_cycle",
        )
    )


def build_group_model(source: DataFrame, accounts: DataFrame) -> RevenueModel:
    """Build a revenue model from billing lines, treating each ownership group as one customer.

    A line's group is the ultimate parent of the lowest-id account with the same customer name. It falls
    back to the account itself if no root is found, or to the customer name if no account matches.
    """
    first_accounts = aggregate(
        accounts, ["customer_name"], "min(account_id) AS account_id"
    )
    groups = first_accounts.join(
        _resolve_root_accounts(accounts), "account_id", "left"
    ).selectExpr(
        "customer_name AS customer_level_1", "nvl(root_id, account_id) AS group_id"
    )

    def map_customers_to_groups(df: DataFrame) -> DataFrame:
        group_key = F.expr(
            "nvl(concat('account:', group_id), concat('name:', customer_level_1))"
        )
        joined = join_lookup(
            df, groups, ["customer_level_1"], "left", nulls_match=False
        )
        return joined.withColumn("customer_level_1", group_key)

    return RevenueModel.from_source(source, GROUP_MAPPING).relabelled(
        map_customers_to_groups
    )


def account_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every account to its ultimate parent, providing a group level for the customer hierarchy."""
    return resolve_ultimate_parents(read_input(spark, data_dir, "accounts"))


def parent_group_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company revenue bridge by ownership group, so intra-group moves are neither churn nor new revenue."""
    model = build_group_model(
        read_billing_lines(spark, data_dir), read_input(spark, data_dir, "accounts")
    )
    return aggregate_bridge(model.movements())
