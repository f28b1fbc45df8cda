"""Contract renewal rates and renewal chains."""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.money import from_cents, cents_to_money_columns, ratio, to_cents
from revspan.operators.graph import trace_to_roots
from revspan.operators.relational import aggregate, join_lookup
from revspan.sources.inputs import read_input
from revspan.subscriptions.schedule import CONTRACT_REJECT_REASON


def renewals_by_month(subscriptions: DataFrame) -> DataFrame:
    """Return renewal counts, values and rates for valid contracts per product family and expiry month."""
    renewed_ids = (
        subscriptions.filter("renewed_from != contract_id")
        .selectExpr("renewed_from AS contract_id")
        .distinct()
    )
    due_contracts = subscriptions.filter(
        f"{CONTRACT_REJECT_REASON} IS NULL"
    ).selectExpr(
        "contract_id",
        "service_line",
        "trunc(end_date, 'MM') AS due_month",
        f"{to_cents('contract_value')} AS cents",
    )
    totals = aggregate(
        due_contracts.join(
            renewed_ids.selectExpr("*", "true AS renewed"), "contract_id", "left"
        ),
        ["service_line", "due_month"],
        "count(*) AS due_contracts",
        "count(renewed) AS renewed_contracts",
        "sum(cents) AS due_value",
        "sum(IF(renewed, cents, 0)) AS renewed_value",
    )
    return totals.selectExpr(
        "service_line",
        "due_month",
        "due_contracts",
        "renewed_contracts",
        *cents_to_money_columns("due_value", "renewed_value"),
        f"{ratio('renewed_contracts', 'due_contracts')} AS renewal_rate",
        f"{ratio('renewed_value', 'due_value')} AS value_rate",
    )


def contract_origins(subscriptions: DataFrame) -> DataFrame:
    """Return each contract's origin, with the renewal count and cumulative value along its renewal chain.

    Contracts whose chain contains a cycle have no origin and are flagged ``in_cycle``.
    """
    contracts = subscriptions.selectExpr(
        "contract_id AS id",
        "renewed_from AS parent",
        f"nvl({to_cents('contract_value')}, 0) AS weight",
        "start_date",
    )
    origins = contracts.selectExpr(
        "id AS root", "start_date AS origin_start", "weight AS origin_value"
    )
    chains = join_lookup(trace_to_roots(contracts), origins, ["root"])
    return (
        contracts.selectExpr("id")
        .join(chains, "id", "left")
        .selectExpr(
            "id AS contract_id",
            "root AS origin_id",
            "origin_start",
            "int(steps) AS renewals",
            f"{from_cents('bigint(total) + origin_value')} AS chain_value",
            "root IS NULL AS in_cycle",
        )
    )


def renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many expiring contracts, and how much of their value, were renewed per product family and month."""
    return renewals_by_month(read_input(spark, data_dir, "subscriptions"))


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract back through its renewals to the original contract."""
    return contract_origins(read_input(spark, data_dir, "subscriptions"))
