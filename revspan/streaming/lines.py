"""Streams that ingest, aggregate and monitor billing lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revspan.functions.billing import line_status, recurring_mrr
from revspan.functions.dates import month_diff, month_id, parse_month, utc_date
from revspan.functions.money import MONEY_TYPE, as_money, from_cents, to_cents
from revspan.operators.core import DIMENSION_KEYS, key_columns, get_valid_lines
from revspan.operators.relational import aggregate, build_key_set, sums
from revspan.sources.splits import small_splits
from revspan.sources.warehouse import StoredTable, Warehouse, partition_by_id_range
from revspan.streaming.runner import merge_batch_totals, read_stream, start

CLEAN_LINES_TABLE = ("live", "billing_lines", partition_by_id_range("line_id"))
REJECTED_LINES_TABLE = (
    "quarantine",
    "streamed_billing_lines",
    partition_by_id_range("line_id"),
)
LIVE_FACTS_TABLE = ("live", "fact_revenue", month_id("month"))
DAILY_POSTINGS_TABLE = ("live", "daily_postings", "year(posted_day)")

_FACT_KEY = ("revenue_key", *DIMENSION_KEYS, "month")
_POSTING_KEY = ("posted_day", "entity_id")


def _append_deduplicated(table: StoredTable, lines: DataFrame) -> None:
    """Append the lines that are not already in the table, deduplicated by ``line_id``.

    The write is idempotent: a replayed batch contains only duplicates and adds no rows.
    """
    if table.exists():
        lines = lines.join(
            build_key_set(table.lookup(lines, ["line_id"]), ["line_id"]),
            "line_id",
            "anti",
        )
    table.append(lines, once_by="line_id")


def start_ingest_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each line exactly once to the clean or quarantine table.

    The target tables serve as the deduplication state, so duplicates are dropped however late they arrive.
    """
    mrr_expr = f"{as_money(recurring_mrr('revenue', 'is_recurring'))} AS mrr"
    clean_table = warehouse.table(*CLEAN_LINES_TABLE)
    rejected_table = warehouse.table(*REJECTED_LINES_TABLE)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with_month = batch_df.selectExpr("*", f"{parse_month('month')} AS billed_month")
        with_status = with_month.selectExpr(
            "*", f"{line_status('revenue', 'billed_month')} AS reason"
        )
        _append_deduplicated(
            clean_table,
            with_status.filter("reason = 'ok'")
            .drop("reason")
            .selectExpr("*", mrr_expr),
        )
        _append_deduplicated(rejected_table, with_status.filter("reason != 'ok'"))

    return start(lines, write_batch, warehouse, "billing_ingest", every)


def _aggregate_facts(lines: DataFrame) -> DataFrame:
    return aggregate(
        get_valid_lines(lines, keep=("posted_at",)).selectExpr("*", *key_columns()),
        _FACT_KEY,
        *(
            f"{from_cents(f'sum({to_cents(name)})')} AS {name}"
            for name in ("revenue", "mrr")
        ),
        *sums("volume"),
        "max(posted_at) AS last_posted_at",
    )


def start_facts_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains revenue, MRR and volume totals by revenue key, dimension keys and month."""
    table = warehouse.table(*LIVE_FACTS_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, _FACT_KEY, _aggregate_facts(batch_df), batch_id, last_posted_at="max"
        )

    return start(lines, write_batch, warehouse, "fact_revenue", every)


def _aggregate_daily_postings(lines: DataFrame) -> DataFrame:
    postings = lines.selectExpr(
        f"{utc_date('posted_at')} AS posted_day",
        "entity_id",
        f"{parse_month('month')} AS month",
        f"nvl({to_cents('revenue')}, 0) AS cents",
    ).selectExpr("*", f"{month_diff('month', 'posted_day')} >= 2 AS late")
    return aggregate(
        postings,
        _POSTING_KEY,
        "count(*) AS lines",
        "count_if(cents < 0) AS credit_lines",
        f"count_if({line_status('cents', 'month')} != 'ok') AS unusable_lines",
        "count_if(late) AS late_lines",
        f"{from_cents('sum(cents)')} AS revenue",
        f"{from_cents('sum(IF(late, cents, 0))')} AS late_revenue",
    )


def start_postings_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains counts per billing entity and UTC posting day.

    A line is late if it is posted two or more months after its billing month.
    """
    table = warehouse.table(*DAILY_POSTINGS_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, _POSTING_KEY, _aggregate_daily_postings(batch_df), batch_id
        )

    return start(lines, write_batch, warehouse, "postings", every)


def stream_billing_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the billing lines exactly once and return each ingested line with its status."""
    warehouse = Warehouse(spark, output)
    start_ingest_stream(
        read_stream(spark, data_dir, "billing_lines"), warehouse
    ).awaitTermination()
    clean = warehouse.table(*CLEAN_LINES_TABLE).read().selectExpr("*", "'ok' AS reason")
    rejected = (
        warehouse.table(*REJECTED_LINES_TABLE)
        .read()
        .selectExpr("*", f"CAST(NULL AS {MONEY_TYPE}) AS mrr")
    )
    return clean.unionByName(rejected).selectExpr(
        "line_id",
        "reason AS status",
        "customer_name",
        "billed_month AS month",
        "revenue",
        "mrr",
        "posted_at",
    )


def stream_fact_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live revenue fact table from the available billing lines."""
    warehouse = Warehouse(spark, output)
    with small_splits(spark):
        start_facts_stream(
            read_stream(spark, data_dir, "billing_lines"), warehouse
        ).awaitTermination()
    return warehouse.table(*LIVE_FACTS_TABLE).read()


def stream_posting_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each billing entity's daily feed for volume, late postings, credit notes and invalid lines."""
    warehouse = Warehouse(spark, output)
    start_postings_stream(
        read_stream(spark, data_dir, "billing_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(*DAILY_POSTINGS_TABLE).read()
