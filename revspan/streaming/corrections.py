"""Streaming job that maintains ARR totals as corrections arrive, possibly out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revspan.functions.billing import is_recurring
from revspan.functions.columns import prevent_filter_pushdown
from revspan.functions.dates import parse_month
from revspan.functions.money import as_money
from revspan.incremental.changes import (
    billing_table,
    live_lines,
    new_versions,
    quarantine_unknown_ops,
)
from revspan.operators.relational import aggregate, sums, union_all
from revspan.sources.inputs import read_billing_lines
from revspan.sources.warehouse import Warehouse
from revspan.streaming.runner import is_batch_committed, read_stream, start

CORRECTED_ARR_TABLE = ("live", "corrected_arr")
_ARR_FIELDS = ("service_line", "is_recurring", "month", "revenue")


def _signed_contributions(
    versions_df: DataFrame, original: int, corrected: int
) -> DataFrame:
    """Return each line's contribution to the original and corrected totals: 1 adds, -1 subtracts, 0 has no effect."""
    recurring_df = live_lines(versions_df).filter(
        f"{is_recurring('is_recurring')} AND revenue != 0"
    )
    return recurring_df.selectExpr(
        "service_line",
        f"{prevent_filter_pushdown(parse_month('month'))} AS month",
        f"{12 * original} * revenue AS original_arr",
        f"{12 * corrected} * revenue AS corrected_arr",
        f"{original}L AS original_lines",
        f"{corrected}L AS corrected_lines",
    ).filter("month IS NOT NULL")


def _sum_contributions(*contributions: DataFrame) -> DataFrame:
    totals_df = aggregate(
        union_all(contributions),
        ["service_line", "month"],
        *(
            f"{as_money(f'sum({name})')} AS {name}"
            for name in ("original_arr", "corrected_arr")
        ),
        *sums("original_lines", "corrected_lines"),
    )
    return totals_df.filter("original_lines > 0 OR corrected_lines > 0")


def start_corrections_stream(
    changes: DataFrame,
    source: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain original and corrected ARR per product family and month, seeded from the billing lines in ``source``.

    Each micro-batch updates the totals by the delta between the old and new version of each
    changed line. Totals are committed before versions, which makes replays idempotent: a
    replayed batch either computes the same delta or finds its totals already committed.
    """
    versions_table = billing_table(
        warehouse, "live", "corrected_arr_lines", source, _ARR_FIELDS
    )
    totals_table = warehouse.table(*CORRECTED_ARR_TABLE)
    if not totals_table.exists():
        totals_table.replace(
            _sum_contributions(
                _signed_contributions(versions_table.read(), original=1, corrected=1)
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_unknown_ops(warehouse, batch_df)
        updates_df, superseded_df = new_versions(versions_table, batch_df)
        if not is_batch_committed(totals_table, batch_id):
            deltas = _signed_contributions(
                updates_df, original=0, corrected=1
            ), _signed_contributions(superseded_df, original=0, corrected=-1)
            totals_table.replace(
                _sum_contributions(totals_table.read(), *deltas), batch_id=batch_id
            )
        versions_table.upsert(updates_df, ["line_id"])

    return start(changes, write_batch, warehouse, "corrected_arr", trigger_interval)


def stream_corrected_arr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the correction feed and return ARR and its restatement per product family and month."""
    warehouse = Warehouse(spark, output)
    changes = read_stream(spark, data_dir, "billing_changes")
    start_corrections_stream(
        changes, read_billing_lines(spark, data_dir), warehouse
    ).awaitTermination()
    restatement_expr = f"{as_money('corrected_arr - original_arr')} AS restatement"
    totals_df = warehouse.table(*CORRECTED_ARR_TABLE).read()
    return totals_df.selectExpr(
        "service_line", "month", "original_arr", "corrected_arr", restatement_expr
    )
