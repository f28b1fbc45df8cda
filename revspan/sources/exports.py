"""Ingestion of a second billing system's CSV exports, which arrive as one row per raw text line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.functions.dates import parse_month
from revspan.functions.money import MONEY_TYPE
from revspan.operators.relational import join_lookup
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_input
from revspan.sources.warehouse import StoredTable, Warehouse

# The fields of an export line, in order.
EXPORT_FIELDS = {
    "account": "STRING",
    "market": "STRING",
    "territory": "STRING",
    "family": "STRING",
    "sku": "STRING",
    "charge_type": "STRING",
    "period": "DATE",
    "net_amount": MONEY_TYPE,
    "ledger": "STRING",
}
EXPORT_LINE_KEY = ("file_name", "line_no")

# Parse with a regex because Spark's CSV reader repairs stray quotes, and such lines must be
# quarantined. Possessive quantifiers avoid backtracking, so even very long lines match in one pass.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(EXPORT_FIELDS) - 1}}}\z"
)
_AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def _unquote_field(field: str) -> str:
    unquoted_expr = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted_expr}, {field}), '')"""


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, if that is 'ok', its typed fields.

    The other statuses are 'malformed', 'bad_period' and 'bad_amount'. Whitespace is not
    trimmed, empty fields become null, and ``period`` is the first day of its month.
    """
    fields_expr = (
        f"regexp_extract_all(concat(raw_line, ','), r'({_CSV_FIELD_PATTERN}),')"
    )
    split_df = lines.filter("line_no != 1").selectExpr(
        "*", f"IF(raw_line RLIKE r'{_CSV_LINE_PATTERN}', {fields_expr}, NULL) AS fields"
    )
    unquoted_df = split_df.selectExpr(
        "*",
        *(
            f"{_unquote_field(f'fields[{i}]')} AS {name}"
            for i, name in enumerate(EXPORT_FIELDS)
        ),
    )
    status_expr = f"""CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN period_start IS NULL THEN 'bad_period'
        WHEN net_amount NOT RLIKE r'{_AMOUNT_PATTERN}' THEN 'bad_amount'
        ELSE 'ok' END AS status"""
    validated_df = unquoted_df.selectExpr(
        "*", f"{parse_month('period')} AS period_start"
    ).selectExpr("*", status_expr)
    cast_exprs = (
        f"CAST(IF(status = 'ok', {'period_start' if name == 'period' else name}, NULL) AS {data_type}) AS {name}"
        for name, data_type in EXPORT_FIELDS.items()
    )
    return validated_df.selectExpr(*lines.columns, "status", *cast_exprs)


def _append_new_lines(table: StoredTable, rows: DataFrame) -> DataFrame:
    if table.exists():
        rows = join_lookup(
            rows, table.read().selectExpr(*EXPORT_LINE_KEY), EXPORT_LINE_KEY, "anti"
        )
    return table.append(rows).read()


def load_exports(lines: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Append valid export lines to the typed table, quarantine the rest, and return both tables.

    Lines are keyed by file name and line number, so reloading a file is idempotent.
    """
    parsed_df = materialize(parse_export_lines(lines))
    valid_df = parsed_df.filter("status = 'ok'").selectExpr(
        "record_id", *EXPORT_LINE_KEY, *EXPORT_FIELDS
    )
    rejected_df = parsed_df.filter("status != 'ok'").selectExpr(
        "record_id", *EXPORT_LINE_KEY, "raw_line", "status AS reason"
    )
    writes = [
        partial(
            _append_new_lines, warehouse.table("source", "billing_exports"), valid_df
        ),
        partial(
            _append_new_lines,
            warehouse.table("quarantine", "billing_exports"),
            rejected_df,
        ),
    ]
    return tuple(run_concurrently(warehouse.spark, writes))


def export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the billing exports and return every loaded line with its status and fields."""
    valid_df, rejected_df = load_exports(
        read_input(spark, data_dir, "billing_exports"), Warehouse(spark, output)
    )
    accepted_df = valid_df.selectExpr("record_id", "'ok' AS status", *EXPORT_FIELDS)
    return accepted_df.unionByName(
        rejected_df.selectExpr("record_id", "reason AS status"),
        allowMissingColumns=True,
    )
