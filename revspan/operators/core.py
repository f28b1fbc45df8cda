"""Build the core revenue table and its month spine from billing lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions.billing import recurring_mrr
from revspan.functions.columns import fill_nulls_with_empty, prevent_filter_pushdown
from revspan.functions.dates import billed_month, month_id, month_range, month_start
from revspan.functions.keys import hash_key
from revspan.functions.money import as_money, from_cents, to_cents
from revspan.functions.text import identifier
from revspan.operators.relational import aggregate
from revspan.operators.series import monthly_sums, with_year_and_offset
from revspan.settings import DEFAULT_SETTINGS, TAIL_MONTHS, ModelSettings
from revspan.sources.mapping import DIMENSION_GROUPS, STANDARD_MAPPING, ColumnMapping

DIMENSION_KEYS = ("customer_key", "product_key", "other_key")
HAS_REVENUE = "revenue != 0"
FRACTIONAL_VOLUME_TYPE = "DECIMAL(18,4)"


def to_scaled_volume(volume: str, settings: ModelSettings) -> str:
    """Convert a published volume to its internal integer form: a line count, or ten-thousandths of a unit."""
    return f"CAST({volume} * 10000 AS BIGINT)" if settings.volume_column else volume


def from_scaled_volume(scaled_volume: str, settings: ModelSettings) -> str:
    """Convert an internal integer volume back to its published form."""
    return (
        f"CAST({scaled_volume} * 0.0001 AS {FRACTIONAL_VOLUME_TYPE})"
        if settings.volume_column
        else scaled_volume
    )


def map_lines(
    source: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    settings: ModelSettings = DEFAULT_SETTINGS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map every source row to the model schema: string dimensions, ``month``, ``revenue`` and ``volume``.

    ``month`` is the first day of the billed month, or null if it cannot be parsed. Source columns
    in ``keep`` pass through unchanged. If an MRR column is configured, it is included as ``mrr``.
    """
    source_cols = mapping.source_columns(source.columns)
    month_expr = billed_month(
        identifier(source_cols["month"]), dict(source.dtypes)[source_cols["month"]]
    )
    measures = {"revenue": as_money(identifier(source_cols["revenue"])), "volume": "1L"}
    if settings.volume_column:
        measures["volume"] = (
            f"nvl(CAST({identifier(settings.volume_column)} AS {FRACTIONAL_VOLUME_TYPE}), 0)"
        )
    if settings.mrr_column:
        measures["mrr"] = f"nvl({as_money(identifier(settings.mrr_column))}, 0)"
    lines = source.selectExpr(
        *(
            f"CAST({identifier(source_cols[name])} AS STRING) AS {name}"
            for name in mapping.dimensions
        ),
        f"{month_expr} AS month",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
        *keep,
    )
    if settings.fill_blanks:
        return lines.selectExpr(
            *fill_nulls_with_empty(mapping.dimensions), "month", *measures, *keep
        )
    return lines


def get_valid_lines(source: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return the lines that feed the core table under the standard mapping, with ``mrr`` added.

    Reports that need only a few dimensions use this to skip the wide core aggregation.
    """
    lines = (
        map_lines(source, keep=keep)
        .filter(HAS_REVENUE)
        .withColumn("month", F.expr(prevent_filter_pushdown("month")))
    )
    return lines.filter("month IS NOT NULL").selectExpr(
        "*", f"{recurring_mrr('revenue', 'revenue_type')} AS mrr"
    )


def quarantine_reason(
    source: DataFrame, mapping: ColumnMapping = STANDARD_MAPPING
) -> str:
    """Return a SQL expression for a row's quarantine reason, which is null if its month is valid."""
    month_col = mapping.source_columns(source.columns)["month"]
    return f"""CASE WHEN {identifier(month_col)} IS NULL THEN 'missing_month'
        WHEN {billed_month(identifier(month_col), dict(source.dtypes)[month_col])} IS NULL THEN 'unreadable_month' END"""


def get_quarantined_lines(
    source: DataFrame, mapping: ColumnMapping = STANDARD_MAPPING
) -> DataFrame:
    """Return source rows with a missing or unparseable month, along with their ``quarantine_reason``."""
    reason_expr = quarantine_reason(source, mapping)
    return source.filter(f"{reason_expr} IS NOT NULL").selectExpr(
        "*", f"{reason_expr} AS quarantine_reason"
    )


def key_columns(
    mapping: ColumnMapping = STANDARD_MAPPING,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> list[str]:
    """Return select expressions for ``revenue_key`` followed by the three dimension keys."""
    return [
        f"{hash_key(cols, settings.key_separator)} AS {key}"
        for key, cols in get_key_dimensions(mapping).items()
    ]


def get_key_dimensions(mapping: ColumnMapping) -> dict[str, list[str]]:
    """Map each of the four hash keys to its dimension columns."""
    return {"revenue_key": mapping.dimensions} | {
        f"{group}_key": mapping.group(group) for group in DIMENSION_GROUPS
    }


def unpack_dimensions(mapping: ColumnMapping) -> list[str]:
    """Return select expressions that unpack the ``dimensions`` array into named columns."""
    return [f"dimensions[{i}] AS {name}" for i, name in enumerate(mapping.dimensions)]


def aggregate_year_totals(
    lines: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    settings: ModelSettings = DEFAULT_SETTINGS,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Aggregate mapped lines or core rows by year, exact ``dimensions`` array and ``group_cols``.

    This is the model's only shuffle of line-level data. ``cents`` is null for months
    with no lines. Lines with a null month are grouped into a year row with no amounts.
    """
    measures = {"volume": to_scaled_volume("volume", settings)} | (
        {"mrr": to_cents("mrr")} if settings.mrr_column else {}
    )
    projected = lines.selectExpr(
        f"array({', '.join(mapping.dimensions)}) AS dimensions",
        *group_cols,
        f"{month_id('month')} AS month_id",
        f"{to_cents('revenue')} AS cents",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )
    sum_exprs = monthly_sums("cents", "NULL"), *map(monthly_sums, measures)
    return aggregate(
        with_year_and_offset(projected),
        ["dimensions", "january", *group_cols],
        *sum_exprs,
    )


def relabel_years(
    year_totals: DataFrame,
    mapping: ColumnMapping,
    relabel: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``relabel`` to the unpacked dimension columns, then re-aggregate the year totals by the new values."""
    unpacked = year_totals.selectExpr(
        *unpack_dimensions(mapping), *year_totals.columns[1:]
    )
    sum_exprs = (
        f"array({', '.join(f'sum({name}[{i}])' for i in range(12))}) AS {name}"
        for name in year_totals.columns[2:]
    )
    return aggregate(
        relabel(unpacked),
        [f"array({', '.join(mapping.dimensions)}) AS dimensions", "january"],
        *sum_exprs,
    )


def explode_years_to_core(
    year_totals: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    settings: ModelSettings = DEFAULT_SETTINGS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Explode year totals into one core row per dimension combination and billed month, hashing keys once per year."""
    unpacked = year_totals.selectExpr(
        *unpack_dimensions(mapping), *year_totals.columns[1:]
    )
    # Selecting the keys before the columns they hash would double query planning time with each dimension.
    keyed = unpacked.selectExpr("*", *key_columns(mapping, settings))
    months = keyed.selectExpr("*", "posexplode(cents) AS (offset, amount)")
    billed_months = months.filter("amount IS NOT NULL").selectExpr(
        "*", f"{from_cents('amount')} AS revenue"
    )
    derived_mrr = (
        "revenue" if settings.direct_mrr else recurring_mrr("revenue", "revenue_type")
    )
    return billed_months.selectExpr(
        "revenue_key",
        *DIMENSION_KEYS,
        *mapping.dimensions,
        f"{month_start('january + offset')} AS month",
        "revenue",
        f"{from_cents('mrr[offset]') if settings.mrr_column else derived_mrr} AS mrr",
        f"{from_scaled_volume('volume[offset]', settings)} AS volume",
        *keep,
    )


def build_core_rows(
    source: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the core revenue table from billing lines.

    Lines with no revenue or no valid month are dropped. A month whose lines net to
    zero is kept, with revenue 0.
    """
    lines = map_lines(source, mapping, settings).filter(HAS_REVENUE)
    return explode_years_to_core(
        aggregate_year_totals(lines, mapping, settings), mapping, settings
    )


def merge_core_rows(core_df: DataFrame) -> DataFrame:
    """Merge core rows from multiple batches, summing rows with the same dimensions and month."""
    dtypes = dict(core_df.dtypes)
    measures = ("revenue", "mrr", "volume")
    sum_exprs = (f"CAST(sum({name}) AS {dtypes[name]}) AS {name}" for name in measures)
    return aggregate(
        core_df, [name for name in core_df.columns if name not in measures], *sum_exprs
    )


def build_month_spine(core_df: DataFrame) -> DataFrame:
    """Return one ``month_roll`` row per reported month: the billed range plus the following twelve months."""
    bounds = aggregate(core_df, [], "min(month) AS earliest", "max(month) AS latest")
    range_expr = month_range(
        month_id("earliest"), f"{month_id('latest')} + {TAIL_MONTHS}"
    )
    return bounds.selectExpr(f"explode({range_expr}) AS month_id").selectExpr(
        f"{month_start('month_id')} AS month_roll"
    )
