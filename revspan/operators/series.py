"""Operators for series, which store a measure's full monthly history in a single value.

A series is a struct of ``amounts``, twelve per calendar year, and ``origin``, the month id
of its first January. Its size depends on the date range, not on the number of input lines.
Reading a prior month is an array lookup within the row, so it needs no window or self-join.

Series are built from *yearly rows*, which each hold twelve monthly sums. That aggregate
has a fixed size per group, so even the largest group is partially aggregated before the
shuffle, and it produces up to twelve times fewer rows than a monthly aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revspan.operators.relational import aggregate


def value_at(series: str, month: str) -> str:
    """Return SQL for the series amount in ``month``, defaulting to 0."""
    return f"coalesce(get({series}.amounts, {month} - {series}.origin), 0L)"


def _last_month_expr(series: str) -> str:
    return f"{series}.origin + size({series}.amounts) - 1"


def series_month_ids(series: str, extra_months: int = 0) -> str:
    """Return SQL for the array of month ids a series covers, extended at the end by ``extra_months``."""
    return f"sequence({series}.origin, {_last_month_expr(series)} + {extra_months})"


def filter_month_ids(series: str, comparison: str) -> str:
    """Return SQL for the ordered array of month ids whose amount satisfies a comparison such as ``> 0``."""
    return f"filter({series_month_ids(series)}, (month, at) -> {series}.amounts[at] {comparison})"


def sum_between(series: str, start_month: str, end_month: str) -> str:
    """Return SQL that sums a series over an inclusive month range."""
    return f"aggregate(sequence({start_month}, {end_month}), 0L, (total, each) -> total + {value_at(series, 'each')})"


def with_amounts(series: str, amounts_expr: str) -> str:
    """Return SQL that replaces the amounts of a series, keeping its origin."""
    return f"named_struct('origin', {series}.origin, 'amounts', {amounts_expr})"


def slice_series(series: str, start_month: str, end_month: str) -> str:
    """Return SQL that slices a series to an inclusive month range. For lookups only: it need not start in January."""
    origin_expr = f"greatest({series}.origin, {start_month})"
    amounts_expr = f"slice({series}.amounts, {origin_expr} - {series}.origin + 1, {end_month} - {origin_expr} + 1)"
    return f"named_struct('origin', {origin_expr}, 'amounts', {amounts_expr})"


def running_total_at(cumulative_series: str, month: str) -> str:
    """Return SQL for the running total in ``month``, forward-filled past the end of the series."""
    return value_at(
        cumulative_series, f"least({month}, {_last_month_expr(cumulative_series)})"
    )


def with_year_and_offset(df: DataFrame) -> DataFrame:
    """Split ``month_id`` into ``january``, the id of its year's first month, and its ``offset`` within the year."""
    return df.selectExpr(
        "*", "month_id - pmod(month_id, 12) AS january", "pmod(month_id, 12) AS offset"
    )


def monthly_sums(measure: str, without_rows: str = "0") -> str:
    """Return SQL that aggregates one year of a measure into an array of twelve sums, indexed by ``offset``."""
    sum_exprs = (
        f"sum(IF(offset = {offset}, {measure}, {without_rows}))" for offset in range(12)
    )
    return f"array({', '.join(sum_exprs)}) AS {measure}"


def series_from_years(years: str, measure: str) -> str:
    """Return SQL that builds a series from an array of yearly rows, summing by year and zero-filling gaps."""
    first_january = f"array_min({years}.january)"
    last_january = f"array_max({years}.january)"
    year_arrays = f"filter({years}, year -> year.january = start).{measure}"
    sum_expr = f"aggregate({year_arrays}, array_repeat(0L, 12), (total, part) -> zip_with(total, part, (a, b) -> a + b))"
    year_total_expr = f"IF(size({year_arrays}) = 1, {year_arrays}[0], {sum_expr})"
    amounts_expr = f"flatten(transform(sequence({first_january}, {last_january}, 12), start -> {year_total_expr}))"
    return f"named_struct('origin', {first_january}, 'amounts', {amounts_expr})"


def _concat_yearly_series(
    yearly_df: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Concatenate at most one row per key and year into series, zero-filling gaps, in time linear in the span."""
    collect_expr = f"collect_list(struct(january, {', '.join(measures)})) FILTER (WHERE january IS NOT NULL)"
    padding_expr = (
        "array_repeat(0L, nvl(year.january - get(years, at - 1).january - 12, 0))"
    )

    def build_series_expr(measure: str) -> str:
        amounts_expr = f"flatten(transform(years, (year, at) -> concat({padding_expr}, year.{measure})))"
        return f"named_struct('origin', get(years, 0).january, 'amounts', {amounts_expr}) AS {measure}_series"

    grouped_df = aggregate(
        yearly_df, keys, *extra_aggs, f"sort_array({collect_expr}) AS years"
    )
    return grouped_df.selectExpr("* EXCEPT (years)", *map(build_series_expr, measures))


def aggregate_to_series(
    df: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Sum each measure by ``month_id`` into a ``<measure>_series`` per key, with ``first_month`` and ``last_month``."""
    yearly_df = aggregate(
        with_year_and_offset(df),
        [*keys, "january"],
        "min(month_id) AS first_month",
        "max(month_id) AS last_month",
        *map(monthly_sums, measures),
    )
    return _concat_yearly_series(
        yearly_df,
        keys,
        measures,
        "min(first_month) AS first_month",
        "max(last_month) AS last_month",
    )


def explode_years(df: DataFrame, series: str) -> DataFrame:
    """Explode to one row per year of the series, identified by ``january``."""
    return df.selectExpr(
        "*",
        f"explode(sequence({series}.origin, {_last_month_expr(series)}, 12)) AS january",
    )


def year_values(series: str) -> list[str]:
    """Return expressions for the twelve monthly amounts of a series in a row from ``explode_years``."""
    return [value_at(series, f"january + {offset}") for offset in range(12)]


def sum_series_by_key(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Sum each given series by key as ``<measure>_series``. All series in a row must cover the same months."""
    agg_exprs = []
    for name, series in measures.items():
        month_sums = ", ".join(f"sum({value})" for value in year_values(series))
        agg_exprs.append(f"array({month_sums}) AS {name}")
    yearly_df = aggregate(
        explode_years(df, next(iter(measures.values()))), [*keys, "january"], *agg_exprs
    )
    return _concat_yearly_series(yearly_df, keys, list(measures))


def running_totals(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Convert ``<measure>_series`` to cumulative sums through each month. Input rows must be unique by key."""
    monthly_df = df.selectExpr(
        *keys,
        f"{measure}_series.origin",
        f"posexplode({measure}_series.amounts) AS (at, amount)",
    )
    running_total_expr = (
        f"sum(amount) OVER (PARTITION BY {', '.join(keys)} ORDER BY at) AS {measure}"
    )
    return aggregate_to_series(
        monthly_df.selectExpr(*keys, "origin + at AS month_id", running_total_expr),
        keys,
        measure,
    )


def explode_nonzero_months(df: DataFrame, measure: str) -> DataFrame:
    """Explode to one row per nonzero month of ``<measure>_series``, adding ``month_id`` and the measure."""
    nonzero_df = df.selectExpr(
        "*", f"posexplode({measure}_series.amounts) AS (at, {measure})"
    ).filter(f"{measure} != 0")
    return nonzero_df.selectExpr("*", f"{measure}_series.origin + at AS month_id").drop(
        "at"
    )
