"""The four comparison periods and the rule templates they share.

A rule is a SQL template: ``{n}`` is the period's length in months, ``{slot}`` is its
index in ``PERIOD_TYPES`` and ``{p}`` is its column prefix. The analysis tables hold
the periods in wide format; the bridge stacks them as rows.
"""

import re
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from revspan.functions.dates import fiscal_position
from revspan.operators.series import value_at
from revspan.settings import ModelSettings

# Last month, last three months, last twelve months and fiscal year to date.
PERIOD_TYPES = ("lm", "l3m", "ltm", "ytd")

OPENING_VALUES = {"bop_arr": value_at("arr_series", "month_id - {n}")}


class Period(NamedTuple):
    """Placeholder values for rendering a rule template for one period."""

    p: str
    slot: str
    n: str


STACKED_PERIODS = (Period("", "period_slot", "period_length"),)


def period_lengths(settings: ModelSettings) -> dict[str, str]:
    """Map each period type to a SQL expression for its length in months. Requires a ``month_id`` column."""
    ytd_length = fiscal_position("month_id", settings.fiscal_start_month)
    lengths = (*settings.lags, ytd_length)
    return dict(zip(PERIOD_TYPES, map(str, lengths), strict=True))


def stacked_period_columns(settings: ModelSettings) -> list[str]:
    """Return select expressions that derive the ``STACKED_PERIODS`` columns from an existing ``period_type``."""
    length_cases = " ".join(
        f"WHEN '{name}' THEN {length}"
        for name, length in period_lengths(settings).items()
    )
    slot_expr = f"int(array_position(array{PERIOD_TYPES}, period_type)) - 1"
    return [
        f"{slot_expr} AS period_slot",
        f"CASE period_type {length_cases} END AS period_length",
    ]


def get_wide_periods(settings: ModelSettings) -> list[Period]:
    """Return all periods for the wide format, each using its type as the column prefix."""
    return [
        Period(f"{name}_", str(slot), n)
        for slot, (name, n) in enumerate(period_lengths(settings).items())
    ]


def stack_periods(
    df: DataFrame, settings: ModelSettings, period_types: Sequence[str] = PERIOD_TYPES
) -> DataFrame:
    """Explode each row into one row per ``period_type`` in a single pass, for use with ``STACKED_PERIODS``."""
    slots = ", ".join(str(PERIOD_TYPES.index(name)) for name in period_types)
    length_cases = " ".join(
        f"WHEN {slot} THEN {n}"
        for slot, n in enumerate(period_lengths(settings).values())
    )
    return df.selectExpr("*", f"explode(array({slots})) AS period_slot").selectExpr(
        "*",
        f"array{PERIOD_TYPES}[period_slot] AS period_type",
        f"CASE period_slot {length_cases} END AS period_length",
    )


def apply_rules(
    df: DataFrame, periods: Sequence[Period], *rule_sets: dict[str, str]
) -> DataFrame:
    """Add one column per period and rule. A rule may reference columns from earlier rule sets."""
    for rules in rule_sets:
        df = df.selectExpr(
            "*",
            *(
                f"{rule.format_map(period._asdict())} AS {period.p}{name}"
                for period in periods
                for name, rule in rules.items()
            ),
        )
    return df


def inline_rules(settings: ModelSettings, *rule_sets: dict[str, str]) -> dict[str, str]:
    """Return wide-format column expressions for exploded monthly rows, with references between rules inlined."""
    periods = [
        period._replace(n="ytd_helper") if period.p == "ytd_" else period
        for period in get_wide_periods(settings)
    ]
    columns = {}
    for rules, period in product(rule_sets, periods):
        for name, rule in rules.items():
            inlined = re.sub(
                r"\w+",
                lambda match: columns.get(match[0], match[0]),
                rule.format_map(period._asdict()),
            )
            columns[period.p + name] = f"({inlined})"
    return columns
