"""Distinguish customer pauses and resumptions from churn and new business."""

from pyspark.sql import DataFrame

from revspan.functions.billing import is_recurring
from revspan.operators.periods import PERIOD_TYPES
from revspan.operators.relational import aggregate, join_lookup
from revspan.operators.series import explode_years, year_values

# A gap of exactly two months is a deactivation; a gap of more than three is intermittent
# churn. Gaps of one or three months are reported as ordinary downsell and upsell.
DEACTIVATION_GAP = 2
MAX_SHORT_GAP = 3

# A customer is in at most one of these states per month and period.
NO_PAUSE, DEACTIVATION, REACTIVATION, INTERMITTENT_CHURN, WINBACK = range(5)
INACTIVE_STATES = (DEACTIVATION, INTERMITTENT_CHURN)

# ARR measure used for gap detection in each period: current ARR for lm, opening ARR otherwise.
GAP_MEASURES = {"lm": "arr", "l3m": "arr_l3m", "ltm": "arr_ltm", "ytd": "arr_ytd"}


def find_pause_candidates(segments: DataFrame) -> DataFrame:
    """Return each ``customer_level_1`` that may have a pause, so gap detection can skip the rest.

    Candidates are customers whose months with ARR, encoded in the ``paid`` bitmask, are not
    contiguous. ARR on a non-recurring segment comes from a key collision and may lack a contract,
    so it cannot be relied on to fill a gap. Such customers are included as a precaution.
    """
    bit_exprs = (
        f"IF({value} != 0, {1 << offset}, 0)"
        for offset, value in enumerate(year_values("arr_series"))
    )
    yearly_masks = aggregate(
        explode_years(segments, "arr_series").selectExpr(
            "*", f"{' + '.join(bit_exprs)} AS paid"
        ),
        ["customer_level_1", "january"],
        "bit_or(paid) AS paid",
        f"bool_or(paid != 0 AND NOT {is_recurring('revenue_type')}) AS doubtful",
    )
    # Number of months from the lowest set bit in the first year to the highest set bit in the last.
    span_expr = "max(january + length(bin(paid))) - min(january + bit_count((paid & -paid) - 1))"
    candidate_expr = (
        f"sum(bit_count(paid)) < {span_expr} OR bool_or(doubtful) AS interrupted"
    )
    return aggregate(
        yearly_masks.filter("paid != 0"), ["customer_level_1"], candidate_expr
    ).filter("interrupted")


def compute_gap_months(segment_months: DataFrame) -> DataFrame:
    """Compute each gap measure's total and its previous and next months with ARR, per ``customer_level_1`` and month.

    ``segment_months`` holds opening values and customer flags in wide format. It is aggregated
    to one row per customer and month before windowing, so window partitions are bounded by the
    number of months regardless of customer size. The next month is null for a customer that is
    new in all its segments.
    """
    agg_exprs, select_exprs = [], []
    window_clause = (
        "IGNORE NULLS OVER (PARTITION BY customer_level_1 ORDER BY month_id)"
    )
    for period, name in GAP_MEASURES.items():
        arr_col = "arr" if period == "lm" else f"{period}_bop_arr"
        agg_exprs += [
            f"sum({arr_col}) AS total_{name}",
            f"max(IF({arr_col} != 0, month_id, NULL)) AS paid_{name}",
            f"bool_and({period}_customer_new_flag) AS new_{name}",
        ]
        select_exprs += [
            f"total_{name}",
            f"lag(paid_{name}) {window_clause} AS prev_{name}",
            f"IF(new_{name}, NULL, lead(paid_{name}) {window_clause}) AS next_{name}",
        ]
    group_cols = ["customer_level_1", "month_id"]
    return aggregate(segment_months, group_cols, *agg_exprs).selectExpr(
        *group_cols, *select_exprs
    )


def case_by_gap_length(
    gap: str, deactivation: object, intermittent_churn: object, otherwise: object
) -> str:
    """Build a CASE expression that selects one of three values by the number of months without ARR."""
    return f"""CASE WHEN {gap} = {DEACTIVATION_GAP} THEN {deactivation}
        WHEN {gap} > {MAX_SHORT_GAP} THEN {intermittent_churn} ELSE {otherwise} END"""


def _pause_state_expr(period: str) -> str:
    inactive_state = case_by_gap_length(
        "next_arr - prev_arr - 1", DEACTIVATION, INTERMITTENT_CHURN, NO_PAUSE
    )
    name = GAP_MEASURES[period]
    gap = (
        "month_id - prev_arr - 1"
        if period == "lm"
        else f"IF(total_{name} = 0, next_{name} - prev_{name} - 1, NULL)"
    )
    return f"IF(total_arr = 0, {inactive_state}, {case_by_gap_length(gap, REACTIVATION, WINBACK, NO_PAUSE)})"


def encode_pause_states(gaps: DataFrame) -> DataFrame:
    """Pack the states of all periods into one ``pause_code`` per customer and month, using three bits per period."""
    code_expr = " + ".join(
        f"{8**slot} * {_pause_state_expr(period)}"
        for slot, period in enumerate(PERIOD_TYPES)
    )
    return gaps.selectExpr(
        "customer_level_1", "month_id", f"smallint({code_expr}) AS pause_code"
    )


def pause_state_rule(code_expr: str) -> dict[str, str]:
    """Return the rule that decodes a period's ``pause`` state. A null code means no pause."""
    return {"pause": f"shiftright(nvl({code_expr}, 0), 3 * {{slot}}) & 7"}


def with_pauses(segments: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add ``pauses``: an ordered array of the customer's pause codes for the segment's reported months.

    Customer history is run-length encoded, so even a very long gap takes a single entry.
    """
    window_clause = "OVER (PARTITION BY customer_level_1 ORDER BY month_id)"
    monthly_codes = encode_pause_states(gaps).selectExpr(
        "*", f"lag(pause_code) {window_clause} AS earlier"
    )
    runs = aggregate(
        monthly_codes.filter("NOT pause_code <=> earlier").selectExpr(
            "*", f"lead(month_id) {window_clause} AS until"
        ),
        ["customer_level_1"],
        "sort_array(collect_list(struct(month_id AS since, until, pause_code))) AS runs",
    )
    overlap_expr = (
        "least(run.until, last_reported + 1) - greatest(run.since, first_reported)"
    )
    pauses_expr = f"flatten(transform(runs, run -> array_repeat(run.pause_code, {overlap_expr}))) AS pauses"
    return join_lookup(segments, runs, ["customer_level_1"], "left").selectExpr(
        "* EXCEPT (runs)", pauses_expr
    )
