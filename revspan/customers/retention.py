"""Customer retention, churn, reactivation and size band migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspan.customers.ledger import CustomerLedger, arr_at, billing_ledger
from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, cents_to_money_columns, ratio
from revspan.operators.pauses import case_by_gap_length
from revspan.operators.periods import stack_periods
from revspan.operators.relational import aggregate, sums
from revspan.settings import DEFAULT_SETTINGS, TAIL_MONTHS, ModelSettings

# Lower ARR bounds of size bands 2, 3 and 4, in currency units. Band 0 is inactive.
BAND_LIMITS = (10_000, 100_000, 1_000_000)

_LOGO_COUNTS = {
    "bop_customers": "was_active",
    "new_customers": "is_active AND NOT was_active AND first_active > opening",
    "returned": "is_active AND NOT was_active AND first_active < opening",
    "lost": "was_active AND NOT is_active",
    "eop_customers": "is_active",
}


def compute_customer_counts(
    ledger: CustomerLedger, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count opening, new, returned, lost and closing customers for every billed month and period type."""
    keys = ["period_type", "month_id"]
    states = stack_periods(
        ledger.months(f"last_active + {TAIL_MONTHS}"), settings
    ).selectExpr(
        *keys,
        "first_active",
        "month_id - period_length AS opening",
        "arr > 0 AS is_active",
        f"{arr_at('month_id - period_length')} > 0 AS was_active",
    )
    counts = aggregate(
        states,
        keys,
        *(
            f"count_if({predicate}) AS {name}"
            for name, predicate in _LOGO_COUNTS.items()
        ),
    )
    months = ledger.customers.sparkSession.range(
        ledger.first_month, ledger.last_month + 1, numPartitions=1
    )
    spine = stack_periods(months.selectExpr("int(id) AS month_id"), settings)
    return spine.join(counts, keys, "left").selectExpr(
        "period_type",
        f"{month_start('month_id')} AS month_roll",
        *(f"nvl({name}, 0) AS {name}" for name in _LOGO_COUNTS),
    )


def compute_cohort_retention(ledger: CustomerLedger) -> DataFrame:
    """Compute customer counts and ARR by cohort and age. Gross retention caps each customer at its starting ARR."""
    members = ledger.months().selectExpr(
        "first_active", "month_id", "arr", f"{arr_at('first_active')} AS start_arr"
    )
    totals = aggregate(
        members,
        ["first_active", "month_id"],
        "count(*) AS cohort_customers",
        "count_if(arr > 0) AS active_customers",
        *sums("start_arr", "arr"),
        "sum(greatest(least(arr, start_arr), 0)) AS kept_arr",
    ).selectExpr(
        "*",
        "sum(arr) OVER (PARTITION BY first_active ORDER BY month_id) div 12 AS cumulative_mrr",
    )
    return totals.selectExpr(
        f"{month_start('first_active')} AS cohort_month",
        "month_id - first_active AS age_months",
        "cohort_customers",
        "active_customers",
        *cents_to_money_columns("start_arr", "arr", "cumulative_mrr"),
        f"{ratio('arr', 'start_arr')} AS net_retention",
        f"{ratio('kept_arr', 'start_arr')} AS gross_retention",
    )


def _size_band_expr(cents: str) -> str:
    return " + ".join(
        [
            f"int({cents} > 0)",
            *(f"int({cents} >= {100 * limit})" for limit in BAND_LIMITS),
        ]
    )


def compute_band_transitions(ledger: CustomerLedger) -> DataFrame:
    """Aggregate monthly customer counts and ARR by prior-year and current size band."""
    balances = ledger.months("last_active + 12").filter(
        f"month_id >= {ledger.first_month} + 12"
    )
    balances = balances.selectExpr(
        "month_id", f"{arr_at('month_id - 12')} AS bop_arr", "arr AS eop_arr"
    )
    transitions = aggregate(
        balances.filter("bop_arr > 0 OR eop_arr > 0"),
        [
            "month_id",
            f"{_size_band_expr('bop_arr')} AS from_band",
            f"{_size_band_expr('eop_arr')} AS to_band",
        ],
        "count(*) AS customers",
        *sums("bop_arr", "eop_arr"),
    )
    return transitions.selectExpr(
        f"{month_start('month_id')} AS month",
        "from_band",
        "to_band",
        "customers",
        *cents_to_money_columns("bop_arr", "eop_arr"),
    )


def find_active_spells(ledger: CustomerLedger) -> DataFrame:
    """Find each customer's consecutive active months (gaps and islands) and their outcome, without a shuffle."""
    boundaries = ledger.customers.selectExpr(
        "*",
        "filter(active_months, (month, at) -> NOT get(active_months, at - 1) <=> month - 1) AS starts",
        "filter(active_months, (month, at) -> NOT get(active_months, at + 1) <=> month + 1) AS ends",
    )
    spells = boundaries.selectExpr("*", "posexplode(ends) AS (at, ended)").selectExpr(
        "*", "starts[at] AS started", "get(starts, at + 1) - ended - 1 AS pause_months"
    )
    gap_type_expr = case_by_gap_length(
        "pause_months", "'deactivation'", "'intermittent_churn'", "'short_pause'"
    )
    return spells.selectExpr(
        "customer_name",
        "at + 1 AS spell_no",
        f"{month_start('started')} AS start_month",
        f"{month_start('ended')} AS end_month",
        f"{from_cents(arr_at('started'))} AS start_arr",
        f"{from_cents(arr_at('ended'))} AS end_arr",
        "pause_months",
        f"IF(pause_months IS NULL, IF(ended = {ledger.last_month}, 'active', 'churn'), {gap_type_expr}) AS outcome",
    )


def compute_survival_curves(ledger: CustomerLedger) -> DataFrame:
    """Compute Kaplan-Meier survival per cohort year; customers still active in the last month are censored."""
    lifetimes = aggregate(
        ledger.customers,
        [
            f"year({month_start('first_active')}) AS cohort_year",
            "last_active - first_active + 1 AS lifetime",
        ],
        f"count_if(last_active < {ledger.last_month}) AS churned",
        f"count_if(last_active = {ledger.last_month}) AS censored",
    )
    tenures = aggregate(
        lifetimes.selectExpr("*", "explode(sequence(1, lifetime)) AS tenure_months"),
        ["cohort_year", "tenure_months"],
        "sum(churned + censored) AS at_risk",
        "sum(IF(tenure_months = lifetime, churned, 0)) AS churned",
        "sum(IF(tenure_months = lifetime, censored, 0)) AS censored",
    )
    cumulative_window = Window.partitionBy("cohort_year").orderBy("tenure_months")
    return tenures.withColumn(
        "survival", F.product(F.expr("1 - churned / at_risk")).over(cumulative_window)
    )


def logo_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge the number of active customers from opening to closing: new, returned and lost."""
    return compute_customer_counts(billing_ledger(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly customer count, ARR and cumulative revenue for each acquisition cohort."""
    return compute_cohort_retention(billing_ledger(spark, data_dir))


def arr_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and ARR migration between size bands over twelve months."""
    return compute_band_transitions(billing_ledger(spark, data_dir))


def customer_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's spells of consecutive active months and classify the gap after each."""
    return find_active_spells(billing_ledger(spark, data_dir))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer survival per cohort year, treating still-active customers as right-censored."""
    return compute_survival_curves(billing_ledger(spark, data_dir))
