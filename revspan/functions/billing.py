"""Billing line validation and recurring revenue classification."""

# The revenue types that count towards MRR, matched exactly.
RECURRING_TYPES = ("1", "Recurring")


def is_recurring(revenue_type: str) -> str:
    """Build a predicate that is true for recurring revenue types and false otherwise, including for null."""
    return f"nvl({revenue_type} IN {RECURRING_TYPES}, false)"


def recurring_mrr(revenue: str, revenue_type: str) -> str:
    """Return the revenue if its type is recurring, otherwise 0."""
    return f"IF({is_recurring(revenue_type)}, {revenue}, 0)"


def line_status(revenue: str, month: str) -> str:
    """Classify a line as 'no_revenue', 'bad_month' or 'ok' from its revenue and parsed month."""
    return f"CASE WHEN nvl({revenue}, 0) = 0 THEN 'no_revenue' WHEN {month} IS NULL THEN 'bad_month' ELSE 'ok' END"
