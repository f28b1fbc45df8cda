"""Rules that classify a segment's change in ARR over a period.

Each rule set uses the template format described in ``periods`` and depends on the sets
above it. ``joined`` and ``churned`` are the customer contract's month ids, and ``started``
and ``dropped`` are the product contract's. Slot 0 is the month-on-month period.
"""

from revspan.operators.pauses import (
    INACTIVE_STATES,
    DEACTIVATION,
    INTERMITTENT_CHURN,
    NO_PAUSE,
    REACTIVATION,
    WINBACK,
    pause_state_rule,
)

CUSTOMER_FLAGS = {
    # For the longer periods, a customer is also flagged as new before its join month.
    "customer_new_flag": "month_id < joined + {n} AND (month_id >= joined OR {slot} > 0)",
    "customer_churn_flag": "month_id >= churned AND month_id < churned + {n}",
    "customer_existing_flag": "month_id >= joined + {n} AND month_id < churned",
}

PRODUCT_FLAGS = {
    "product_churn_flag": "{p}customer_existing_flag AND month_id >= dropped AND month_id < dropped + {n}",
    "product_existing_flag": "{p}customer_existing_flag AND month_id >= started + {n} AND month_id < dropped",
}

PAUSE_STATE = pause_state_rule("get(pauses, month_id - first_reported)")

# A pause or resumption accounts for the entire change, so it suppresses these three flags. Growth is
# evaluated across the segment's peer group; a segment with a null revenue type has no peers.
_NOT_PAUSED = f"{{p}}pause = {NO_PAUSE}"
SALES_FLAGS = {
    "cross_sell_flag": _NOT_PAUSED
    + " AND {p}customer_existing_flag"
    + " AND IF({slot} = 0, month_id >= started AND month_id < started + {n}, NOT {p}product_existing_flag)",
    "upsell_flag": _NOT_PAUSED
    + " AND {p}product_existing_flag AND revenue_type IS NOT NULL AND {p}peer_change > 0",
    "downsell_flag": _NOT_PAUSED
    + " AND {p}product_existing_flag AND revenue_type IS NOT NULL AND {p}peer_change < 0",
}

# A movement's amount is the closing ARR, the negated opening ARR, or closing minus opening ARR.
MOVEMENTS = {
    "new_customer": "IF({p}customer_new_flag, arr, 0)",
    "customer_churn": "IF({p}customer_churn_flag, -{p}bop_arr, 0)",
    "deactivation": f"IF({{p}}pause = {DEACTIVATION}, -{{p}}bop_arr, 0)",
    "reactivation": f"IF({{p}}pause = {REACTIVATION}, arr, 0)",
    "intermittent_churn": f"IF({{p}}pause = {INTERMITTENT_CHURN}, -{{p}}bop_arr, 0)",
    "winback": f"IF({{p}}pause = {WINBACK}, arr, 0)",
    "cross_sell": "IF({p}cross_sell_flag, arr, 0)",
    "product_churn": f"IF({{p}}product_churn_flag AND {{p}}pause NOT IN {INACTIVE_STATES}, -{{p}}bop_arr, 0)",
    "upsell": "IF({p}upsell_flag, arr - {p}bop_arr, 0)",
    "downsell": "IF({p}downsell_flag, arr - {p}bop_arr, 0)",
}

# Maps each movement to its column name in the delta table, without the period prefix.
DELTA_COLUMNS = {
    "new_customer": "delta_customer_new",
    "customer_churn": "delta_customer_churn",
    "deactivation": "deactivation",
    "reactivation": "reactivation",
    "intermittent_churn": "intermittent_churn",
    "winback": "winback",
    "cross_sell": "delta_cross_sell",
    "product_churn": "delta_downgrade",
    "upsell": "delta_upsell",
    "downsell": "delta_downsell",
}
