"""Point-in-time customer features and linear model fitting."""

from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.customers.ledger import CustomerLedger, arr_at
from revspan.operators.relational import aggregate
from revspan.sources.folders import materialize


def _relative_change_expr(lag_months: int, direction: int) -> str:
    """Return SQL for the ARR change in one direction relative to the larger value, capped to limit data entry errors."""
    relative_change = f"{direction} * (arr - recent[{lag_months}]) / greatest(arr, recent[{lag_months}])"
    return (
        f"IF(recent[{lag_months}] > 0, least(greatest({relative_change}, 0), 0.5), 0)"
    )


def _change_count_expr(lags: range, comparison: str) -> str:
    """Return SQL counting month-over-month changes between positive ARR values that match ``comparison`` at ``lags``."""
    change_condition = f"least(recent[ago], recent[ago + 1]) > 0 AND recent[ago] {comparison} * recent[ago + 1]"
    return f"size(filter(array{tuple(lags)}, ago -> {change_condition}))"


# ``recent[k]`` is the ARR k months before the snapshot, so no future data leaks into the features.
FEATURES = {
    **{
        f"fall_over_{months}": _relative_change_expr(months, -1) for months in (1, 3, 6)
    },
    **{f"rise_over_{months}": _relative_change_expr(months, 1) for months in (1, 3, 6)},
    "cuts_this_quarter": _change_count_expr(range(3), "< 0.98D"),
    "cuts_last_quarter": _change_count_expr(range(3, 6), "< 0.98D"),
    "raises_this_quarter": _change_count_expr(range(3), "> 1.02D"),
    "raises_last_quarter": _change_count_expr(range(3, 6), "> 1.02D"),
    "spike": "IF(greatest(recent[1], recent[2]) > 0, greatest(ln(arr / greatest(recent[1], recent[2])), 0), 0)",
    "log_tenure": "log1p(as_of - first_active)",
    "log_arr": "ln(arr)",
}


def build_feature_snapshots(ledger: CustomerLedger, month_filter: str) -> DataFrame:
    """Return ``arr`` and ``features`` for each customer and active month ``as_of`` matching ``month_filter``."""
    customer_months = ledger.customers.selectExpr(
        "*", "explode(active_months) AS as_of"
    ).filter(month_filter)
    recent_arr_expr = (
        f"array({', '.join(arr_at(f'as_of - {lag}') for lag in range(7))}) AS recent"
    )
    snapshots = customer_months.selectExpr(
        "*", f"{arr_at('as_of')} AS arr", recent_arr_expr
    )
    return snapshots.selectExpr(
        "*",
        f"array({', '.join(f'double({expr})' for expr in FEATURES.values())}) AS features",
    )


def build_training_examples(
    ledger: CustomerLedger, cut_off: int, horizon: int
) -> DataFrame:
    """Return the snapshots whose outcome, ``horizon`` months later, is known by the cut-off."""
    return build_feature_snapshots(ledger, f"as_of <= {cut_off - horizon}")


@dataclass(frozen=True)
class LinearScore:
    """The intercept and weights of a linear model fitted on ``features``."""

    intercept: float
    weights: tuple[float, ...] = ()

    def sql(self) -> str:
        """Return the score as SQL. Coefficients are rounded to six decimals so summation order does not affect reruns."""
        terms = (
            f"{weight:.6f}D * features[{index}]"
            for index, weight in enumerate(self.weights)
        )
        return f"({' + '.join([f'{self.intercept:.6f}D', *terms])})"


def fit(
    estimator: Predictor, examples: DataFrame, label_expr: str, fallback_expr: str
) -> LinearScore:
    """Fit a linear estimator to ``label_expr``.

    If the label is constant or there are no examples, return an intercept-only score computed
    by the aggregate ``fallback_expr`` over the ``label`` column.
    """
    training_df = materialize(
        examples.select(
            F.expr(f"double({label_expr}) AS label"),
            array_to_vector("features").alias("features"),
        )
    )
    label_varies, intercept = aggregate(
        training_df, [], "min(label) < max(label)", fallback_expr
    ).first()
    if not label_varies:
        return LinearScore(intercept)
    model = estimator.fit(training_df)
    return LinearScore(model.intercept, tuple(model.coefficients.toArray()))
