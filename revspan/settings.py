"""Parameters of the revenue model."""

from dataclasses import dataclass

# Every segment is reported for this many months after its last billed month, so
# that its churn still appears in the longest comparison period.
TAIL_MONTHS = 12
# Exceeds the months between any two dates, so any longer lag gives the same result.
UNBOUNDED_LAG = 10**9


@dataclass(frozen=True)
class ModelSettings:
    """User-configurable settings of the revenue model.

    Attributes:
        fiscal_start_month: Calendar month (1 to 12) in which the fiscal year starts.
        monthly_lag: Length in months of the ``lm`` period.
        quarterly_lag: Length in months of the ``l3m`` period.
        yearly_lag: Length in months of the ``ltm`` period.
        volume_column: Source column with a line's units, such as seats, which are kept
            to four decimals. If unset, volume is the line count.
        direct_mrr: Treat revenue of every type as MRR. Non-recurring types are then
            annualised as a trailing twelve-month sum instead of multiplied by twelve.
        mrr_column: Source column with a line's MRR, if it differs from its revenue.
            Applies to every revenue type, as with ``direct_mrr``.
        fill_blanks: Replace null dimensions with empty strings. A null level matches no
            contract, so such segments are otherwise excluded from the bridge.
        key_separator: Delimiter between the values of a hash key. The empty default
            keeps keys stable for existing reports but lets ('a', 'bc') and
            ('ab', 'c') collide.
        price_volume: Split the bridge's upsell and downsell into price and volume.
    """

    fiscal_start_month: int = 4
    monthly_lag: int = 1
    quarterly_lag: int = 3
    yearly_lag: int = 12
    volume_column: str | None = None
    direct_mrr: bool = False
    mrr_column: str | None = None
    fill_blanks: bool = False
    key_separator: str = ""
    price_volume: bool = False

    def __post_init__(self) -> None:
        if (
            type(self.fiscal_start_month) is not int
            or not 1 <= self.fiscal_start_month <= 12
        ):
            raise ValueError(
                f"fiscal_start_month must be a whole number from 1 to 12, not {self.fiscal_start_month!r}"
            )
        for name in ("monthly_lag", "quarterly_lag", "yearly_lag"):
            if type(value := getattr(self, name)) is not int or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number of months, not {value!r}"
                )

    @property
    def lags(self) -> list[int]:
        """The lengths in months of the three fixed-length periods, capped at ``UNBOUNDED_LAG``."""
        return [
            min(lag, UNBOUNDED_LAG)
            for lag in (self.monthly_lag, self.quarterly_lag, self.yearly_lag)
        ]

    @property
    def longest_period(self) -> int:
        """The maximum lookback in months; at least twelve, to cover the fiscal year to date."""
        return max(12, *self.lags)

    @property
    def supplies_mrr(self) -> bool:
        """Whether every revenue type has MRR."""
        return self.direct_mrr or self.mrr_column is not None

    @property
    def looks_past_tail(self) -> bool:
        """Whether a period's lookback can include ARR of a segment that is no longer reported."""
        return self.supplies_mrr or self.longest_period > TAIL_MONTHS


DEFAULT_SETTINGS = ModelSettings()
