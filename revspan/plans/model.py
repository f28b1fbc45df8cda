"""Revenue model for a single source and column mapping."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revspan.concurrency import run_concurrently
from revspan.functions.columns import all_not_null
from revspan.functions.dates import month_start
from revspan.functions.money import from_cents, cents_to_money_columns
from revspan.operators import (
    bridge,
    contracts,
    lifetime,
    movements,
    pauses,
    price_volume,
)
from revspan.operators.core import (
    DIMENSION_KEYS,
    HAS_REVENUE,
    explode_years_to_core,
    map_lines,
    relabel_years,
    aggregate_year_totals,
)
from revspan.operators.peers import peer_change, build_peer_series, with_peers
from revspan.operators.periods import (
    OPENING_VALUES,
    PERIOD_TYPES,
    STACKED_PERIODS,
    apply_rules,
    get_wide_periods,
    inline_rules,
    stack_periods,
)
from revspan.operators.relational import (
    aggregate,
    join_lookup,
    convert_cents_to_money,
    build_key_set,
    select_with_codegen_barrier,
    spread,
)
from revspan.operators.segments import (
    build_segment_variants,
    explode_segment_months,
    with_run_rate_arr,
    with_trailing_arr,
)
from revspan.settings import DEFAULT_SETTINGS, ModelSettings
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.mapping import STANDARD_MAPPING, ColumnMapping
from revspan.sources.splits import small_splits

# Per-customer aggregation: target segments per task, and the segment count above which a customer is treated as skewed.
SEGMENTS_PER_TASK = 25_000
LARGE_CUSTOMER_SEGMENTS = 2_000


def _event_rules(settings: ModelSettings) -> tuple[dict[str, str], ...]:
    context_rules = (
        OPENING_VALUES
        | peer_change(settings)
        | movements.CUSTOMER_FLAGS
        | movements.PAUSE_STATE
    )
    return context_rules, movements.PRODUCT_FLAGS, movements.SALES_FLAGS


def _flag_columns(
    flag_names: Sequence[str], period_types: Sequence[str] = PERIOD_TYPES
) -> list[str]:
    return [
        f"int({period}_{name}) AS {period}_{name}"
        for period in period_types
        for name in flag_names
    ]


class RevenueModel:
    """Builds the analysis and reporting tables from the output of ``core.aggregate_year_totals``.

    The first table requested scans the revenue once and checkpoints one row per
    segment; all tables of the same model reuse that checkpoint. If ``customers`` is given,
    the output is limited to segments with those ``customer_level_1`` values.
    """

    def __init__(
        self,
        year_totals: DataFrame,
        mapping: ColumnMapping = STANDARD_MAPPING,
        settings: ModelSettings = DEFAULT_SETTINGS,
        customers: DataFrame | None = None,
    ) -> None:
        self.mapping = mapping
        self.settings = settings
        self._years = year_totals
        self._customers = customers

    @classmethod
    def from_source(
        cls,
        source: DataFrame,
        mapping: ColumnMapping = STANDARD_MAPPING,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> "RevenueModel":
        """Create a model from raw billing lines."""
        return cls.from_revenue(
            map_lines(source, mapping, settings).filter(HAS_REVENUE), mapping, settings
        )

    @classmethod
    def from_revenue(
        cls,
        revenue: DataFrame,
        mapping: ColumnMapping = STANDARD_MAPPING,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> "RevenueModel":
        """Create a model from a core table or already mapped billing lines."""
        return cls(aggregate_year_totals(revenue, mapping, settings), mapping, settings)

    def relabelled(self, relabel: Callable[[DataFrame], DataFrame]) -> "RevenueModel":
        """Return a model with remapped dimension values, equivalent to relabelling the source lines.

        ``relabel`` receives pre-aggregated rows, so any join in it avoids line-level data.
        """
        return RevenueModel(
            relabel_years(self._years, self.mapping, relabel),
            self.mapping,
            self.settings,
        )

    def restricted(self, customers: DataFrame) -> "RevenueModel":
        """Return a model of the same revenue with its output filtered to the given ``customer_level_1`` values."""
        model = RevenueModel(self._years, self.mapping, self.settings, customers)
        model._variants = self._variants
        return model

    def carrying(self, *columns: str) -> "RevenueModel":
        """Return a model pruned to the given and required dimensions and keys, for months and movements only.

        Spark cannot prune unused columns from a checkpoint or its upstream shuffles.
        """
        required_columns = {*columns, "customer_level_1", "revenue_type"}
        if self.settings.supplies_mrr:
            required_columns |= {"customer_key", "product_key"}
        unused_columns = {*self.mapping.dimensions, *DIMENSION_KEYS} - required_columns
        model = RevenueModel(self._years, self.mapping, self.settings, self._customers)
        with small_splits(self._years.sparkSession):
            model._variants = materialize(
                build_segment_variants(self._years, self.mapping, self.settings).drop(
                    *unused_columns
                )
            )
        return model

    @cached_property
    def core(self) -> DataFrame:
        """The core revenue table. Access it before the other tables so they reuse its source scan."""
        with small_splits(self._years.sparkSession):
            self._years = materialize(self._years)
        return explode_years_to_core(self._years, self.mapping, self.settings)

    @cached_property
    def _variants(self) -> DataFrame:
        with small_splits(self._years.sparkSession):
            return materialize(
                build_segment_variants(self._years, self.mapping, self.settings)
            )

    @cached_property
    def spans(self) -> DataFrame:
        """The first and last month with MRR for each exact combination of dimensions."""
        return self._variants.filter("first_paid IS NOT NULL")

    @cached_property
    def segments(self) -> DataFrame:
        """One row per segment with its MRR, ARR and volume series."""
        lead_variants = self._variants.filter("leads")
        if self._customers is not None:
            lead_variants = join_lookup(
                lead_variants, self._customers, ["customer_level_1"], "semi"
            )
        if self.settings.supplies_mrr:
            return materialize(self.spread(with_trailing_arr(lead_variants)))
        return with_run_rate_arr(lead_variants)

    @cached_property
    def _terms(self) -> DataFrame:
        return materialize(contracts.compute_holding_terms(self.spans))

    def _with_terms(self, segments: DataFrame) -> DataFrame:
        return join_lookup(segments.filter("has_levels"), self._terms, ["holding_id"])

    @property
    def contracted(self) -> DataFrame:
        """Segments eligible for the bridge (no null levels, and MRR in the holding), joined to their contract terms."""
        return self._with_terms(self.segments)

    def _gaps(self, contracted: DataFrame) -> DataFrame:
        return pauses.compute_gap_months(
            self._side_by_side(contracted, OPENING_VALUES | movements.CUSTOMER_FLAGS)
        )

    @cached_property
    def _in_context(self) -> DataFrame:
        """Contracted segments enriched with peer series and customer pauses."""
        complete_segments = self.segments.filter("has_levels")
        if self.settings.looks_past_tail:
            # In this mode, opening values are truncated when a segment ends, so any customer can have a gap in them.
            contracted = candidate_segments = self.contracted
        else:
            lookups = [
                lambda: self.contracted,
                lambda: materialize(pauses.find_pause_candidates(complete_segments)),
            ]
            contracted, pause_candidates = run_concurrently(
                complete_segments.sparkSession, lookups
            )
            candidate_segments = self._with_terms(
                join_lookup(
                    complete_segments, pause_candidates, ["customer_level_1"], "semi"
                )
            )
        peers = build_peer_series(
            complete_segments,
            self.settings,
            ["arr", "volume"] if self.settings.price_volume else ["arr"],
        )
        return self.spread(
            pauses.with_pauses(
                with_peers(contracted, peers, self.settings),
                self._gaps(candidate_segments),
            )
        )

    def spread(
        self, segments: DataFrame, partition_key: str = "revenue_key"
    ) -> DataFrame:
        """Repartition joined segments evenly before exploding them into months."""
        return spread(segments, partition_key, sized_like=self._variants)

    def share_context(self) -> "RevenueModel":
        """Checkpoint the joins upstream of the events and movements, for callers that read them more than once."""
        self._in_context = materialize(self._in_context)
        return self

    def _side_by_side(
        self, segments: DataFrame, *rule_sets: dict[str, str]
    ) -> DataFrame:
        return apply_rules(
            explode_segment_months(segments, self.settings),
            get_wide_periods(self.settings),
            *rule_sets,
        )

    def months(self) -> DataFrame:
        """Return one row per segment and month, with amounts in cents."""
        return explode_segment_months(self.segments, self.settings)

    def movements(self, period_types: Sequence[str] = PERIOD_TYPES) -> DataFrame:
        """Return dimensions and all ten movements in cents per contracted segment, month and period type.

        Reports aggregate this directly. With the ``price_volume`` setting it also includes
        the price/volume split of upsell and downsell.
        """
        return self._movements(self._in_context, period_types)

    def movements_with(
        self, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return ``movements`` joined to a lookup table on dimensions. The join runs before months are exploded."""
        return self._movements(
            self.spread(join_lookup(self._in_context, lookup_df, join_keys))
        )

    def per_customer(
        self,
        summarize: Callable[[DataFrame], DataFrame],
        period_types: Sequence[str] = PERIOD_TYPES,
    ) -> DataFrame:
        """Aggregate the movements with ``summarize``, whose grouping keys must include ``customer_level_1``.

        Segments are repartitioned by customer first, so the exploded months aggregate without a shuffle. To avoid
        skew, large customers stay distributed across tasks, where partial aggregation reduces the shuffled data.
        """
        customer_keys = ["customer_level_1"]
        segment_counts = aggregate(self.segments, customer_keys, "count(*) AS size")
        large_customers = build_key_set(
            segment_counts.filter(f"size > {LARGE_CUSTOMER_SEGMENTS}"), customer_keys
        )
        segments = materialize(
            self._in_context.drop("buyer_id", "family_id", "holding_id", "peer_id")
        )
        num_partitions = max(
            self.segments.count() // SEGMENTS_PER_TASK,
            segments.sparkSession.sparkContext.defaultParallelism,
        )
        colocated_df = join_lookup(
            segments, large_customers, customer_keys, "anti"
        ).repartition(num_partitions, *customer_keys)
        skewed_df = self.spread(
            join_lookup(segments, large_customers, customer_keys, "semi")
        )
        return summarize(self._movements(colocated_df, period_types)).union(
            summarize(self._movements(skewed_df, period_types))
        )

    def _movements(
        self, segments: DataFrame, period_types: Sequence[str] = PERIOD_TYPES
    ) -> DataFrame:
        stacked_df = stack_periods(
            explode_segment_months(segments, self.settings), self.settings, period_types
        )
        df = apply_rules(
            stacked_df,
            STACKED_PERIODS,
            *_event_rules(self.settings),
            movements.MOVEMENTS | {"eop_arr": "arr"},
        )
        return (
            price_volume.with_price_volume_split(df, self.settings)
            if self.settings.price_volume
            else df
        )

    def customer_contract(self) -> DataFrame:
        """Return the join, end and churn month per combination of customer levels."""
        return contracts.build_customer_contracts(self.spans, self.mapping)

    def customer_product_contract(self) -> DataFrame:
        """Return the start, end and churn month per combination of customer and product levels."""
        return contracts.build_product_contracts(self.spans, self.mapping)

    def monthly_revenue(self) -> DataFrame:
        """Return zero-filled monthly revenue for each segment, through twelve months after its last bill."""
        return self.months().selectExpr(
            "revenue_key AS monthly_revenue_key",
            *DIMENSION_KEYS,
            *self.mapping.dimensions,
            "month_roll",
            *cents_to_money_columns("mrr"),
            "volume",
            "ytd_helper",
            *cents_to_money_columns("arr"),
        )

    def period_revenue(self) -> DataFrame:
        """Return opening ARR, ARR change and total peer group change for each segment month and period.

        A segment with a null level or revenue type has no peers, so its peer totals are null.
        """
        segments = self.spread(
            with_peers(
                self.segments,
                build_peer_series(self.segments, self.settings),
                self.settings,
            )
        )
        months = self._side_by_side(
            segments, OPENING_VALUES | peer_change(self.settings)
        )
        has_peers = "has_levels AND revenue_type IS NOT NULL"
        comparison_exprs = {
            **{f"arr_{p}": f"{p}_bop_arr" for p in PERIOD_TYPES},
            **{f"arr_{p}_delta": f"arr - {p}_bop_arr" for p in PERIOD_TYPES},
            **{
                f"sum_arr_{p}_delta": f"IF({has_peers}, {p}_peer_change, NULL)"
                for p in PERIOD_TYPES
            },
        }
        df = months.selectExpr(
            "revenue_key AS period_revenue_key",
            *DIMENSION_KEYS,
            *self.mapping.attributes,
            "month_roll",
            "mrr",
            "arr",
            "volume",
            *(
                f"{cents_expr} AS {name}"
                for name, cents_expr in comparison_exprs.items()
            ),
        )
        return convert_cents_to_money(df, ["mrr", "arr", *comparison_exprs])

    def customer_lifecycle_events(self) -> DataFrame:
        """Return new, churned and existing customer flags for each segment month and period."""
        valid_segments = self.segments.filter(
            all_not_null(self.mapping.customer_levels)
        )
        segments_with_terms = self.spread(
            join_lookup(
                valid_segments,
                contracts.compute_customer_terms(self.spans),
                ["buyer_id"],
            )
        )
        return self._side_by_side(
            segments_with_terms, movements.CUSTOMER_FLAGS
        ).selectExpr(
            "revenue_key AS customer_lifecycle_events_key",
            *self.mapping.customer_levels,
            "month_roll",
            *_flag_columns(movements.CUSTOMER_FLAGS),
        )

    def customer_product_lifecycle_events(self) -> DataFrame:
        """Flag products retained or churned by existing customers, for each segment month and period."""
        months = self._side_by_side(
            self.spread(self.contracted),
            movements.CUSTOMER_FLAGS,
            movements.PRODUCT_FLAGS,
        )
        return months.selectExpr(
            "revenue_key AS customer_product_lifecycle_events_key",
            *self.mapping.levels,
            "month_roll",
            *_flag_columns(movements.PRODUCT_FLAGS),
        )

    def customer_gap_months(self) -> DataFrame:
        """Return each customer month's ARR totals and the previous and next months with ARR."""
        measures = pauses.GAP_MEASURES.values()
        return self._gaps(self.contracted).selectExpr(
            "customer_level_1",
            f"{month_start('month_id')} AS month_roll",
            *cents_to_money_columns(*(f"total_{name}" for name in measures)),
            *(
                f"{month_start(f'{direction}_{name}')} AS {direction}_{name}"
                for name in measures
                for direction in ("prev", "next")
            ),
        )

    def _months_and_rules(self) -> tuple[DataFrame, dict[str, str]]:
        """Return segment months with only the series lookups applied, plus expressions for all flags and movements."""
        lookups = OPENING_VALUES | peer_change(self.settings) | movements.PAUSE_STATE
        rules = (
            movements.CUSTOMER_FLAGS,
            movements.PRODUCT_FLAGS,
            movements.SALES_FLAGS,
            movements.MOVEMENTS,
        )
        return self._side_by_side(self._in_context, lookups), inline_rules(
            self.settings, *rules
        )

    def customer_product_revenue_events(self) -> DataFrame:
        """Return cross-sell, upsell, downsell, pause, reactivation and winback flags per segment month and period."""
        months, rules = self._months_and_rules()
        flags = {
            "winback_helper": f"lm_pause = {pauses.WINBACK}",
            "deactivation_helper": f"lm_pause = {pauses.DEACTIVATION}",
            "reactivation_helper": f"lm_pause = {pauses.REACTIVATION}",
            "intermittent_churn_helper": f"lm_pause = {pauses.INTERMITTENT_CHURN}",
        }
        for period in PERIOD_TYPES:
            if period != "lm":
                flags[f"{period}_reactivation_helper"] = (
                    f"{period}_pause = {pauses.REACTIVATION}"
                )
                flags[f"{period}_winback_helper"] = f"{period}_pause = {pauses.WINBACK}"
            flags |= {
                f"{period}_{name}": rules[f"{period}_{name}"]
                for name in movements.SALES_FLAGS
            }
        passthrough_columns = (
            *DIMENSION_KEYS,
            *self.mapping.group("customer"),
            *self.mapping.group("product"),
            "month_roll",
        )
        columns = {"customer_product_revenue_events_key": "revenue_key"} | {
            name: name for name in passthrough_columns
        }
        return select_with_codegen_barrier(
            months,
            columns | {name: f"int({flag})" for name, flag in flags.items()},
            "arr",
        )

    def delta_revenue(self) -> DataFrame:
        """Return the ten signed ARR movements for each segment month and period."""
        months, rules = self._months_and_rules()
        deltas = {
            f"{period}_{column}": from_cents(rules[f"{period}_{name}"])
            for period in PERIOD_TYPES
            for name, column in movements.DELTA_COLUMNS.items()
        }
        passthrough_columns = {
            name: name for name in ("month_roll", *DIMENSION_KEYS, *self.mapping.levels)
        }
        return select_with_codegen_barrier(
            months,
            {"delta_revenue_key": "revenue_key"} | passthrough_columns | deltas,
            "arr",
        )

    def rpt_revenue(self) -> DataFrame:
        """Return each segment month with customer lifetime value to date and join and churn flags."""
        segments = lifetime.with_lifetime(
            self.segments, lifetime.merge_customer_contracts(self.customer_contract())
        )
        return lifetime.build_revenue_report(self.spread(segments), self.settings)

    def rpt_revenue_bridge(self) -> DataFrame:
        """Return the bridge from opening to closing ARR for each segment, month and period type."""
        return bridge.build_bridge_rows(
            self.movements(),
            *(price_volume.SPLIT_COLUMNS if self.settings.price_volume else ()),
        )


def billing_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> RevenueModel:
    """Create a model from the billing lines in ``data_dir`` using the standard mapping."""
    return RevenueModel.from_source(
        read_billing_lines(spark, data_dir), settings=settings
    )
