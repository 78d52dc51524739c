"""Aggregate measures over a cohort's encounter history.

Cohorts are few and grow with the data, so no measure uses a window over a cohort's rows. Measures
are built from sum, min and max, which Spark partially aggregates before the shuffle. The same
definition serves both cohort-level summaries and the values denormalized onto each encounter.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import COHORT_KEY, UNKNOWN
from wardflow.functions import clinical
from wardflow.functions.arithmetic import Amount, divide_and_round
from wardflow.functions.picks import (
    make_ranking_struct,
    count_distinct_codes,
    first_non_null,
)
from wardflow.operators.joins import join_lookup
from wardflow.operators.reshape import alias_columns
from wardflow.operators.running import add_running_totals
from wardflow.plans import gold_layout as gold
from wardflow.plans.encounters import to_gold_names, reported_value
from wardflow.sources.scratch import pin

AggregateFn = Callable[[Column], Column]


class CohortAggregator:
    """Builds aggregate expressions for encounters grouped by cohort."""

    def lifetime(self, agg_fn: AggregateFn, expr: Column) -> Column:
        return agg_fn(expr)

    def to_year_end(self, agg_fn: AggregateFn, expr: Column) -> Column:
        """Aggregate encounters through the end of the row's year. At cohort grain, this covers all of them."""
        return agg_fn(expr)


class _TwoStageAggregator(CohortAggregator):
    """Aggregates in two stages: ``partials`` per cell (cohort subgroup), then a window over those cells."""

    def __init__(self, cohort_key: Sequence[str]) -> None:
        self.partials: dict[str, tuple[AggregateFn, Column]] = {}
        self.key = list(cohort_key)
        self._names: dict[tuple[AggregateFn, str], str] = {}
        self._yearly_key = [*cohort_key, gold.YEAR]
        self._all_years = Window.partitionBy(*cohort_key)
        self._years_so_far = self._all_years.orderBy(gold.YEAR)

    def lifetime(self, agg_fn: AggregateFn, expr: Column) -> Column:
        return self._across_cells(agg_fn, expr).over(self._all_years)

    def to_year_end(self, agg_fn: AggregateFn, expr: Column) -> Column:
        self.key = self._yearly_key
        return self._across_cells(agg_fn, expr).over(self._years_so_far)

    def _across_cells(self, agg_fn: AggregateFn, expr: Column) -> Column:
        """Register a partial aggregate and return the expression that merges it across cells.

        Measures that need the same partial, such as total and mean charges, share it.
        """
        name = self._names.setdefault(
            (agg_fn, str(expr)), f"_partial_{len(self._names)}"
        )
        self.partials[name] = (agg_fn, expr)
        return agg_fn(F.col(name))


def _encounter_count(history: CohortAggregator) -> Column:
    return history.lifetime(F.sum, F.lit(1))


def _count_if(
    test: Callable[[str], Column], column: str, history: CohortAggregator
) -> Column:
    return history.lifetime(F.sum, F.when(test(column), 1).otherwise(0))


def _sum(column: str, history: CohortAggregator) -> Amount:
    return Amount.of(reported_value(column)).summed(partial(history.lifetime, F.sum))


def _total(column: str, history: CohortAggregator) -> Column:
    return F.zeroifnull(_sum(column, history).to_cents())


def _mean(column: str, history: CohortAggregator) -> Column:
    reported_count = _count_if(F.col, gold.REPORTED_FLAGS[column], history)
    return F.zeroifnull(_sum(column, history).per(reported_count))


def _margin(history: CohortAggregator) -> Column:
    return F.zeroifnull(
        _sum(gold.CHARGES, history).minus(_sum(gold.COSTS, history)).to_cents()
    )


def _home_discharge_rate(history: CohortAggregator) -> Column:
    return divide_and_round(
        _count_if(clinical.went_home, gold.DISPOSITION, history) * 100,
        _encounter_count(history),
    )


def _ever_expired(history: CohortAggregator) -> Column:
    return F.when(
        _count_if(clinical.died, gold.DISPOSITION, history) > 0, "Yes"
    ).otherwise("No")


def _highest_severity(history: CohortAggregator) -> Column:
    severity = F.struct(
        gold.SEVERITY_CODE, clinical.severity_to_rank(gold.SEVERITY).alias("rank")
    )
    return clinical.rank_to_severity(history.lifetime(F.max, severity)["rank"])


def _highest_risk(history: CohortAggregator) -> Column:
    risk = make_ranking_struct(
        F.col(gold.MORTALITY_RISK), [-clinical.severity_to_rank(gold.MORTALITY_RISK)]
    )
    return F.coalesce(history.lifetime(F.min, risk)["value"], F.lit(UNKNOWN))


def _most_recent(column: str, default: str | int, history: CohortAggregator) -> Column:
    latest = history.to_year_end(
        F.max, make_ranking_struct(F.col(column), gold.COHORT_ORDER)
    )
    return F.coalesce(latest["value"], F.lit(default))


def _first_payer(history: CohortAggregator) -> Column:
    earliest = history.to_year_end(
        F.min, make_ranking_struct(reported_value(gold.PAYER), gold.COHORT_ORDER)
    )
    return F.coalesce(earliest["value"], F.lit(UNKNOWN))


# Cohort-level Gold columns. Missing values fall back to the defaults given here.
MEASURES: dict[str, Callable[[CohortAggregator], Column]] = {
    "total_lifetime_encounters": _encounter_count,
    "lifetime_total_charges": partial(_total, gold.CHARGES),
    "lifetime_total_costs": partial(_total, gold.COSTS),
    "lifetime_gross_margin": _margin,
    "avg_charge_per_encounter": partial(_mean, gold.CHARGES),
    "avg_cost_per_encounter": partial(_mean, gold.COSTS),
    "avg_patient_length_of_stay": partial(_mean, gold.STAY),
    "highest_severity_ever": _highest_severity,
    "highest_mortality_risk_ever": _highest_risk,
    "emergency_encounter_count": partial(
        _count_if, clinical.is_emergency, gold.ADMISSION
    ),
    "ed_visit_count": partial(
        _count_if, clinical.came_through_ed, "encounter_ed_indicator"
    ),
    "home_discharge_count": partial(_count_if, clinical.went_home, gold.DISPOSITION),
    "snf_transfer_count": partial(
        _count_if, clinical.went_to_nursing, gold.DISPOSITION
    ),
    "hospital_transfer_count": partial(
        _count_if, clinical.went_to_hospital, gold.DISPOSITION
    ),
    "home_discharge_rate": _home_discharge_rate,
    "ever_expired": _ever_expired,
    "most_recent_diagnosis": partial(_most_recent, gold.DIAGNOSIS, "Not Specified"),
    "most_recent_diagnosis_code": partial(_most_recent, gold.DIAGNOSIS_CODE, 0),
    "most_recent_procedure": partial(_most_recent, gold.PROCEDURE, "NO PROC"),
    "most_recent_procedure_code": partial(_most_recent, gold.PROCEDURE_CODE, 0),
    "most_recent_drg_description": partial(_most_recent, gold.DRG, "Not Specified"),
    "most_recent_drg_code": partial(_most_recent, gold.DRG_CODE, 0),
    "most_recent_facility_name": partial(
        _most_recent, gold.FACILITY_NAME, "Unknown Facility"
    ),
    "most_recent_facility_id": partial(_most_recent, gold.FACILITY, UNKNOWN),
    "most_recent_disposition": partial(_most_recent, gold.DISPOSITION, UNKNOWN),
    # Dashboards expect the first payer under this name; the actual most frequent payer is modal_payer.
    "most_frequent_payer": _first_payer,
}


# Gold columns holding distinct counts per cohort. They are non-additive, so partial counts cannot be summed.
DISTINCT_COUNTS = {
    "unique_diagnoses_count": gold.DIAGNOSIS_CODE,
    "unique_facilities_visited": gold.FACILITY,
}


def build_measure_exprs(
    measure_names: Sequence[str], group_cols: Sequence[str]
) -> list[Column]:
    """Build the named ``MEASURES`` and ``DISTINCT_COUNTS`` aggregates for encounters grouped by cohort or patient."""

    def build_expr(name: str) -> Column:
        if name in MEASURES:
            return MEASURES[name](CohortAggregator())
        column = DISTINCT_COUNTS[name]
        return (
            F.isnotnull(column).cast("bigint")
            if column in group_cols
            else count_distinct_codes(column)
        )

    return [build_expr(name).alias(name) for name in measure_names]


def per_cohort(
    encounters_df: DataFrame,
    measure_names: Sequence[str],
    cohort_key: Sequence[str] = COHORT_KEY,
) -> DataFrame:
    """Return one row per cohort with the named measures over its full history. Key columns use Silver names."""
    gold_key = to_gold_names(cohort_key)
    return (
        encounters_df.groupBy(*gold_key)
        .agg(*build_measure_exprs(measure_names, gold_key))
        .toDF(*cohort_key, *measure_names)
    )


def compute_payer_profile(
    encounters_df: DataFrame, cohort_key: Sequence[str] = gold.COHORT
) -> DataFrame:
    """Compute each cohort's first payer, most frequent payer (ties broken by name) and distinct payer count."""
    payers_df = encounters_df.groupBy(
        *cohort_key, reported_value(gold.PAYER).alias("payer")
    ).agg(
        F.count("*").alias("rows"),
        F.min(F.struct(*gold.COHORT_ORDER)).alias("first_seen"),
    )
    payer = F.col("payer")
    return payers_df.groupBy(*cohort_key).agg(
        F.coalesce(first_non_null(payer, ["first_seen"]), F.lit(UNKNOWN)).alias(
            "first_payer"
        ),
        F.coalesce(first_non_null(payer, [-F.col("rows")]), F.lit(UNKNOWN)).alias(
            "modal_payer"
        ),
        F.max(F.when(payer.isNotNull(), F.col("rows")).otherwise(0)).alias(
            "modal_payer_rows"
        ),
        F.count(payer).alias("unique_payer_count"),
    )


def compute_distinct_counts(
    encounters_df: DataFrame, cohort_key: Sequence[str] = gold.COHORT
) -> DataFrame:
    """Compute ``DISTINCT_COUNTS``, ``modal_payer`` and ``unique_payer_count`` per cohort.

    The payer columns match ``compute_payer_profile``. Grouping sets count the values of all these columns
    in a single scan; within each set, the other counted columns are null.
    """
    counted_cols = [
        "payer",
        *(column for column in DISTINCT_COUNTS.values() if column not in cohort_key),
    ]
    df = encounters_df.withColumn("payer", reported_value(gold.PAYER))
    counts_df = df.groupingSets(
        [[*cohort_key, column] for column in counted_cols], *cohort_key, *counted_cols
    ).count()
    distinct_count_exprs = {
        name: (
            F.isnotnull(column).cast("bigint")
            if column in cohort_key
            else F.count(column)
        )
        for name, column in DISTINCT_COUNTS.items()
    }
    return counts_df.groupBy(*cohort_key).agg(
        *alias_columns(distinct_count_exprs),
        F.coalesce(
            first_non_null(F.col("payer"), [-F.col("count")]), F.lit(UNKNOWN)
        ).alias("modal_payer"),
        F.count("payer").alias("unique_payer_count"),
    )


def with_running_totals(
    encounters_df: DataFrame,
    cohort_key: Sequence[str] = gold.COHORT,
    cluster_by: Sequence[str] = (),
    yearly_df: DataFrame | None = None,
    compact_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a sequence number and cumulative length of stay, charges and costs within each cohort.

    Pass a stored table or a DataFrame materialized with ``pin``. ``yearly_df`` holds extra columns to
    attach, with one row per cohort and year. For ``compact_fn``, see ``add_running_totals``.
    """
    amounts = {
        "cumulative_charges": Amount.of(gold.CHARGES),
        "cumulative_costs": Amount.of(gold.COSTS),
    }
    amount_parts = {
        f"{name}_{part}": expr
        for name, amount in amounts.items()
        for part, expr in amount._asdict().items()
    }
    exprs = {
        gold.SEQUENCE: F.lit(1),
        "cumulative_length_of_stay": F.col(gold.STAY),
        **amount_parts,
    }
    running_df = add_running_totals(
        encounters_df,
        cohort_key,
        gold.COHORT_ORDER,
        exprs,
        cluster_by,
        yearly_df,
        compact_fn,
    )
    total_exprs = {
        name: Amount(*(F.col(f"{name}_{part}") for part in Amount._fields)).to_cents()
        for name in amounts
    }
    return running_df.withColumns(total_exprs).drop(*amount_parts)


def recompute_totals(
    encounters_df: DataFrame, lifetime_measures: Sequence[str]
) -> DataFrame:
    """Recompute each encounter's running totals and ``lifetime_measures`` to reconcile with stored values."""
    value_cols = [gold.STAY, gold.CHARGES, gold.COSTS]
    df = pin(
        encounters_df.select(
            *gold.COHORT,
            *gold.COHORT_ORDER,
            *value_cols,
            *map(gold.REPORTED_FLAGS.get, value_cols),
        )
    )
    totals_df = df.groupBy(*gold.COHORT).agg(
        *build_measure_exprs(lifetime_measures, gold.COHORT)
    )
    return join_lookup(with_running_totals(df), totals_df, gold.COHORT)


def aggregate_cohort_cells(
    df: DataFrame,
    measure_names: Sequence[str],
    by: Sequence[str] = (),
    own: Mapping[str, Column] | None = None,
    cohort_key: Sequence[str] = gold.COHORT,
    many_cells: bool = False,
) -> DataFrame:
    """Aggregate encounters into cells by cohort and ``by``, and attach the named cohort ``MEASURES``.

    Each cell has an ``encounters`` count, the cell-level aggregates in ``own`` and the cohort measures.
    The stored Gold table already contains those measures. Otherwise they are derived from the cells, so
    a report needs a single pass and never joins measures back to individual rows.

    Set ``many_cells`` if ``by`` has high cardinality. The measures are then joined to the cells,
    because a window would shuffle all cells of a cohort into one task.
    """
    agg_exprs = [F.count("*").alias("encounters"), *alias_columns(own or {})]
    if set(measure_names) <= set(df.columns):
        return df.groupBy(*dict.fromkeys([*cohort_key, *by]), *measure_names).agg(
            *agg_exprs
        )

    history = _TwoStageAggregator(cohort_key)
    measure_exprs = {name: MEASURES[name](history) for name in measure_names}
    partials = history.partials
    cells_df = df.groupBy(*dict.fromkeys([*history.key, *by])).agg(
        *agg_exprs,
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in partials.items()],
    )
    if not many_cells:
        return cells_df.withColumns(measure_exprs).drop(*partials)

    cells_df = pin(cells_df)
    rollup_exprs = [
        agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in partials.items()
    ]
    rollup_df = cells_df.groupBy(*history.key).agg(*rollup_exprs)
    return join_lookup(
        cells_df.drop(*partials),
        rollup_df.select(*history.key, *alias_columns(measure_exprs)),
        history.key,
    )
