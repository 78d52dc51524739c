"""Multi-select dashboard filters. An empty selection matches all rows."""

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.arithmetic import total
from wardflow.operators.joins import join_lookup
from wardflow.operators.reshape import unpivot_dimensions
from wardflow.plans import gold_layout as gold
from wardflow.plans.encounters import age_partition
from wardflow.reports.weighting import row_count, row_weighted_sum
from wardflow.sources.scratch import pin

# Filters shared by all dashboard pages, mapped to their Gold columns, most selective first.
SHARED_FILTERS = {
    "facility_names": gold.FACILITY_NAME,
    "service_areas": gold.SERVICE_AREA,
    "discharge_years": gold.YEAR,
    "admission_types": gold.ADMISSION,
    "age_groups": gold.AGE,
    "genders": gold.GENDER,
}

# The shared filters plus those specific to individual visuals.
FILTERS = SHARED_FILTERS | {
    "severities": gold.SEVERITY,
    "payers": gold.PAYER,
    "races": gold.RACE,
}

_UNFILTERED = "unfiltered"


def apply_filters(
    rows: DataFrame, **filters: Collection[str | int] | None
) -> DataFrame:
    """Filter Gold rows by the values selected for any of ``FILTERS``.

    Apply this to the persisted Gold table when building a report: its rows retain their cohort-level
    measures, and filtering by year or age group enables partition pruning.
    """
    predicates = [
        F.col(FILTERS[name]).isin(*values) for name, values in filters.items() if values
    ]
    if filters.get("age_groups") and gold.AGE_PARTITION in rows.columns:
        partition_values = [
            age_partition(F.lit(age).cast("string")) for age in filters["age_groups"]
        ]
        predicates.append(
            reduce(or_, map(F.col(gold.AGE_PARTITION).eqNullSafe, partition_values))
        )
    return rows.filter(reduce(and_, predicates, F.lit(True)))


def compute_kpis_per_selection(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved selection in a single pass over the Gold rows.

    ``selections`` has a ``filter_id`` and an array column for each of ``SHARED_FILTERS``. Each selection
    is equi-joined to the rows on its most selective filter; the other filters are applied after the join.
    """
    cells = pin(
        rows.groupBy(gold.FACILITY, *SHARED_FILTERS.values(), gold.PATIENT).agg(
            F.count("*").alias("encounters"),
            total(gold.CHARGES).alias("charges"),
            total(gold.COSTS).alias("costs"),
        )
    )
    cohort_totals = cells.groupBy(*gold.COHORT).agg(
        total("charges").alias("cohort_charges")
    )
    dimension_labels = unpivot_dimensions(SHARED_FILTERS | {_UNFILTERED: F.lit("")})
    unpivoted_cells = join_lookup(cells, cohort_totals, gold.COHORT).select(
        "*", dimension_labels
    )

    predicates = [
        ~_is_set(name) | F.array_contains(name, F.col(column))
        for name, column in SHARED_FILTERS.items()
    ]
    kpis = (
        join_lookup(
            unpivoted_cells,
            _explode_first_active_filter(selections),
            ["dimension", "label"],
            "inner",
        )
        .filter(reduce(and_, predicates))
        .groupBy("filter_id")
        .agg(
            row_count().alias("encounters"),
            F.count_distinct(gold.PATIENT).alias("unique_patients"),
            total("charges").alias("total_charges"),
            total("costs").alias("total_costs"),
            row_weighted_sum("cohort_charges").alias("lifetime_charges"),
        )
    )
    return selections.select("filter_id").join(kpis, "filter_id", "left").fillna(0)


def _explode_first_active_filter(selections: DataFrame) -> DataFrame:
    """Explode each selection's first non-empty filter (``dimension``) into one row per distinct value (``label``)."""

    def build_filter_struct(name: str, labels: Column) -> Column:
        return F.struct(
            F.lit(name).alias("name"), labels.cast("array<string>").alias("labels")
        )

    filter_structs = [
        F.when(_is_set(name), build_filter_struct(name, F.col(name)))
        for name in SHARED_FILTERS
    ]
    first_active = F.coalesce(
        *filter_structs, build_filter_struct(_UNFILTERED, F.lit([""]))
    )
    labels = F.explode(F.array_distinct(first_active["labels"]))
    return selections.select(
        "*", first_active["name"].alias("dimension"), labels.alias("label")
    )


def _is_set(name: str) -> Column:
    return F.zeroifnull(F.array_size(name)) > 0
