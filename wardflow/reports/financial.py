"""Reports for the financial dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import RECORD_ID
from wardflow.functions.arithmetic import Amount, mean, percent, total
from wardflow.operators.ranking import window_total, get_top_n
from wardflow.operators.reshape import unpivot_dimensions
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import aggregate_cohort_cells
from wardflow.reports.filters import apply_filters
from wardflow.reports.weighting import row_count, row_weighted_sum


def payer_mix(rows: DataFrame) -> DataFrame:
    """Return each payer's encounters and charges as primary payer, and its share of the payer mix.

    The share is the percentage of rows whose cohort has that payer as its ``most_frequent_payer``.
    """
    cells = aggregate_cohort_cells(
        rows,
        ["most_frequent_payer"],
        by=[gold.PAYER],
        own={"charges": total(gold.CHARGES)},
    )
    roles = cells.select(
        "encounters",
        "charges",
        unpivot_dimensions({"primary": gold.PAYER, "first": "most_frequent_payer"}),
    )
    is_primary = F.col("dimension") == "primary"
    payer_totals = roles.groupBy(F.col("label").alias("payer")).agg(
        row_count(is_primary).alias("encounters"),
        total(F.when(is_primary, F.col("charges"))).alias("total_charges"),
        row_count(~is_primary).alias("mix_encounters"),
    )
    return payer_totals.withColumn(
        "mix_share_pct", percent("mix_encounters", window_total("mix_encounters"))
    )


def costliest_facilities(rows: DataFrame, count: int = 5) -> DataFrame:
    """Return the top facility names by row-weighted lifetime costs, along with their encounter-level costs."""
    name_column = "most_recent_facility_name"
    cells = aggregate_cohort_cells(
        rows, [name_column, "lifetime_total_costs"], own={"costs": total(gold.COSTS)}
    )
    facility_totals = cells.groupBy(name_column).agg(
        row_count().alias("encounters"),
        row_weighted_sum("lifetime_total_costs").alias("lifetime_costs"),
        total("costs").alias("own_costs"),
    )
    return get_top_n(facility_totals, count, "lifetime_costs", name_column).select(
        "position", *facility_totals.columns
    )


def get_scatter_points(
    rows: DataFrame, severities: Sequence[str], age_groups: Sequence[str]
) -> DataFrame:
    """Return the charges and costs of each encounter matching the given severities and age groups."""
    return apply_filters(rows, severities=severities, age_groups=age_groups).select(
        RECORD_ID,
        gold.AGE,
        F.col(gold.SEVERITY).alias("severity"),
        F.col(gold.CHARGES).alias("charges"),
        F.col(gold.COSTS).alias("costs"),
    )


def margins_by_area(rows: DataFrame) -> DataFrame:
    """Compute gross margin by service area, from both cohort-level margins and encounter-level amounts."""
    encounter_aggs = {
        "margin": Amount.of(gold.CHARGES)
        .minus(Amount.of(gold.COSTS))
        .summed()
        .as_double()
    }
    cells = aggregate_cohort_cells(
        rows, ["lifetime_gross_margin"], by=[gold.SERVICE_AREA], own=encounter_aggs
    )
    return cells.groupBy(F.col(gold.SERVICE_AREA).alias("service_area")).agg(
        row_count().alias("encounters"),
        row_weighted_sum("lifetime_gross_margin").alias("lifetime_gross_margin"),
        Amount.of("margin").summed().to_cents().alias("own_margin"),
    )


def charges_by_case_group(rows: DataFrame) -> DataFrame:
    """Compute the average charge per DRG. Gold stores missing charges as zero, so those rows are counted too."""
    return rows.groupBy(F.col(gold.DRG).alias("drg_description")).agg(
        F.count("*").alias("encounters"),
        mean(gold.CHARGES).alias("avg_charge"),
        F.count_if(F.col(gold.CHARGES) == 0).alias("zero_charge_encounters"),
    )
