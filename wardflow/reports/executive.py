"""The executive dashboard and summary metrics for a Gold run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import clinical
from wardflow.functions.arithmetic import percent, safe_divide, total
from wardflow.operators.ranking import window_total, get_top_n
from wardflow.operators.reshape import with_overall_scope
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import aggregate_cohort_cells
from wardflow.plans.facilities import DIRECTORY_NAME_COLUMN, enrich_with_facilities
from wardflow.reports.weighting import (
    row_weighted_amount,
    row_count,
    row_weighted_mean,
    row_weighted_sum,
    row_weighted_count,
)

# Map each KPI card to the cohort measure that it sums or averages.
_SUM_CARDS = {
    "lifetime_charges": "lifetime_total_charges",
    "lifetime_costs": "lifetime_total_costs",
    "gross_margin": "lifetime_gross_margin",
}
_MEAN_CARDS = {
    "avg_length_of_stay": "avg_patient_length_of_stay",
    "avg_charge_per_encounter": "avg_charge_per_encounter",
    "avg_cost_per_encounter": "avg_cost_per_encounter",
    "home_discharge_rate": "home_discharge_rate",
}
_RUN_MEANS = {
    "avg_lifetime_charges": "lifetime_total_charges",
    "avg_lifetime_costs": "lifetime_total_costs",
    "avg_encounters": "total_lifetime_encounters",
    "avg_home_discharge_rate": "home_discharge_rate",
}


def headline_figures(rows: DataFrame) -> DataFrame:
    """Return one row of KPIs for the executive and financial dashboards, rounded to the cent."""
    cells_df = aggregate_cohort_cells(
        rows, [*_SUM_CARDS.values(), *_MEAN_CARDS.values()]
    )
    return cells_df.agg(
        row_count().alias("total_encounters"),
        *[
            row_weighted_sum(measure).alias(card)
            for card, measure in _SUM_CARDS.items()
        ],
        *[
            row_weighted_amount(measure).per(row_count()).alias(card)
            for card, measure in _MEAN_CARDS.items()
        ],
    )


def figures_per_cohort(rows: DataFrame) -> DataFrame:
    """Return lifetime metrics by age group, counting each cohort once.

    ``overstatement`` is the factor by which the KPI card, which counts a cohort once per
    encounter, exceeds the billed charges.
    """
    cell_aggs = {"charges": total(gold.CHARGES), "costs": total(gold.COSTS)}
    cohorts_df = aggregate_cohort_cells(
        rows, ["emergency_encounter_count", "ever_expired"], own=cell_aggs
    )
    return cohorts_df.groupBy(gold.AGE).agg(
        F.count("*").alias("cohorts"),
        row_count().alias("encounters"),
        total("charges").alias("lifetime_charges"),
        total("costs").alias("lifetime_costs"),
        F.sum("emergency_encounter_count").alias("emergency_encounters"),
        safe_divide(total("charges"), F.count("*")).alias("avg_cohort_charges"),
        percent(F.count_if(F.col("ever_expired") == "Yes"), F.count("*")).alias(
            "expired_cohort_pct"
        ),
        safe_divide(row_weighted_sum("charges"), total("charges"), default=0.0).alias(
            "overstatement"
        ),
    )


def trends_by_year(rows: DataFrame) -> DataFrame:
    """Return encounter volume, distinct patients, charges, costs and hospital transfers by discharge year."""
    cell_aggs = {
        "charges": total(gold.CHARGES),
        "costs": total(gold.COSTS),
        "transfers": F.count_if(clinical.went_to_hospital(gold.DISPOSITION)),
    }
    cells_df = aggregate_cohort_cells(
        rows,
        ["hospital_transfer_count"],
        by=[gold.YEAR, gold.PATIENT],
        own=cell_aggs,
        many_cells=True,
    )
    return cells_df.groupBy(gold.YEAR).agg(
        row_count().alias("encounters"),
        F.count_distinct(gold.PATIENT).alias("unique_patients"),
        total("charges").alias("total_charges"),
        total("costs").alias("total_costs"),
        row_weighted_count("hospital_transfer_count").alias("hospital_transfer_sum"),
        F.sum("transfers").alias("own_hospital_transfers"),
    )


def leading_diagnoses(rows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top diagnoses by encounter count, overall and for each combination of year and age group."""
    slicer_columns = [gold.YEAR, gold.AGE]
    counts_df = rows.groupBy(
        *slicer_columns, F.col(gold.DIAGNOSIS).alias("diagnosis")
    ).count()
    grouped = with_overall_scope(counts_df, "year_age", slicer_columns).groupBy(
        "scope", *slicer_columns, "diagnosis"
    )
    top_diagnoses_df = get_top_n(
        grouped.agg(F.sum("count").alias("encounters")),
        count,
        "encounters",
        "diagnosis",
        ["scope", *slicer_columns],
    )
    return top_diagnoses_df.select(
        "scope", *slicer_columns, "position", "diagnosis", "encounters"
    )


def score_distribution(rows: DataFrame) -> DataFrame:
    """Return the count and share of encounters for each quality score."""
    counts_df = rows.groupBy("data_quality_score").agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "share_pct", percent("row_count", window_total("row_count"))
    )


def count_rows_by_batch(gold_df: DataFrame) -> DataFrame:
    """Count Gold table rows by the ETL batch that last wrote them, latest batch first."""
    return (
        gold_df.groupBy("etl_batch_id")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("etl_batch_id"))
    )


def summarize_run(rows: DataFrame, facilities_df: DataFrame | None) -> DataFrame:
    """Return a one-row Gold run summary: row count, distinct patients and facilities, coverage and key averages."""
    cell_aggs = {"scores": F.sum("data_quality_score")}
    cells_df = aggregate_cohort_cells(
        rows,
        list(_RUN_MEANS.values()),
        by=[gold.PATIENT],
        own=cell_aggs,
        many_cells=True,
    )
    return enrich_with_facilities(
        cells_df, facilities_df, gold.FACILITY, [DIRECTORY_NAME_COLUMN]
    ).agg(
        row_count().alias("total_records"),
        F.count_distinct(gold.PATIENT).alias("unique_patients"),
        F.count_distinct(gold.FACILITY).alias("unique_facilities"),
        percent(row_count(F.isnotnull(DIRECTORY_NAME_COLUMN)), row_count()).alias(
            "enriched_pct"
        ),
        *[
            row_weighted_mean(measure).alias(name)
            for name, measure in _RUN_MEANS.items()
        ],
        safe_divide(F.sum("scores"), row_count()).alias("avg_quality_score"),
    )
