"""The clinical dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.arithmetic import safe_divide, divide_and_round
from wardflow.functions.clinical import went_to_nursing
from wardflow.operators.ranking import window_total, get_top_n
from wardflow.operators.reshape import unpivot_dimensions, with_overall_scope
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import aggregate_cohort_cells
from wardflow.reports.weighting import row_count, row_weighted_mean, row_weighted_count


def headline_figures(rows: DataFrame) -> DataFrame:
    """Return emergency use and the share of encounters in cohorts with a death, overall and per year."""
    cells_df = aggregate_cohort_cells(
        rows,
        ["emergency_encounter_count", "ed_visit_count", "ever_expired"],
        by=[gold.YEAR],
    )
    return (
        with_overall_scope(cells_df, "year", [gold.YEAR])
        .groupBy("scope", gold.YEAR)
        .agg(
            row_count().alias("encounters"),
            row_weighted_count("emergency_encounter_count").alias(
                "emergency_encounters"
            ),
            row_weighted_count("ed_visit_count").alias("ed_visits"),
            divide_and_round(
                row_count(F.col("ever_expired") == "Yes") * 100, row_count()
            ).alias("ever_expired_pct"),
        )
    )


def gravity_distribution(rows: DataFrame) -> DataFrame:
    """Return encounter counts and shares by severity of illness, and by risk of mortality."""
    dimension_columns = {
        "severity": gold.SEVERITY,
        "mortality_risk": gold.MORTALITY_RISK,
    }
    counts_df = rows.groupBy(*dimension_columns.values()).count()
    return (
        counts_df.select("count", unpivot_dimensions(dimension_columns))
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("encounters"))
        .withColumn(
            "share_pct",
            divide_and_round(
                F.col("encounters") * 100, window_total("encounters", ["dimension"]), 1
            ),
        )
    )


def leading_procedures(rows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top procedures by encounter count."""
    label_column = "procedure_description"
    procedures_df = rows.groupBy(F.col(gold.PROCEDURE).alias(label_column)).agg(
        F.count("*").alias("encounters")
    )
    return get_top_n(procedures_df, count, "encounters", label_column).select(
        "position", label_column, "encounters"
    )


def outcomes_by_age(rows: DataFrame) -> DataFrame:
    """Average the cohort-level home discharge rate and cost per encounter by age group, weighted by encounters."""
    measures = ["home_discharge_rate", "avg_cost_per_encounter"]
    weighted_means = [row_weighted_mean(measure).alias(measure) for measure in measures]
    return (
        aggregate_cohort_cells(rows, measures)
        .groupBy(gold.AGE)
        .agg(row_count().alias("encounters"), *weighted_means)
    )


def nursing_transfers(rows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top diagnoses by cohort-level skilled nursing transfers, with encounter-level transfer counts."""
    cell_aggs = {"transfers": F.count_if(went_to_nursing(gold.DISPOSITION))}
    cells_df = aggregate_cohort_cells(
        rows,
        ["snf_transfer_count"],
        by=[gold.DIAGNOSIS],
        own=cell_aggs,
        many_cells=True,
    )
    diagnoses_df = cells_df.groupBy(F.col(gold.DIAGNOSIS).alias("diagnosis")).agg(
        row_weighted_count("snf_transfer_count").alias("snf_transfer_sum"),
        F.sum("transfers").alias("own_transfers"),
    )
    return get_top_n(diagnoses_df, count, "snf_transfer_sum", "diagnosis").select(
        "position", *diagnoses_df.columns
    )


def severity_by_facility(rows: DataFrame) -> DataFrame:
    """Return the average severity code by facility name as of the encounter's year."""
    cell_aggs = {
        "coded": F.count(gold.SEVERITY_CODE),
        "codes": F.sum(gold.SEVERITY_CODE),
    }
    cells_df = aggregate_cohort_cells(
        rows, ["most_recent_facility_name"], own=cell_aggs
    )
    return cells_df.groupBy("most_recent_facility_name").agg(
        row_count().alias("encounters"),
        F.sum("coded").alias("coded_encounters"),
        safe_divide(F.sum("codes"), F.sum("coded")).alias("avg_severity"),
    )
