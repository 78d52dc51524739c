"""The demographics dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import DEMOGRAPHIC_COLUMNS
from wardflow.functions.arithmetic import percent, safe_divide
from wardflow.operators.ranking import window_total, with_rank
from wardflow.operators.reshape import unpivot_dimensions
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import aggregate_cohort_cells
from wardflow.plans.encounters import GOLD_COLUMN_MAP, reported_value
from wardflow.reports.weighting import row_count, row_weighted_mean


def distributions(rows: DataFrame) -> DataFrame:
    """Return the encounter count, share, rank and distinct patient count for each value of each demographic column."""
    dimension_columns = {
        dimension: GOLD_COLUMN_MAP[dimension] for dimension in DEMOGRAPHIC_COLUMNS
    }
    counts_df = rows.groupBy(gold.PATIENT, *dimension_columns.values()).count()
    distribution_df = (
        counts_df.select(gold.PATIENT, "count", unpivot_dimensions(dimension_columns))
        .groupBy("dimension", "label")
        .agg(
            F.sum("count").alias("encounters"),
            F.count_distinct(gold.PATIENT).alias("unique_patients"),
        )
        .withColumn(
            "share_pct",
            percent("encounters", window_total("encounters", ["dimension"])),
        )
    )
    return with_rank(distribution_df, "encounters", "label", ["dimension"])


def encounter_heatmap(rows: DataFrame) -> DataFrame:
    """Average cohort lifetime encounter counts by age group and gender, weighted by encounters."""
    cohorts_df = aggregate_cohort_cells(rows, ["total_lifetime_encounters"])
    return cohorts_df.groupBy(gold.AGE, gold.GENDER).agg(
        row_count().alias("encounters"),
        F.count("*").alias("cohorts"),
        row_weighted_mean("total_lifetime_encounters").alias("avg_lifetime_encounters"),
    )


def stays_by_race(rows: DataFrame) -> DataFrame:
    """Return the average length of stay by race, from both cohort-level averages and encounter-level values."""
    cell_aggs = {
        "days": F.sum(reported_value(gold.STAY)),
        "stays": F.count(reported_value(gold.STAY)),
    }
    cells_df = aggregate_cohort_cells(
        rows, ["avg_patient_length_of_stay"], by=[gold.RACE], own=cell_aggs
    )
    return cells_df.groupBy(gold.RACE).agg(
        row_count().alias("encounters"),
        row_weighted_mean("avg_patient_length_of_stay").alias(
            "avg_patient_length_of_stay"
        ),
        safe_divide(F.sum("days"), F.sum("stays")).alias("avg_own_stay"),
    )
