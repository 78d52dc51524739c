"""Patient reports across all facilities. The feed is de-identified, so a patient is a demographic group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import clinical
from wardflow.functions.arithmetic import safe_divide
from wardflow.functions.picks import count_distinct_codes
from wardflow.operators.joins import join_lookup
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import build_measure_exprs
from wardflow.sources.scratch import pin


def golden_records(rows: DataFrame) -> DataFrame:
    """Aggregate Gold rows into one lifetime record per patient."""
    patient_key = [gold.PATIENT]
    charges, costs = build_measure_exprs(
        ["lifetime_total_charges", "lifetime_total_costs"], patient_key
    )
    return rows.groupBy(*patient_key).agg(
        F.count("*").alias("encounters"),
        count_distinct_codes(gold.FACILITY).alias("facilities_visited"),
        count_distinct_codes(gold.DIAGNOSIS_CODE).alias("unique_diagnoses"),
        F.min(gold.YEAR).alias("first_year"),
        F.max(gold.YEAR).alias("last_year"),
        charges.alias("lifetime_charges"),
        costs.alias("lifetime_costs"),
        *build_measure_exprs(
            ["most_recent_facility_id", "most_recent_diagnosis"], patient_key
        ),
        (F.count_if(clinical.is_extreme(gold.MORTALITY_RISK)) > 0).alias(
            "extreme_risk"
        ),
        *build_measure_exprs(["ever_expired"], patient_key),
    )


def readmission_flags(
    rows: DataFrame, min_readmissions: int = 2, min_deviations: float = 2.0
) -> DataFrame:
    """Return one row per patient, ``flagged`` if their readmission rate is significantly above their peers'.

    Discharges have no dates, so a readmission is an unplanned stay that follows another for the same
    diagnosis in the same or the previous year. Large demographic groups repeat diagnoses by chance,
    so patients are bucketed into peer groups by encounter count, with power-of-two boundaries.
    Flagging requires at least ``min_readmissions`` readmissions and a z-score of at least
    ``min_deviations`` relative to the peer rate.
    """
    is_unplanned = clinical.is_emergency(gold.ADMISSION) | clinical.is_urgent(
        gold.ADMISSION
    )
    yearly_counts = rows.groupBy(gold.PATIENT, gold.DIAGNOSIS_CODE, gold.YEAR).agg(
        F.count("*").alias("encounters"),
        F.count_if(is_unplanned).alias("unplanned"),
        F.min("record_id")
        .eqNullSafe(F.min(F.when(is_unplanned, F.col("record_id"))))
        .alias("opens_unplanned"),
    )
    year = F.col(gold.YEAR).cast("bigint")
    is_consecutive = (
        F.lag(year).over(
            Window.partitionBy(gold.PATIENT, gold.DIAGNOSIS_CODE).orderBy(gold.YEAR)
        )
        == year - 1
    )
    readmissions = (
        F.when(F.isnull(gold.DIAGNOSIS_CODE) | year.isNull(), 0)
        .when(is_consecutive, F.col("unplanned"))
        .otherwise(F.col("unplanned") - F.col("opens_unplanned").cast("int"))
    )
    was_readmitted = F.col("readmissions") > 0
    patient_totals = pin(
        yearly_counts.withColumn("readmissions", readmissions)
        .groupBy(gold.PATIENT)
        .agg(
            F.sum("encounters").alias("encounters"),
            F.sum("readmissions").alias("readmissions"),
            F.max(F.when(was_readmitted, F.col(gold.YEAR))).alias(
                "last_readmission_year"
            ),
        )
        .withColumn("size_band", F.length(F.bin("encounters")))
    )

    peers = patient_totals.groupBy("size_band").agg(
        safe_divide(F.sum("readmissions"), F.sum("encounters")).alias("peer_rate")
    )
    expected = F.col("encounters") * F.col("peer_rate")
    z_score = safe_divide(
        F.col("readmissions") - expected,
        F.sqrt(expected * (1 - F.col("peer_rate"))),
        default=0.0,
    )
    return join_lookup(patient_totals, peers, ["size_band"]).select(
        gold.PATIENT,
        "encounters",
        "readmissions",
        "last_readmission_year",
        safe_divide("readmissions", "encounters").alias("readmission_rate"),
        "peer_rate",
        z_score.alias("deviations"),
        (
            (F.col("readmissions") >= min_readmissions) & (z_score >= min_deviations)
        ).alias("flagged"),
    )
