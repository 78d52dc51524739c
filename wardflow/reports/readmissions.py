"""Person-level readmissions, based on the admission register, which adds a person ID and dates to each discharge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import RECENCY_COLUMNS, RECORD_ID
from wardflow.functions import clinical
from wardflow.functions.arithmetic import safe_divide
from wardflow.operators.dedup import get_latest_per_key


def hospitalisations(discharges: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the latest record per person, facility and admission date, excluding null person IDs and invalid dates."""
    valid = admissions.filter(
        "person_id IS NOT NULL AND discharge_date >= admission_date"
    ).distinct()
    return get_latest_per_key(
        discharges.join(valid, RECORD_ID),
        ["person_id", "facility_id", "admission_date"],
        RECENCY_COLUMNS,
    )


def count_readmissions_per_person(
    stays: DataFrame, within_days: int = 30, min_readmissions: int = 2
) -> DataFrame:
    """Return one row per person, ``flagged`` for care managers at ``min_readmissions`` or more readmissions.

    A readmission is an emergency or urgent admission, at any facility, at most ``within_days`` days after
    the person's previous discharge. An admission on the day a multi-day stay ends counts as a transfer.
    Stays are pre-aggregated by person and day, which limits each window partition to one row per day.
    """
    is_unplanned = clinical.is_emergency("type_of_admission") | clinical.is_urgent(
        "type_of_admission"
    )
    events = stays.select(
        "*",
        F.posexplode(F.array("admission_date", "discharge_date")).alias(
            "leaves", "day"
        ),
    )
    daily_events = events.groupBy("person_id", "day").agg(
        F.expr("count_if(leaves = 0) AS admitted"),
        F.count_if((F.col("leaves") == 0) & is_unplanned).alias("unplanned"),
        F.expr("bool_or(leaves = 1) AS discharged"),
        F.expr("bool_or(day > admission_date) AS transferred"),
    )
    prior_days_window = (
        Window.partitionBy("person_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_discharge = F.datediff(
        "day", F.max(F.when(F.col("discharged"), F.col("day"))).over(prior_days_window)
    )
    readmissions = F.when(
        (days_since_discharge <= within_days) & ~F.col("transferred"),
        F.col("unplanned"),
    ).otherwise(0)
    return (
        daily_events.withColumn("readmitted", readmissions)
        .groupBy("person_id")
        .agg(
            F.sum("admitted").alias("hospitalisations"),
            F.sum("readmitted").alias("readmissions"),
            safe_divide(F.sum("readmitted"), F.sum("admitted")).alias(
                "readmission_rate"
            ),
            F.expr("max(if(readmitted > 0, day, NULL)) AS last_readmission_date"),
            (F.sum("readmitted") >= min_readmissions).alias("flagged"),
        )
    )
