"""Patient-level and encounter-level views across facilities and record corrections."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.places import summarise_with_preaggregation
from wardflow.plans import linkage
from wardflow.queries.extract import Extract, new_lakehouse
from wardflow.reports import patients, readmissions


def patient_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return one lifetime record per patient across all facilities, with a flag for extreme mortality risk."""
    return summarise_with_preaggregation(
        Extract(spark, folder).encounters(), patients.golden_records
    )


def readmission_pattern_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag patients readmitted for the same diagnosis more often than their peers, for care manager review."""
    return patients.readmission_flags(Extract(spark, folder).encounters())


def thirty_day_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Count unplanned readmissions within 30 days of discharge for each person in the admissions table."""
    extract = Extract(spark, folder)
    stays_df = readmissions.hospitalisations(
        extract.bronze(), extract.table("admissions")
    )
    return readmissions.count_readmissions_per_person(stays_df)


def cross_system_patient_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Merge four source systems into one record per person, and write the record mapping to 'person_links'."""
    linked_df = linkage.assign_person_ids(
        Extract(spark, folder).table("person_records")
    )
    return linkage.merge_person_records(
        new_lakehouse(spark).replace_table("person_links", linked_df)
    )


def linked_record_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Link all versions of an encounter transitively through corrections to its amounts or zip code."""
    return linkage.cluster_encounters(Extract(spark, folder).cleansed())
