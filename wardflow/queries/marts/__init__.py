"""Data marts, the star schema, and peer benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.places import reuse_filtered_rows
from wardflow.plans.silver import silver_rows
from wardflow.queries.extract import CURRENT_YEAR, Extract, new_lakehouse
from wardflow.reports import benchmarks, star
from wardflow.sources.scratch import pin


def facility_stay_vs_case_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each facility's length of stay with the expected value for its case mix."""
    extract = Extract(spark, folder)
    return benchmarks.benchmark_stay_by_case_mix(extract.silver(), extract.facilities())


def high_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List the encounters whose costs exceed the 99th percentile for their DRG."""
    return benchmarks.find_cost_outliers(Extract(spark, folder).silver())


def star_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the diagnosis, payer and facility dimensions, and list their members."""
    return star.refresh_labelled_dimensions(
        new_lakehouse(spark), Extract(spark, folder).silver()
    )


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Build the demographic dimension, whose key distinguishes groups that collide on the readable patient ID."""
    return new_lakehouse(spark).replace_table(
        "dim_patient", star.patients(Extract(spark, folder).silver())
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build a contiguous date dimension that covers all discharge years and load dates."""
    dates_df = star.build_date_dimension(Extract(spark, folder).bronze(), CURRENT_YEAR)
    return new_lakehouse(spark).replace_table("dim_date", dates_df)


def fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Build the encounter fact table and its five dimensions, and check referential integrity."""
    with reuse_filtered_rows(
        Extract(spark, folder).bronze().select(*star.SOURCE_COLUMNS), silver_rows
    ) as silver_df:
        return star.refresh_star_schema(new_lakehouse(spark), silver_df, CURRENT_YEAR)


def star_payer_mix_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payer mix by diagnosis and facility, with labels from the dimensions."""
    silver_df = pin(Extract(spark, folder).silver().select(*star.DRILLDOWN_COLUMNS))
    return star.build_payer_mix_drilldown(silver_df)
