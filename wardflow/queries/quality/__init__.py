"""Quality gates for incoming batches, and validation checks for the layers and reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from wardflow.plans.silver import load_silver
from wardflow.queries.extract import CURRENT_YEAR, Extract, new_lakehouse
from wardflow.reports import consistency, executive
from wardflow.settings import GateThresholds
from wardflow.sources.scratch import pin


def gates_per_batch(
    spark: SparkSession, folder: str, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Load Silver and return the quality gate results for each batch. Only hard gates reject failing batches."""
    lakehouse = new_lakehouse(spark, gates=replace(thresholds, per_load=True))
    load_silver(lakehouse, Extract(spark, folder).bronze())
    results_df = lakehouse.gate_verdicts.read().drop("duplicate_rows", "loaded_until")
    return results_df.withColumnRenamed("batch_id", "bronze_batch_id")


def quality_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count Gold encounters by quality score."""
    return executive.score_distribution(Extract(spark, folder).encounters())


def report_consistency_checks(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Check, overall and for one year, that breakdown totals match, shares add up and no label is missing."""
    encounters_df = pin(
        Extract(spark, folder).encounters().select(*consistency.INPUT_COLUMNS)
    )
    return consistency.check_breakdowns(
        consistency.compute_breakdowns(encounters_df, year), encounters_df, year
    )
