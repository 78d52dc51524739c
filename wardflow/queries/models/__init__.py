"""Train models on encounters from older loads, and score encounters from newer loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.columns import RECENCY_COLUMNS
from wardflow.models import costs, features, mortality
from wardflow.queries.extract import (
    LATEST_RUN,
    Extract,
    filter_by_load_time,
    new_lakehouse,
)
from wardflow.sources.scratch import staged


def cost_driver_model(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Predict costs for new encounters, and write the error and feature importance to 'cost_model_report'."""
    lakehouse = new_lakehouse(spark)
    columns = [
        *RECENCY_COLUMNS,
        "total_costs",
        *features.get_source_columns(costs.INPUT_FEATURES),
    ]
    with staged(Extract(spark, folder).silver().select(*columns)) as silver_df:
        model = costs.CostModel.fit(filter_by_load_time(silver_df, None, since))
        new_df = filter_by_load_time(silver_df, since, None)
        lakehouse.record_report("cost_model_report", model.report(new_df))
        return lakehouse.replace_table("predicted_costs", model.predict(new_df))


def mortality_risk_model(
    spark: SparkSession, folder: str, since: datetime = LATEST_RUN
) -> DataFrame:
    """Score mortality risk for new encounters, and write evaluation metrics to 'mortality_model_report'."""
    lakehouse = new_lakehouse(spark)
    columns = [
        *RECENCY_COLUMNS,
        "patient_disposition",
        *features.get_source_columns(mortality.INPUTS),
    ]
    with staged(Extract(spark, folder).silver().select(*columns)) as silver_df:
        model = mortality.MortalityModel.fit(
            filter_by_load_time(silver_df, None, since)
        )
        scores_df = lakehouse.replace_table(
            "mortality_risks", model.score(filter_by_load_time(silver_df, since, None))
        )
    lakehouse.record_report("mortality_model_report", mortality.report(scores_df))
    return scores_df
