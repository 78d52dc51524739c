"""Incrementally update lifetime cohort measures from a stream of Bronze rows."""

from pyspark.sql import DataFrame

from wardflow.columns import (
    AMOUNT_COLUMNS,
    MERGE_KEY,
    RECENCY_COLUMNS,
    SILVER_PARTITION_COLUMNS,
)
from wardflow.operators.joins import prepare_lookup, join_on, build_pushdown_filter
from wardflow.operators.merge import replace_groups_in
from wardflow.plans.cleansing import cleanse
from wardflow.plans.cohorts import per_cohort
from wardflow.plans.encounters import encounters
from wardflow.plans.lakehouse import Lakehouse
from wardflow.plans.silver import upsert_latest, deduplicate_and_repartition
from wardflow.sources.scratch import staged
from wardflow.streaming.feed import BronzeFeed, catch_up

COHORT_MEASURES = "cohort_measures"

# The Bronze columns that the measures depend on.
INPUT_COLUMNS = (*RECENCY_COLUMNS, *MERGE_KEY, *AMOUNT_COLUMNS, "patient_disposition")

_MEASURES = (
    "total_lifetime_encounters",
    "lifetime_total_charges",
    "lifetime_total_costs",
    "unique_diagnoses_count",
    "home_discharge_count",
    "most_recent_disposition",
)


def refresh_cohorts(lake: Lakehouse, feed: BronzeFeed) -> None:
    """Update the cohort measures table with new rows from the feed."""
    catch_up(
        feed.stream(lake.spark),
        lake.checkpoint(COHORT_MEASURES),
        lambda batch_df: apply_batch(lake, batch_df),
    )


def apply_batch(lake: Lakehouse, bronze_df: DataFrame) -> None:
    """Recompute and replace the cohorts affected by a batch of Bronze rows.

    A correction must retract the original row's contribution, which running sums cannot do. The
    latest version of each encounter is therefore stored in a narrow table, from which affected cohorts
    are re-aggregated. This is idempotent, even after a failure between the two writes.
    """
    merge_key = lake.settings.merge_key
    cohort_key = lake.settings.cohort_key
    cleansed_df = cleanse(
        bronze_df.select(*dict.fromkeys([*INPUT_COLUMNS, *merge_key])),
        lake.settings.cleansing,
    )
    inputs_table = lake.table(f"{COHORT_MEASURES}_inputs", SILVER_PARTITION_COLUMNS)
    with staged(cleansed_df) as batch_df:
        upsert_latest(
            inputs_table,
            deduplicate_and_repartition(lake, batch_df, merge_key),
            merge_key,
        )
        affected_df = prepare_lookup(batch_df.select(*cohort_key).distinct())

    candidates_df = inputs_table.read().filter(
        build_pushdown_filter(affected_df, cohort_key[:1])
    )
    history_df = encounters(
        join_on(candidates_df, affected_df, cohort_key, "left_semi")
    )
    replace_groups_in(
        lake.table(COHORT_MEASURES),
        affected_df,
        cohort_key,
        per_cohort(history_df, _MEASURES, cohort_key),
    )
