"""Benchmark facilities and encounters against peers in the same diagnosis-related group (DRG)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.columns import RECORD_ID
from wardflow.functions.arithmetic import Amount, safe_divide
from wardflow.functions.parsing import whole_number
from wardflow.operators.joins import join_lookup
from wardflow.operators.quantile import exact_percentile
from wardflow.operators.ranking import window_total
from wardflow.plans.facilities import DIRECTORY_NAME_COLUMN, enrich_with_facilities
from wardflow.sources.scratch import pin


def benchmark_stay_by_case_mix(
    silver_df: DataFrame, facilities_df: DataFrame | None
) -> DataFrame:
    """Compare observed and expected length of stay for each facility.

    The expected stay is the overall mean for the same DRG and severity. A ratio above 1 means longer stays.
    """
    case_mix_key = ["case_group", "severity"]
    cases_df = silver_df.filter("length_of_stay >= 0").select(
        "facility_id",
        "length_of_stay",
        whole_number("apr_drg_code").alias("case_group"),
        whole_number("apr_severity_of_illness_code").alias("severity"),
    )
    case_mix_df = (
        cases_df.dropna(subset=case_mix_key)
        .groupBy("facility_id", *case_mix_key)
        .agg(F.count("*").alias("cases"), F.sum("length_of_stay").alias("days"))
        .withColumn(
            "expected",
            F.col("cases")
            * safe_divide(
                window_total("days", case_mix_key), window_total("cases", case_mix_key)
            ),
        )
    )
    totals_df = (
        case_mix_df.filter(F.isnotnull("facility_id"))
        .groupBy("facility_id")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("days").alias("observed_days"),
            F.sum("expected").alias("expected_days"),
            safe_divide(F.sum("days"), F.sum("expected")).alias("stay_ratio"),
            safe_divide(
                F.sum(F.col("cases") * F.col("severity")), F.sum("cases")
            ).alias("case_mix_index"),
        )
    )
    return enrich_with_facilities(
        totals_df, facilities_df, details=[DIRECTORY_NAME_COLUMN, "facility_total_beds"]
    ).select(
        "facility_id",
        F.col(DIRECTORY_NAME_COLUMN).alias("facility_name"),
        F.col("facility_total_beds").alias("total_beds"),
        *totals_df.columns[1:],
    )


def find_cost_outliers(silver_df: DataFrame, percentile: int = 99) -> DataFrame:
    """Return the encounters whose costs exceed the given exact percentile for their DRG."""
    costs_df = silver_df.select(
        RECORD_ID,
        "facility_id",
        whole_number("apr_drg_code").alias("drg_code"),
        "total_costs",
    )
    costs_df = pin(costs_df.filter("total_costs > 0 AND drg_code IS NOT NULL"))
    thresholds_df = exact_percentile(costs_df, ["drg_code"], "total_costs", percentile)
    return (
        join_lookup(costs_df, thresholds_df, ["drg_code"], "inner")
        .filter("total_costs > percentile")
        .select(
            *costs_df.columns,
            F.col("percentile").alias("cost_limit"),
            "group_rows",
            Amount.of("total_costs")
            .minus(Amount.of("percentile"))
            .to_cents()
            .alias("excess_costs"),
        )
    )
