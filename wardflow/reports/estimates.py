"""Approximate dashboard metrics from sketches, which need a single pass and fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.columns import MERGE_KEY
from wardflow.functions.clinical import coalesce_unknown
from wardflow.functions.keys import patient_id
from wardflow.functions.parsing import whole_number
from wardflow.operators.reshape import explode_variants, with_overall_scope

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MEASURES = {
    "charges": "total_charges",
    "costs": "total_costs",
    "stay": "length_of_stay",
}


def estimate_distinct_counts(
    cleansed_df: DataFrame, merge_key: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Estimate distinct patient, diagnosis and encounter counts per service area and overall.

    The overall row merges the per-area sketches, which avoids a second pass.
    """
    sketch_inputs = {
        "approx_patients": F.xxhash64(patient_id()),
        "approx_diagnoses": whole_number("ccs_diagnosis_code"),
        "approx_encounters": _hash_with_nulls(merge_key),
    }
    sketches_df = cleansed_df.groupBy(
        F.col("health_service_area").alias("service_area")
    ).agg(
        F.count("*").alias("total_rows"),
        *[
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    scoped_df = with_overall_scope(sketches_df, "area", ["service_area"])
    return scoped_df.groupBy("scope", "service_area").agg(
        F.sum("total_rows").alias("total_rows"), *estimates
    )


def estimate_percentiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of charges, costs and length of stay by severity and primary payer."""
    summaries_df = silver_df.groupBy(
        whole_number("apr_severity_of_illness_code").alias("severity_code"),
        coalesce_unknown("payment_typology_1").alias("payer"),
    ).agg(
        *[
            _percentile_summary(column).alias(measure)
            for measure, column in _MEASURES.items()
        ]
    )
    unpivot_expr = explode_variants(
        [{"measure": F.lit(measure), "spread": F.col(measure)} for measure in _MEASURES]
    )
    percentiles_df = summaries_df.select("severity_code", "payer", unpivot_expr).select(
        "measure", "severity_code", "payer", "spread.*"
    )
    return percentiles_df.filter("value_count > 0")


def _percentile_summary(column: str) -> Column:
    estimates = F.percentile_approx(
        F.col(column).cast("double"), list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = [
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return F.struct(F.count(column).alias("value_count"), *percentiles)


def _hash_with_nulls(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
