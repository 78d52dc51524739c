"""Reconcile dashboard breakdowns with each other and with the Gold table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.arithmetic import divide_and_round, total
from wardflow.operators.ranking import window_total
from wardflow.operators.reshape import unpivot_dimensions
from wardflow.plans import gold_layout as gold
from wardflow.plans.encounters import GOLD_COLUMN_MAP
from wardflow.reports.weighting import row_count
from wardflow.sources.scratch import pin

BREAKDOWNS = (
    "age_group",
    "gender",
    "race",
    "ethnicity",
    "payment_typology_1",
    "health_service_area",
    "apr_severity_of_illness_description",
)

# Gold columns required to compute and validate the breakdowns.
INPUT_COLUMNS = (*map(GOLD_COLUMN_MAP.get, BREAKDOWNS), gold.YEAR, gold.CHARGES)

# Maximum relative difference allowed between a report and its source table.
TOLERANCE = 0.001


class InconsistentReportError(RuntimeError):
    """Raised when a breakdown's totals do not match its source table."""


def compute_breakdowns(encounters_df: DataFrame, year: int) -> DataFrame:
    """Aggregate ``encounters`` and ``charges`` by ``dimension``, ``label`` and ``scope`` ('all' or the given year)."""
    dimension_columns = {
        dimension: GOLD_COLUMN_MAP[dimension] for dimension in BREAKDOWNS
    }
    aggregated_df = encounters_df.groupBy(
        *dimension_columns.values(), _scopes(year).alias("scopes")
    ).agg(F.count("*").alias("encounters"), total(gold.CHARGES).alias("charges"))
    unpivoted_df = aggregated_df.withColumn("scope", F.explode("scopes")).select(
        "*", unpivot_dimensions(dimension_columns)
    )
    grouped = unpivoted_df.groupBy("scope", "dimension", "label")
    return grouped.agg(
        row_count().alias("encounters"), total("charges").alias("charges")
    )


def check_breakdowns(
    breakdowns_df: DataFrame, encounters_df: DataFrame, year: int
) -> DataFrame:
    """Summarise ``compute_breakdowns`` output: group counts, totals, sums of rounded shares and unlabelled rows.

    Raises ``InconsistentReportError`` if any breakdown's totals do not match those of the Gold rows.
    """
    share_pct = divide_and_round(
        F.col("encounters") * 100, window_total("encounters", ["scope", "dimension"]), 1
    )
    report_df = (
        breakdowns_df.withColumn("share", share_pct)
        .groupBy("scope", "dimension")
        .agg(
            F.count("*").alias("group_count"),
            row_count().alias("encounters"),
            total("charges").alias("total_charges"),
            total("share").alias("share_sum"),
            row_count(F.expr("(trim(label) <> '') IS NOT TRUE")).alias(
                "unlabelled_rows"
            ),
        )
    )
    report_df = pin(report_df.withColumn("labels_ok", F.col("unlabelled_rows") == 0))
    grouped = encounters_df.select(
        F.explode(_scopes(year)).alias("scope"), gold.CHARGES
    ).groupBy("scope")
    expected_df = grouped.agg(
        F.count("*").alias("encounters"), total(gold.CHARGES).alias("total_charges")
    )
    assert_totals_match(
        report_df,
        expected_df.withColumn("dimension", F.explode(F.lit([*BREAKDOWNS]))),
        "scope",
        "dimension",
    )
    return report_df


def assert_totals_match(
    report_df: DataFrame,
    expected_df: DataFrame,
    *join_keys: str,
    tolerance: float = TOLERANCE,
) -> None:
    """Raise unless the report matches ``expected_df`` for every join key, within a relative tolerance."""
    column_pairs = [
        (F.col(f"report.{name}"), F.col(f"expected.{name}"))
        for name in expected_df.columns
        if name not in join_keys
    ]
    within_tolerance = [
        (actual == expected) | (F.abs(actual - expected) <= tolerance * F.abs(expected))
        for actual, expected in column_pairs
    ]
    joined_df = report_df.alias("report").join(
        expected_df.alias("expected"), list(join_keys), "full"
    )
    mismatch = joined_df.filter(
        ~reduce(and_, within_tolerance).eqNullSafe(True)
    ).first()
    if mismatch is not None:
        raise InconsistentReportError(
            f"a report is off by more than {tolerance:.1%}: {mismatch}"
        )


def _scopes(year: int) -> Column:
    return F.when(F.col(gold.YEAR) == year, F.lit(["all", str(year)])).otherwise(
        F.lit(["all"])
    )
