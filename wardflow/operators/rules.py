"""Evaluate data quality rules in a single pass and report one row per rule."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.reshape import explode_variants


def build_rule_report(
    totals_df: DataFrame, rules: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Unpivot a single row of totals into a report. Each rule maps to its checked and violation counts."""
    report_rows = [
        {
            "rule_name": F.lit(name),
            "checked": _count_or_zero(checked),
            "violations": _count_or_zero(violations),
        }
        for name, (checked, violations) in rules.items()
    ]
    return totals_df.select(explode_variants(report_rows)).withColumn(
        "passed", F.col("violations") == 0
    )


def check_rules(df: DataFrame, violation_exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate rules that apply to all rows. Each rule is an aggregate expression that counts its violations."""
    totals_df = df.agg(
        F.count("*").alias("_checked"),
        *[expr.alias(name) for name, expr in violation_exprs.items()]
    )
    return build_rule_report(
        totals_df, {name: (F.col("_checked"), F.col(name)) for name in violation_exprs}
    )


def _count_or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("bigint")
