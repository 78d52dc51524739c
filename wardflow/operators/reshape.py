"""Schema-driven helpers for reshaping DataFrames."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` present in ``df``."""
    existing_cols = set(df.columns)
    return [column for column in columns if column in existing_cols]


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry in ``column_types`` that is missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def trim_text(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Trim leading and trailing spaces from all string columns except those in ``skip``."""
    return df.withColumns(
        {
            name: F.trim(name)
            for name, dtype in df.dtypes
            if dtype == "string" and name not in skip
        }
    )


def with_prefix(df: DataFrame, prefix: str, skip: Collection[str] = ()) -> DataFrame:
    """Prefix all column names except those in ``skip``."""
    return df.toDF(*[name if name in skip else prefix + name for name in df.columns])


def explode_variants(variants: Sequence[Mapping[str, Column]]) -> Column:
    """Build a select expression that explodes each row into one row per variant. Variants must share a schema."""
    structs = [
        F.struct(*[expr.alias(name) for name, expr in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def unpivot_dimensions(columns: Mapping[str, Column | str]) -> Column:
    """Build a select expression that unpivots columns into ``dimension`` (name) and ``label`` (string value)."""
    labels = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in columns.items()
    }
    return explode_variants(
        [
            {"dimension": F.lit(name), "label": label.cast("string")}
            for name, label in labels.items()
        ]
    )


def with_overall_scope(
    df: DataFrame, scope: str, slicer_cols: Sequence[str]
) -> DataFrame:
    """Emit each row twice: unchanged under ``scope``, and with null ``slicer_cols`` under the scope 'all'."""
    scoped_df = df.withColumn("scope", F.explode(F.lit(["all", scope])))
    return scoped_df.withColumns(
        {
            column: F.when(F.col("scope") == scope, F.col(column))
            for column in slicer_cols
        }
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]
