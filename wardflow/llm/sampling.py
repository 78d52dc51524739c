"""Bounded sampling for fitting models and indexes. Samples depend on row values, not on partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.frames import deterministic_uniform

MAX_STRATA = 1000

_OVERSAMPLING_FACTOR = 1.5


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, with an equal quota per ``stratum`` (a non-null string column).

    Rows are counted first so they can be downsampled with a filter before the shuffle. If there are
    more than ``MAX_STRATA`` strata, only the largest are sampled.
    """
    df, input_columns = (
        df.withColumn("_stratum", F.lit("") if stratum is None else stratum),
        df.columns,
    )
    counts = (
        df.groupBy("_stratum")
        .count()
        .orderBy(F.desc("count"), "_stratum")
        .take(min(MAX_STRATA, max_rows))
    )
    quota = max_rows // max(1, len(counts))
    fractions = F.create_map(
        *[
            F.lit(item)
            for name, count in counts
            for item in (name, _OVERSAMPLING_FACTOR * quota / count)
        ]
    )
    sampled_df = df.withColumn(
        "_draw", deterministic_uniform(seed, *map(F.col, input_columns))
    )
    sampled_df = sampled_df.filter(
        F.col("_draw") < fractions.cast("map<string,double>")[F.col("_stratum")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("_stratum").orderBy("_draw"))
    return (
        sampled_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= quota)
        .select(*input_columns)
    )


def collect_examples(
    sample_df: DataFrame, max_bytes: int, seed: int
) -> tuple[list[str], list]:
    """Collect untruncated texts and their labels from a bounded sample, up to ``max_bytes`` of text.

    Rows are selected in random order. Texts larger than 10% of the byte budget are skipped.
    """
    sized_df = sample_df.withColumns(
        {
            "_bytes": F.octet_length("text"),
            "_draw": deterministic_uniform(seed + 1, F.col("text")),
        }
    )
    running_window = Window.orderBy("_draw", "label").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    eligible_df = sized_df.filter(F.col("_bytes") <= max_bytes // 10).withColumn(
        "_total", F.sum("_bytes").over(running_window)
    )
    examples = (
        eligible_df.filter(F.col("_total") <= max_bytes)
        .select("_draw", "label", "text")
        .collect()
    )
    examples.sort()
    return [example.text for example in examples], [
        example.label for example in examples
    ]
