"""Mix sources to target weights using only DataFrame functions.

A source whose target exceeds its size is first repeated in full epochs. The remainder of its target is
filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality, and documents are selected in key order until their
cumulative size is closest to that remainder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import (
    column,
    content_hash,
    unused_column_name,
    deterministic_uniform,
    flatten_struct,
    with_prefix_sum,
)
from wardflow.operators.joins import prepare_lookup, join_lookup, join_on
from wardflow.sources.scratch import pin

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class Budget:
    """Target mix size as a multiple of the corpus size (``times_corpus``), capped at ``max_epochs`` per source."""

    times_corpus: float = 1.0
    max_epochs: int = 1
    seed: int = 1

    def __post_init__(self) -> None:
        if self.times_corpus < 0 or self.max_epochs < 1:
            raise ValueError(
                f"times_corpus must not be negative, and max_epochs at least 1: {self}"
            )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a weight of at most 1 that decreases with the fraction of ASCII capitals, digits and symbols."""
    return F.pow(
        1 - F.regexp_count(text, F.lit("[!-`{-~]")) / (F.octet_length(text) + 1), 4
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = (
        docs.select(column(source_column).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    numbered = with_prefix_sum(
        sources, [], [F.asc_nulls_last("source")], "one", "number"
    )
    index = (F.col("number") % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), index).alias("weight"),
    )


@dataclass(frozen=True)
class MixResult:
    """Result of ``mix_sources``: each input ``row`` as a struct, with its sampling ``decision``."""

    decided: DataFrame

    def decisions(self) -> DataFrame:
        """Return every input row once, with these columns added or replaced.

        size, source_size, target: the row's size, and the total and target sizes of its source.
        copies, taken: the number of copies of the row in the mix, and their total size.
        """
        struct_column = unused_column_name(self.decided.select("row.*"), "decision")
        return flatten_struct(
            self.decided.select("row.*", F.col("decision").alias(struct_column)),
            struct_column,
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus: each input row repeated ``copies`` times, with its columns unchanged."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("decision.copies")))
        return self.decided.select("row", copies).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget,
    size: Column,
    quality: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixResult:
    """Allocate the budget by the ``source`` and ``weight`` columns of ``weights``, and sample each source to target.

    Budget that a source cannot fill within ``max_epochs`` is redistributed to the others. Each source misses
    its target by at most half the size of its largest document. Sampling keys are hashes, so runs are reproducible.

    Null is treated as a regular source. A source with no positive weight, or of size 0, gets no budget;
    if it has several weights, the maximum is used. Null or negative sizes count as 0. Documents with null, NaN or
    non-positive quality sort last. Rows with the same id, source, size and quality share a sampling key and
    sort together, but are selected individually. Empty input produces an empty mix.

    Only sources, keys and sizes are sorted, using range partitions that split large sources. This yields a
    cutoff key per source, which is applied in a second scan of ``docs``.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    quality = quality.cast("double")
    with_metrics = docs.select(
        F.struct("*").alias("row"),
        column(id_column).alias("id"),
        column(source_column).alias("source"),
        size.alias("size"),
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)).alias("quality"),
    )
    uniform = deterministic_uniform(
        budget.seed, F.col("id"), F.col("source"), F.col("size")
    )
    keyed = with_metrics.withColumn("key", -F.ln(uniform) / F.col("quality"))
    key_totals = pin(
        keyed.groupBy("source", "key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    sources = prepare_lookup(
        _with_cutoff_keys(
            _compute_source_targets(key_totals, weights, budget), key_totals
        )
    )

    flagged = join_on(keyed, sources, ["source"], "left").withColumn(
        "chosen", F.col("key") <= F.col("last_key")
    )
    if not sources.filter("tie IS NOT NULL").isEmpty():
        flagged = _break_ties(flagged)

    copies = F.expr("int(epochs + if(chosen, 1, 0))")
    sampled_size = (copies * F.col("size")).alias("taken")
    decision = F.struct(
        "size", "source_size", "target", sampled_size, copies.alias("copies")
    )
    return MixResult(flagged.select("row", decision.alias("decision")))


def _with_cutoff_keys(sources: DataFrame, key_totals: DataFrame) -> DataFrame:
    """Add the cutoff ``last_key``. If the cutoff splits a key's rows, ``tie`` holds that key and the budget left."""
    cumulative = with_prefix_sum(
        key_totals, ["source"], [F.col("key")], "size", "before"
    )
    candidates = join_lookup(
        cumulative, sources.select("source", "rest"), ["source"]
    ).filter("before < rest")
    cutoffs = candidates.groupBy("source").agg(
        F.expr("max(key) FILTER (WHERE before + size / 2 < rest) AS last_key"),
        F.expr(
            "max(struct(key, rest - before AS room)) FILTER (WHERE rows > 1 AND before + size > rest) AS tie"
        ),
    )
    return join_on(sources, cutoffs.hint("merge"), ["source"], "left")


def _break_ties(flagged: DataFrame) -> DataFrame:
    """Recompute ``chosen`` row by row for each source's ``tie`` key, however many rows share it.

    Duplicate rows differ only in physical position, so their row ids are materialized before sorting.
    """
    is_tied = F.col("key").eqNullSafe(F.col("tie.key"))
    sort_keys = {
        "content": content_hash(flagged, "row"),
        "place": F.monotonically_increasing_id(),
    }
    tied = pin(flagged.filter(is_tied).withColumns(sort_keys))
    cumulative = with_prefix_sum(
        tied, ["source"], list(map(F.col, sort_keys)), "size", "before"
    )
    resolved = cumulative.withColumn("chosen", F.expr("before + size / 2 < tie.room"))
    return flagged.filter(~is_tied).union(resolved.select(flagged.columns))


def _compute_source_targets(
    key_totals: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = key_totals.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = {
        "weight": F.zeroifnull("weight"),
        "most": F.col("source_size") * budget.max_epochs,
    }
    sources = pin(join_lookup(sizes, max_weights, ["source"]).withColumns(limits))

    target = F.least(
        F.col("most").cast("double"),
        F.col("weight") * _solve_size_per_weight(sources, budget),
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    rest = target - epochs * F.col("source_size")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        rest.alias("rest"),
    )


def _solve_size_per_weight(sources: DataFrame, budget: Budget) -> float:
    """Find the size per unit weight by water-filling, so uncapped sources absorb the budget left by capped ones."""
    level = 0.0
    while True:
        capped = F.col("most") <= F.col("weight") * level
        remaining = F.sum("source_size") * budget.times_corpus - F.zeroifnull(
            F.sum(F.when(capped, F.col("most")))
        )
        next_level = sources.select(
            F.try_divide(remaining, F.sum(F.when(~capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
