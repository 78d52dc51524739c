"""Tests for source mixing: hand-computed targets, full epochs, and quality-weighted sampling."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, table
from wardflow.llm.mixing import (
    Budget,
    assign_cyclic_weights,
    mix_sources,
    prose_quality,
    word_count,
)

DOC_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def run_mix_sources(docs, weights: list[tuple], budget: Budget):
    weights = table(docs.sparkSession, "source string, weight double", weights)
    return mix_sources(docs, weights, budget, F.col("size"), F.col("quality"))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # 'a' is capped at 1,000 of 15,000 words, raising 'b' to 4,667, above its 4,400 cap. 'c' and null split 9,600.
    doc_counts = {"a": 50, "b": 220, "c": 380, None: 350}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = table(
        spark,
        DOC_METRICS_SCHEMA,
        [(i, source, 10, 1.0) for i, source in enumerate(sources)],
    )
    weights = [("a", 6), ("b", 2), ("c", 3), (None, 1)]
    budget = Budget(times_corpus=1.5, max_epochs=2)
    mix = run_mix_sources(docs, weights, budget)
    decisions_df = mix.decisions()
    assert not re.search("Python|Pandas|Arrow", get_query_plan(decisions_df))

    totals_df = decisions_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 3500, 2400, 2400, 0, 1),
        ("a", 500, 1000, 1000, 2, 2),
        ("b", 2200, 4400, 4400, 2, 2),
        ("c", 3800, 7200, 7200, 1, 2),
    ]
    rerun_df = run_mix_sources(docs.repartition(5), weights, budget).rows()
    assert rerun_df.columns == docs.columns
    assert Counter(row[0] for row in collect_sorted_rows(rerun_df)) == Counter(
        dict(collect_sorted_rows(decisions_df, "doc_id", "copies"))
    )


def test_sampling_is_weighted_by_quality(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "'a' source", "id % 7 size", "1 + id % 2 * 3 quality"
    )
    sampled_rows = collect_sorted_rows(
        run_mix_sources(docs, [("a", 1)], Budget(times_corpus=0.4)).rows(),
        "quality",
        "size",
    )
    assert (
        abs(
            sum(size for _, size in sampled_rows)
            - 0.4 * sum(i % 7 for i in range(20_000))
        )
        <= 3
    )
    drop_rates = {
        quality: 1 - count / 10_000
        for quality, count in Counter(quality for quality, _ in sampled_rows).items()
    }
    assert math.log(drop_rates[4]) / math.log(drop_rates[1]) == pytest.approx(
        4, rel=0.1
    )


@pytest.mark.parametrize("times_corpus", [0.5, 1.5])
def test_source_with_mostly_duplicate_rows_meets_target(spark, configure, times_corpus):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(3000).selectExpr(
        "if(id < 300, id, NULL) doc_id",
        "if(id % 2 = 0, 'a', NULL) source",
        "4 size",
        "1.0 quality",
        "map('kind', id % 3) notes",
    )
    weights = [("a", 1), (None, 1)]
    budget = Budget(times_corpus, max_epochs=2)
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(
            run_mix_sources(input_df, weights, budget)
            .decisions()
            .selectExpr("source", "taken", "doc_id", "notes.kind")
        )
        for input_df in (docs, docs.repartition(5))
    )
    assert baseline_rows == repartitioned_rows
    assert len(baseline_rows) == 3000
    for source, _ in weights:
        assert (
            sum(row[1] for row in baseline_rows if row[0] == source)
            == 6000 * times_corpus
        )


def test_handles_edge_case_sizes_qualities_weights_and_columns(spark):
    rows = [
        (None, "a", 4, 1.0),
        (1, "a", 3, 1.0),
        (1, "a", 3, 1.0),
        (2, "a", 4, None),
        (3, "a", 3, math.nan),
        (4, "a", 3, -1.0),
        (5, "empty", None, 1.0),
        (6, "empty", -3, 1.0),
        (7, "unweighted", 20, 1.0),
    ]
    docs = table(spark, DOC_METRICS_SCHEMA, rows).withColumns(
        dict.fromkeys(["key", "row", "Taken", "_decision"], F.lit("x"))
    )
    weights = [
        ("a", 1),
        ("a", None),
        ("empty", 5),
        ("unweighted", math.nan),
        ("absent", 9),
    ]
    decisions_df = run_mix_sources(docs, weights, Budget(times_corpus=0.25)).decisions()
    expected_taken = [4, 3, 3, 0, 0, 0, 0, 0, 0]
    assert collect_sorted_rows(decisions_df, "doc_id", "taken", "key") == [
        (r[0], t, "x") for r, t in zip(rows, expected_taken, strict=True)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        run_mix_sources(table(spark, DOC_METRICS_SCHEMA, []), [], Budget())
        .decisions()
        .count()
        == 0
    )


def test_cyclic_weights_are_assigned_in_code_point_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = ["", "B", "a", "src10", "src2", "\uffee", "\N{GRINNING FACE}", None]
    weights_df = assign_cyclic_weights(
        table(spark, "source string", [(source,) for source in sources[::-1] * 2]),
        [5, 2, 1],
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [5, 2, 1] * 3, strict=False))


def test_word_count_covers_full_text_and_symbols_lower_quality(spark):
    docs = table(spark, TEXT_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    text = F.col("text")
    _, counts, qualities = zip(
        *collect_sorted_rows(
            docs.select("doc_id", word_count(text), prose_quality(text))
        ),
        strict=True,
    )
    assert list(counts) == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
    assert (
        0
        < qualities[EDGE_CASE_TEXTS.index("12 + 34 = 46 !!!")]
        < 0.1
        < qualities[EDGE_CASE_TEXTS.index("a")]
        == 1
    )
