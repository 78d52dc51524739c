"""Tests for the quality and language classifiers on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    generate_junk_text,
    generate_prose,
    table,
)
from wardflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from wardflow.llm.quality import fit_quality_model, filter_by_quality, score_quality
from wardflow.llm.subwords import SubwordClassifier, SubwordFeaturizer, TrainingConfig

FAST_TRAINING_CONFIG = TrainingConfig(steps=3000)
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, language), language)
        for language in SYLLABLES
        for _ in range(150)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        (generate_prose(rng), None),
        *[rows[0]] * 50,
    ]
    return fit_language_model(
        table(spark, "text string, lang string", rows + edge_case_rows),
        FAST_TRAINING_CONFIG,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(2)
    docs = [
        (i, generate_prose(rng) if i % 3 else generate_junk_text(rng))
        for i in range(300)
    ] + [(None, "x"), (300, None), (301, "y")]
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [
        (None, 1),
        (1, 1),
        (300, 1),
        (301, None),
        (301, 7),
        (999, 0),
    ]
    return fit_quality_model(
        table(spark, TEXT_SCHEMA, docs),
        table(spark, LABEL_SCHEMA, labels),
        FAST_TRAINING_CONFIG,
    )


@pytest.mark.parametrize(
    "subwords",
    [
        SubwordFeaturizer(1, 4, fold_case=True),
        SubwordFeaturizer(3, 6, mark_repeats=True),
    ],
)
def test_batch_logits_match_per_text_logits(subwords):
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "a a", "a b"]
    rng = np.random.default_rng(1)
    classifier = SubwordClassifier(
        subwords, rng.normal(size=(2, 2**subwords.bucket_bits))
    )
    expected = [
        classifier.bucket_logits[:, buckets] @ weights
        for buckets, weights in map(subwords.bag, texts)
    ]
    logits, word_counts = classifier.logits(pa.array(texts))
    assert logits == pytest.approx(np.array(expected), abs=1e-6)
    assert word_counts.tolist() == [len(text.encode().split()) for text in texts]


def test_featurizer_emits_one_feature_per_word_and_ngram():
    word_indices, buckets = SubwordFeaturizer(2, 3).features(pa.array(["éa", "éab"]))
    assert np.bincount(word_indices).tolist() == [1 + 3 + 2, 1 + 4 + 3]
    assert len(
        set(buckets[word_indices == 0]) & set(buckets[word_indices == 1])
    ) == len([" é", "éa", " éa"])


def test_language_id_uses_full_text_and_ignores_other_columns(spark, language_model):
    rng = random.Random(3)
    rows = [
        (generate_prose(rng, language, 20), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows.append(
        (f"{generate_prose(rng, 'aa', 5000)} {generate_prose(rng, 'cc', 30_000)}", "cc")
    )
    docs = table(spark, "text string, truth string", rows).withColumns(
        {"lang": F.lit("zz"), "Score": F.lit("old")}
    )
    predictions_df = identify_languages(docs, language_model)
    assert set(
        collect_sorted_rows(predictions_df, "truth", "lang_pred", "rejected")
    ) == {(name, name, False) for name in SYLLABLES}


def test_language_scores_are_calibrated_on_short_texts(language_model):
    rng = random.Random(4)
    labels = rng.choices(list(SYLLABLES), k=1500)
    texts = pa.array(
        [generate_prose(rng, language, 1)[: rng.randint(2, 12)] for language in labels]
    )
    predictions, scores, rejected = (
        np.array(column.to_pylist()) for column in language_model.predict(texts)
    )
    assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.05)
    assert (predictions == labels)[~rejected].mean() >= 0.97


def test_texts_without_letters_or_in_unknown_script_are_rejected(spark, language_model):
    valid_text = generate_prose(random.Random(5), "bb")
    texts = [
        None,
        "",
        " \n",
        "12 + 34 !",
        "совершенно незнакомые буквы",
        valid_text,
        valid_text,
    ]
    docs = table(
        spark, f"{TEXT_SCHEMA}, _rejected int", [(*row, 1) for row in enumerate(texts)]
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, language_model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4
    assert predictions[4][1] in SYLLABLES
    filtered_df = filter_identified_languages(docs, language_model)
    assert get_query_plan(filtered_df).count("EvalPython") == 1
    assert collect_sorted_rows(filtered_df) == [(5, valid_text, 1), (6, valid_text, 1)]


def test_quality_filter_drops_junk_and_preserves_columns(spark, quality_model):
    rng = random.Random(6)
    rows = [
        (i, generate_prose(rng) if i % 2 else generate_junk_text(rng), "own")
        for i in range(200)
    ]
    rows.append((200, generate_prose(rng, words=500) + " ###" * 20_000, "own"))
    assert (
        collect_sorted_rows(
            filter_by_quality(
                table(spark, f"{TEXT_SCHEMA}, _score string", rows), quality_model
            )
        )
        == rows[1::2]
    )


def test_edge_case_texts_get_valid_quality_scores(spark, quality_model):
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, score string",
        [(*row, "old") for row in enumerate(EDGE_CASE_TEXTS * 2)],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs, quality_model), "doc_id", "score"
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[: len(EDGE_CASE_TEXTS)] * 2 == scores
    assert all(0 <= score <= 1 for score in scores)


def test_models_without_training_data_reject_only_empty_texts(spark):
    empty_df = table(spark, f"{TEXT_SCHEMA}, lang string", [])
    docs = table(spark, TEXT_SCHEMA, [(1, "word"), (2, None)])
    language_classifier = fit_language_model(empty_df)
    quality_classifier = fit_quality_model(empty_df, table(spark, LABEL_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(docs, language_classifier), "lang_pred", "rejected"
    ) == [("und", False), ("und", True)]
    assert collect_sorted_rows(filter_by_quality(docs, quality_classifier)) == [
        (1, "word")
    ]
    assert (
        filter_by_quality(
            filter_identified_languages(empty_df, language_classifier),
            quality_classifier,
        ).count()
        == 0
    )
