"""Tests for the corpus pipeline on a synthetic corpus with junk text, near-duplicates and edge-case rows."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_junk_text,
    generate_prose,
    table,
)

CLEAN_DOC_IDS = range(150)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = [
        (generate_prose(rng, language), language)
        for language in rng.choices(list(SYLLABLES), k=len(CLEAN_DOC_IDS))
    ]
    junk_docs = [
        (generate_junk_text(rng, language), language)
        for language in rng.choices(list(SYLLABLES), k=90)
    ]
    near_duplicates = [
        (text.replace(" ", "\n", 3), language) for text, language in clean_docs[:10]
    ]
    texts = [
        *clean_docs,
        *junk_docs,
        *near_duplicates,
        (None, None),
        ("", "aa"),
        ("123 456", None),
    ]
    rows = [(i, text, language, None, None) for i, (text, language) in enumerate(texts)]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(i, int(i in CLEAN_DOC_IDS)) for i in range(len(clean_docs + junk_docs))]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_keeps_only_clean_documents_and_upsamples_to_budget(spark, folder):
    rows = collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "n_tokens", "token_ids"
    )
    copy_counts = Counter(doc_id for doc_id, _, _ in rows)
    assert list(copy_counts) == list(CLEAN_DOC_IDS)
    assert Counter(copy_counts.values()) == {1: 75, 2: 75}
    assert all(n_tokens == len(token_ids) >= 60 for _, n_tokens, token_ids in rows)


def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(spark, folder):
    clean_text = generate_prose(random.Random(2), words=30_000)
    rows = [(i, text, None, "a", None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, clean_text, None, "a", None)
    ] * 2
    colliding_columns = [
        "score",
        "rejected",
        "lang_pred",
        "fingerprint",
        "component_id",
        "id",
        "size",
        "copies",
        "decoded",
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_columns, F.lit("own"))
    )

    def check_stage(stage, input_df) -> None:
        result_df = stage(spark, input_df, folder)
        if stage is not corpus_pipeline.tokenize:
            assert result_df.dtypes == docs.dtypes
        assert ((None,) in collect_sorted_rows(result_df, "doc_id")) == (
            input_df is docs
        )

    cases = [
        (stage, input_df)
        for _, stage in corpus_pipeline.STAGES
        for input_df in (docs, docs.limit(0))
    ]
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(lambda case: check_stage(*case), cases))
