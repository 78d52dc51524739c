"""Tests for the built-in corpus jobs on a sample corpus, using Python or SQL reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, combinations, cycle
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_table
from tests.job_runs import started
from tests.llm.brute_force import (
    find_component_ids,
    brute_force_embedding_groups,
    plain_fingerprint,
)
from wardflow.llm import queries
from wardflow.llm.tokenizer_files import tokenizer_path

JOBS = [
    queries.bpe_round_trip,
    queries.token_file_contents,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.nearest_by_inner_product,
    queries.quality_scores,
    queries.document_languages,
    queries.shuffled_shards,
    queries.source_mix,
    queries.license_notices,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def results(spark, folder):
    with started(spark, JOBS, str(folder)) as futures:
        yield futures


@pytest.fixture
def columns(results):
    """Return a function that selects columns of a job's result as tuples, sorted by the result's first column."""

    def select_columns(job, *names: str) -> list[tuple]:
        result = results[job].result()
        return list(
            zip(
                *result.sort_by(result.column_names[0])
                .select(names)
                .to_pydict()
                .values(),
                strict=True,
            )
        )

    return select_columns


def test_tokens_match_tokenizers_library(columns, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILENAME))
    token_ids = [
        tokenizer.encode(doc["text"], add_special_tokens=False).ids for doc in docs
    ]
    texts = [
        (" ".join(map(str, ids)), tokenizer.decode(ids, False)) for ids in token_ids
    ]
    digests = [
        tuple(sha256(text.encode()).hexdigest() for text in pair) for pair in texts
    ]
    assert columns(queries.bpe_round_trip, "ids_sha256", "decoded_sha256") == digests

    stored = [np.array([*ids, 2], "<u4") for ids in token_ids]
    expected = zip(
        accumulate(map(len, stored), initial=0),
        map(len, stored),
        map(zlib.crc32, stored),
        strict=False,
    )
    assert columns(
        queries.token_file_contents, "start", "n_tokens", "ids_crc32"
    ) == list(expected)


def test_simhash_near_duplicates_match_brute_force(columns, docs):
    hashes = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    component_ids = find_component_ids(hashes, edges)
    expected = [
        (f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in hashes.items()
    ]
    assert (
        columns(queries.simhash_near_duplicates, "fingerprint", "component_id")
        == expected
    )


def test_embedding_groups_and_nearest_neighbors_match_brute_force(
    columns, results, folder
):
    embeddings = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    groups = columns(
        queries.embedding_near_duplicates, "vec_id", "n_links", "component_id", "kept"
    )
    assert groups == brute_force_embedding_groups(
        np.array(embeddings["embedding"].to_pylist())
    )
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings)
        nearest = connection.sql(
            queries.statement("nearest_by_inner_product")
        ).to_arrow_table()
    assert_same_table(results[queries.nearest_by_inner_product].result(), nearest)


def test_classifiers_are_accurate_on_held_out_documents(columns, docs, folder):
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    quality = {
        label["doc_id"]: label["quality"]
        for label in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    languages = {doc["doc_id"]: doc["lang"] for doc in docs}
    cases = [
        (queries.quality_scores, "predicted", quality),
        (queries.document_languages, "lang_pred", languages),
    ]
    for job, name, labels in cases:
        predicted = {
            doc_id: value
            for doc_id, is_test, value in columns(job, "doc_id", "held_out", name)
            if is_test
        }
        assert predicted.keys() == held_out
        assert (
            np.mean(
                [
                    predicted[doc_id] == labels[doc_id]
                    for doc_id in held_out & labels.keys()
                ]
            )
            >= 0.97
        )


def test_shards_contain_each_document_once(columns, docs):
    encoded_texts = [doc["text"].encode() for doc in docs]
    expected = [
        (len(text) + 1, zlib.crc32(text), "rows", None) for text in encoded_texts
    ]
    assert (
        columns(queries.shuffled_shards, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert set(columns(queries.shuffled_shards, "slot", "shard")) == {
        divmod(row, 16) for row in range(len(docs))
    }


def test_shard_files_match_listing_and_contain_full_documents(spark, folder, docs):
    listing_df = queries.shuffled_shards(spark, str(folder))
    files = [unquote(urlparse(file).path) for file in listing_df.inputFiles()]
    stored = pq.read_table(files, partitioning="hive").sort_by("doc_id")
    key_cols = ["doc_id", "shard", "slot"]
    assert (
        stored.select(key_cols).to_pylist()
        == listing_df.select(key_cols).toArrow().sort_by("doc_id").to_pylist()
    )
    assert stored.drop_columns(["shard", "slot"]).to_pylist() == docs


def test_source_mix_approximates_target_sizes(columns, docs):
    word_counts = [len(doc["text"].encode().split()) for doc in docs]
    sizes = Counter()
    sampled_sizes = Counter()
    for doc, size in zip(docs, word_counts, strict=True):
        sizes[doc["source"]] += size
    weights, targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while len(targets) < len(sizes):
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights[name] for name in sizes.keys() - targets
        )
        quotas = {name: scale * weights[name] for name in sizes.keys() - targets}
        targets |= {
            name: 2 * sizes[name] for name in quotas if quotas[name] > 2 * sizes[name]
        } or quotas

    for row, size in zip(
        columns(queries.source_mix, "source", "size", "target", "taken"),
        word_counts,
        strict=True,
    ):
        assert row[1:3] == (size, pytest.approx(targets[row[0]]))
        assert row[3] in (0, size, 2 * size)
        sampled_sizes[row[0]] += row[3]
    assert sampled_sizes == pytest.approx(targets, abs=max(word_counts) / 2)


def test_detects_all_license_notices_without_false_positives(columns, docs):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        ([name for name, notice in notices.items() if notice in doc["text"]],)
        for doc in docs
    ]
    assert columns(queries.license_notices, "licenses") == expected
