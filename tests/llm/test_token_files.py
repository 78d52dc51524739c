"""Tests for Elias-Fano encoding and token file round trips."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, table
from wardflow.llm.elias_fano import EliasFano
from wardflow.llm.token_files import TokenFile, read_token_files, write_token_files
from wardflow.llm.tokenizer_files import tokenizer_path


def sort_by_checksum(texts: list[str]) -> list[str]:
    return sorted(texts, key=lambda text: zlib.crc32(text.encode()))


# Listed in the expected storage order.
ROWS = [
    (None, None),
    (None, "no id"),
    (-(2**63), "lowest id"),
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, text) for text in sort_by_checksum(["one id", "one id", "three rows"])],
    (2**63 - 1, "highest id"),
]


def expected_rows(
    tokenizer_name: str, end_id: int, rows: list[tuple] = ROWS
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids, strict=False)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space 10%"
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, id string, start int",
        [(*row, "other", 1) for row in reversed(ROWS)],
    )
    write_token_files(
        docs, str(output_dir), tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return output_dir


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 300), min_size=130)
)
def test_elias_fano_round_trip_supports_random_access(numbers):
    encoded = EliasFano.from_bytes(EliasFano.of(sorted(numbers)).to_bytes())
    assert encoded.at(np.arange(len(numbers))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )


def test_elias_fano_uses_about_log_gap_plus_two_bits_per_boundary():
    boundaries = np.random.default_rng(1).integers(1, 2000, 50_000).cumsum()
    boundaries[30_000:] += 10**7
    encoded = EliasFano.of(boundaries)
    assert (
        len(encoded.to_bytes()) * 8 / len(boundaries)
        < math.log2(boundaries[-1] / len(boundaries)) + 2.6
    )
    assert np.array_equal(encoded.at(np.arange(len(boundaries))), boundaries)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        encoded.at([len(boundaries)])


def test_round_trip_orders_by_id_and_ignores_partial_file_from_failed_task(
    spark, folder
):
    (folder / "000000-0000-lost.tokens").write_bytes(b"cut off")
    assert collect_sorted_rows(read_token_files(spark, str(folder))) == expected_rows(
        "word_bpe_49k.json", 2
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(b"cut off"))


@pytest.mark.parametrize(("first", "last"), [(3, 50), (20, 30)])
def test_reads_doc_id_range_as_packed_bytes(spark, folder, first, last):
    expected = [
        row
        for row in expected_rows("word_bpe_49k.json", 2)
        if row[0] is not None and first <= row[0] <= last
    ]
    packed = [(*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected]
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(folder), (first, last), packed=True)
        )
        == packed
    )


def test_file_starts_with_raw_token_id_array(spark, folder):
    files = collect_sorted_rows(
        spark.read.parquet(f"{folder}/manifest"), "start", "file", "tokens"
    )
    stored = np.concatenate(
        [
            np.memmap(folder / name, "<u2", "r", shape=num_tokens)
            for _, name, num_tokens in files
        ]
    )
    assert stored.tolist() == [
        token for row in expected_rows("word_bpe_49k.json", 2) for token in row[3]
    ]


def test_round_trip_with_multiple_files_and_token_ids_over_16_bits(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    configure("spark.sql.shuffle.partitions", 3)
    docs = table(spark, TEXT_SCHEMA, ROWS)
    tokenizer_name = "byte_bpe_50k.json"
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_path(tokenizer_name),
        end_id=70_000,
        tokens_per_file=10,
    )
    assert len(list(tmp_path.glob("*.tokens"))) >= 3
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        tokenizer_name, 70_000
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_tasks(spark, configure, tmp_path, doc_id):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (doc_id, text) for text in sort_by_checksum([f"text {i}" for i in range(800)])
    ]
    tokenizer_name = "word_bpe_49k.json"
    write_token_files(
        table(spark, TEXT_SCHEMA, rows[::-1]),
        str(tmp_path),
        tokenizer_path(tokenizer_name),
        end_id=2,
    )
    assert max(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/manifest"), "documents")
    ) <= (200,)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        tokenizer_name, 2, rows
    )


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    args = (
        table(spark, TEXT_SCHEMA, []),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
