"""Tests for SimHash grouping, using reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.brute_force import find_component_ids, plain_fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_prose, table
from wardflow.llm.simhash import SimHash, drop_near_duplicates, group_by_simhash
from wardflow.operators.joins import BROADCAST_LIMIT_SETTING


def make_near_duplicate_texts() -> list[str | None]:
    """Build a corpus that includes exact duplicates (a third), variants of one text and a chain of small edits."""
    rng = random.Random(1)
    words = generate_prose(rng, words=400).split()
    texts = [" ".join(words[:index] + words[index + 1 :]) for index in range(0, 400, 8)]
    for _ in range(50):
        words[rng.randrange(400)] = generate_prose(rng, words=1)
        texts.append(" ".join(words))
    texts += [
        *[generate_prose(rng) for _ in range(30)],
        *[generate_prose(rng)] * 70,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("simhash", "broadcast_limit"),
    [(SimHash(), 2**20), (SimHash(max_distance=2, key_parts=3, block_rows=4), 0)],
    ids=["defaults", "in blocks and without broadcasts"],
)
def test_groups_match_brute_force(spark, configure, simhash, broadcast_limit):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    texts = make_near_duplicate_texts()
    hashes = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= simhash.max_distance
    ]
    component_ids = find_component_ids(ids, edges)
    assert any(
        (hashes[doc] ^ hashes[root]).bit_count() > simhash.max_distance
        for doc, root in component_ids.items()
    )

    actual = collect_sorted_rows(
        group_by_simhash(table(spark, TEXT_SCHEMA, list(enumerate(texts))), simhash)
    )
    assert [(doc, bits % 2**64, root) for doc, bits, root in actual] == [
        (i, hashes[i], component_ids[i]) for i in ids
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=9), st.integers(0, 8), st.integers(1, 13))
def test_key_and_chain_filters_accept_exactly_the_pairs_within_max_distance(
    bits, max_distance, key_parts
):
    simhash = SimHash(max_distance=max_distance, key_parts=key_parts)
    difference = sum(2**bit for bit in bits)
    starts = {start for start, mask in simhash.key_masks() if not difference & mask}
    for masks, threshold in simhash.chains():
        starts = {
            start
            for start in starts
            if (difference & int(masks[start])).bit_count() <= threshold
        }
    assert bool(starts) == (len(bits) <= max_distance)


def test_key_parts_scale_with_corpus_size():
    assert [
        SimHash().sized_for(count).key_parts for count in (0, 10**8, 10**9, 10**11)
    ] == [2, 2, 3, 13]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    kept = [
        (None, "only without id"),
        (1, "Alpha beta"),
        (2, "repeated row"),
        (3, "own text"),
        (4, None),
        (8, "alone"),
    ]
    dropped = [
        (None, "only without id"),
        (None, "alpha beta"),
        (2, "repeated row"),
        (3, "alpha  BETA"),
        (5, ""),
        (6, " "),
    ]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, _node int, id string",
        [(*row, 7, "extra") for row in dropped + kept],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, 7, "extra") for row in kept
    ]


def test_empty_input_has_no_groups(spark):
    assert group_by_simhash(table(spark, TEXT_SCHEMA, [])).count() == 0


def test_rejects_max_distance_equal_to_fingerprint_width():
    with pytest.raises(ValueError, match="max_distance"):
        SimHash(max_distance=64)
