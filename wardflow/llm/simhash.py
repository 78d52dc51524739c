"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Candidates are generated using the pigeonring principle (Qin and Xiao, 2018). Split the 64 bits into a
ring of m = d + 1 segments. If two fingerprints differ in at most d bits, some segment starts a chain whose
first l segments differ in at most l * d / m bits, for every l. That segment must match exactly and the
next can differ in at most one bit, which defines the shuffle keys. Longer chains prune the candidates
in each bucket before the full distance is computed. There are no false negatives.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardflow.llm.frames import column, unused_column_name
from wardflow.llm.tiles import UnionFind, TileBatch, map_tiles, with_components
from wardflow.llm.workers import map_text_batches
from wardflow.operators.joins import join_lookup
from wardflow.sources.scratch import pin

_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Settings for near-duplicate detection. The last two fields affect only performance.

    key_parts: number of parts a chain's second segment is split into; each key omits one. More parts
        produce more but longer keys, and therefore smaller buckets. Increased as needed for the corpus size.
    block_rows: approximate block size for comparisons. Larger buckets are split into blocks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    key_parts: int = 2
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < _FINGERPRINT_BITS
            or min(self.shingle_words, self.key_parts, self.block_rows) < 1
        ):
            raise ValueError(
                f"max_distance must be from 0 to 63, and all sizes at least 1: {self}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in more than half of the text's XXH64 shingle hashes."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, start, None) for start in range(shingle_size)),
                strict=False,
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8), bitorder="little")
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
        majority_bits = np.packbits(
            2 * bit_counts > len(words) - shingle_size + 1, bitorder="little"
        )
        return int.from_bytes(majority_bits.tobytes(), "little", signed=True)

    def segments(self) -> list[np.ndarray]:
        return np.array_split(np.arange(_FINGERPRINT_BITS), self.max_distance + 1)

    def sized_for(self, num_fingerprints: int) -> "SimHash":
        """Return a copy with keys lengthened until the average bucket fits in half a block, or as far as possible."""
        segment_bits = _FINGERPRINT_BITS / (self.max_distance + 1)
        num_parts = self.key_parts
        while (
            num_parts < segment_bits
            and num_fingerprints / 2 ** (2 * segment_bits - segment_bits / num_parts)
            > self.block_rows / 2
        ):
            num_parts += 1
        return replace(self, key_parts=num_parts)

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the chain's start segment and the mask of bits that must match, for each bucket key."""
        ring = self.segments()
        return [
            (
                start,
                _build_bitmask(segment)
                | _build_bitmask(next_segment) & ~_build_bitmask(excluded_bits),
            )
            for start, (segment, next_segment) in enumerate(
                zip(ring, ring[1:] + ring[:1], strict=True)
            )
            for excluded_bits in np.array_split(
                next_segment, min(self.key_parts, len(next_segment))
            )
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, distance threshold) for each chain length from two to the full ring."""
        masks = np.array([_build_bitmask(segment) for segment in self.segments()]).view(
            np.uint64
        )
        chain_masks = np.bitwise_or.accumulate(
            [np.roll(masks, -step) for step in range(len(masks))]
        )
        lengths = range(min(2, len(masks)), len(masks) + 1)
        return [
            (chain_masks[length - 1], length * self.max_distance // len(masks))
            for length in lengths
        ]


def group_by_simhash(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (a long) and ``component_id`` (the smallest id in its group).

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle. Null or blank texts get fingerprint 0, which is matched like any other.
    Rows with null ids are also matched; a group with only null ids has a null ``component_id``. Other
    columns are ignored. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    components_df = _assign_components(docs, simhash, id_column, text_column)
    return components_df.select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, with its columns unchanged.

    The row with the smallest id is kept, or a row with a null id if the group has only null ids.
    Ties are broken by text in ascending order.
    """
    components_df = pin(
        _assign_components(docs, simhash, id_column, text_column).withColumn(
            "first", F.expr("id <=> component_id")
        )
    )
    id_stats_df = components_df.groupBy("id").agg(
        F.count("*").alias("rows"), F.every("first").alias("first")
    )
    flagged_ids_df = pin(id_stats_df.filter("rows > 1 OR NOT first"))
    id_expr = F.col("id").alias(id_column)
    deduplicated_df = join_lookup(
        docs, flagged_ids_df.select(id_expr), [id_column], "left_anti"
    )
    duplicate_ids_df = flagged_ids_df.filter("rows > 1").select(id_expr)
    if duplicate_ids_df.isEmpty():
        return deduplicated_df

    # A duplicate id does not identify the row to keep, so add the fingerprint to the join key for these rows.
    node_column = unused_column_name(docs, "node")
    component_column = unused_column_name(docs, "component")
    ambiguous_df = _with_fingerprint(
        join_lookup(docs, duplicate_ids_df, [id_column], "left_semi"),
        simhash,
        text_column,
        node_column,
    )
    canonical_df = components_df.filter("first").select(
        id_expr,
        F.col("node").alias(node_column),
        F.col("component").alias(component_column),
    )
    row_number = F.row_number().over(
        Window.partitionBy(component_column).orderBy(column(text_column))
    )
    ranked_df = join_lookup(
        ambiguous_df, canonical_df.distinct(), [id_column, node_column], "inner"
    ).withColumn(node_column, row_number)
    return deduplicated_df.union(
        ranked_df.filter(F.col(node_column) == 1).drop(node_column, component_column)
    )


def _assign_components(
    docs: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> DataFrame:
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    fingerprints_df = pin(
        _with_fingerprint(texts_df, simhash, "text", "node").drop("text")
    )
    nodes_df = pin(
        fingerprints_df.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )

    bucket_keys = [
        F.struct(
            F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)).alias("group"),
            F.lit(start).alias("start"),
        )
        for start, mask in simhash.sized_for(nodes_df.count()).key_masks()
    ]
    members_df = nodes_df.select("node", F.inline(F.array(*bucket_keys)))
    edges_df = map_tiles(
        members_df,
        simhash.block_rows,
        partial(_find_spanning_edges, simhash.chains()),
        "a long, b long",
    )

    duplicates_df = (
        with_components(nodes_df, edges_df)
        .filter("linked OR copies > 1")
        .select("node", "component", "component_id")
    )
    singleton_defaults = {
        "component": F.coalesce("component", "node"),
        "component_id": F.coalesce("component_id", "id"),
    }
    return join_lookup(fingerprints_df, duplicates_df, ["node"]).withColumns(
        singleton_defaults
    )


def _with_fingerprint(
    docs: DataFrame, simhash: SimHash, text_column: str, output_column: str
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(simhash.fingerprint, texts.cast(pa.binary()).to_pylist()),
                pa.int64(),
            )
        ]

    return map_text_batches(
        docs, text_column, f"{output_column} long", compute_fingerprints
    )


def _find_spanning_edges(
    chains: list[tuple[np.ndarray, int]], tiles: TileBatch
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over matching fingerprints.

    Each iteration compares every row with its next candidate, which vectorizes the work across many small buckets.
    """
    nodes = tiles["node"]
    start_segments = tiles["start"]
    forest = UnionFind(len(tiles.rows))
    left = np.arange(len(nodes))
    right = tiles.first_partner
    while (is_active := right < tiles.end[left]).any():
        left, right = left[is_active], right[is_active]
        diff_bits = (nodes[left] ^ nodes[right]).view(np.uint64)
        candidates = np.arange(len(left))
        for masks, threshold in chains:
            candidates = candidates[
                np.bitwise_count(
                    diff_bits[candidates] & masks[start_segments[left[candidates]]]
                )
                <= threshold
            ]
        forest.link(left[candidates], right[candidates])
        right = right + 1
    is_non_root = nodes != nodes[forest.roots]
    return pa.record_batch(
        {"a": nodes[is_non_root], "b": nodes[forest.roots[is_non_root]]}
    )


def _build_bitmask(bit_positions: np.ndarray) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bit_positions))
