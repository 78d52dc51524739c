"""Byte-pair encoding and decoding with a given vocabulary and list of merges."""

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import column
from wardflow.llm.tokenizer_files import parse_tokenizer, with_word_cache
from wardflow.llm.workers import prepare_workers, map_text_batches

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

# Both limits are needed to bound the piece cache's memory, since a text without spaces can be a single piece.
_PIECE_CACHE_SIZE = 2**16
_MAX_CACHED_PIECE_LENGTH = 32


def bpe_encode(
    df: DataFrame, tokenizer_file: str, text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Encode each full text into ``token_ids`` and, if ``decode`` is set, add the round-tripped ``decoded`` text.

    No special tokens are added, but those already in the text map to their ids. Null or empty text has
    no ids and decodes to an empty string. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. Existing columns with the same names are replaced.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        BpeCodec(Path(tokenizer_file).read_text("utf-8"))
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if decode else [ids]

    output_schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return map_text_batches(df, text_column, output_schema, encode_batch)


def bpe_decode(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, and add or replace the ``decoded`` column.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to null.
    """
    prepare_workers(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        BpeCodec(Path(tokenizer_file).read_text("utf-8"))
    )

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return df.withColumn(
        "decoded", decode_udf(column(ids_column).cast("array<bigint>"))
    )


class MergeRules:
    """BPE merge rules ``(left, right, result)`` in rank order, over symbol ids in ``range(vocab_size)``."""

    def __init__(self, rules: Iterable[tuple[int, int, int]], vocab_size: int) -> None:
        self._results = []
        priorities = defaultdict(dict)
        no_rules = {}
        for rank, (left, right, result) in enumerate(rules):
            priorities[left][right] = rank << _POSITION_BITS
            self._results.append(result)
        self._priorities = [
            priorities.get(symbol, no_rules) for symbol in range(vocab_size)
        ]

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, by lowest rank and then leftmost position, until no rule applies.

        The symbols form a doubly linked list, and a heap holds the candidate merges, each with its rank
        and position packed into one integer. Each position tracks its latest heap entry, and stale
        entries are skipped when popped. A word of n symbols takes O(n log n) time.
        """
        priorities = self._priorities
        results = self._results
        length = len(symbols)
        # The trailing None is a sentinel for both ends of the list. Symbols consumed by a merge also become None.
        tokens = [*symbols, None]
        latest_entries = [None] * length
        heap = []
        prev_positions = list(range(-1, length))
        next_positions = list(range(1, length + 1))
        for left in range(length - 1):
            if (priority := priorities[tokens[left]].get(tokens[left + 1])) is not None:
                latest_entries[left] = entry = priority + left
                heap.append(entry)
        heapify(heap)

        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if latest_entries[left] != entry:
                continue
            prev_pos = prev_positions[left]
            right = next_positions[left]
            merged = tokens[left] = results[entry >> _POSITION_BITS]
            tokens[right] = latest_entries[prev_pos] = latest_entries[left] = (
                latest_entries[right]
            ) = None
            next_pos = next_positions[left] = next_positions[right]
            prev_positions[next_pos] = left
            if (
                prev_pos >= 0
                and (priority := priorities[tokens[prev_pos]].get(merged)) is not None
            ):
                latest_entries[prev_pos] = entry = priority + prev_pos
                heappush(heap, entry)
            if (priority := priorities[merged].get(tokens[next_pos])) is not None:
                latest_entries[left] = entry = priority + left
                heappush(heap, entry)
        return [symbol for symbol in tokens if symbol is not None]


class BpeCodec:
    """Encodes and decodes batches using a tokenizer's JSON definition. Lookup tables are built lazily."""

    def __init__(self, tokenizer_json: str) -> None:
        _require_plain_bpe(json.loads(tokenizer_json))
        self._definition = tokenizer_json

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.ListArray]:
        encoder = _Encoder(self._definition)
        return with_word_cache(encoder.tokenizer, encoder)

    @cached_property
    def decode(self) -> Callable[[pa.ListArray], pa.Array]:
        return _Decoder(json.loads(self._definition))


class _Encoder:
    """Normalises and pre-tokenizes texts as the tokenizer file specifies, then applies BPE merges to each piece."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        # The library only normalises and pre-tokenizes, so avoid loading a second copy of the vocabulary and merges.
        self.tokenizer = parse_tokenizer(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        self._cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_token_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_at_special = re.compile(
            f"({special_token_pattern or '(?!)'})"
        ).split

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeRules(
            ((vocab[left], vocab[right], vocab[left + right]) for left, right in pairs),
            max(vocab.values()) + 1,
        )
        self._ids_of_piece = partial(self._merged, vocab, merges, word_suffix)
        self._remembered_ids = lru_cache(_PIECE_CACHE_SIZE)(self._ids_of_piece)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for text in texts.to_pylist():
            ids.fromlist(self._ids_of(text))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _ids_of(self, text: str) -> list[int]:
        ids = []
        for segment in self._split_at_special(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            for piece, _ in self._cut(self._normalize(segment)):
                ids += (
                    self._remembered_ids(piece)
                    if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                    else self._ids_of_piece(piece)
                )
        return ids

    @staticmethod
    def _merged(
        ids: Mapping[str, int], merges: MergeRules, word_suffix: str, piece: str
    ) -> tuple[int, ...]:
        symbols = map(ids.get, [*piece[:-1], piece[-1] + word_suffix])
        return tuple(merges.apply([symbol for symbol in symbols if symbol is not None]))


class _Decoder:
    """Decodes ids by concatenating token bytes, or by joining tokens with spaces if no decoder is configured."""

    def __init__(self, config: dict) -> None:
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_level = config["decoder"] is not None
        char_to_byte = _build_char_to_byte_map() if self._byte_level else {}
        token_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        self._strings = pa.array(token_bytes, pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._strings))
        )
        tokens = self._strings.take(pc.if_else(in_range, ids.values, None))
        offsets = ids.offsets.to_numpy()
        offsets = offsets - pc.indices_nonzero(
            tokens.is_null()
        ).to_numpy().searchsorted(offsets)
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null(), mask=ids.is_null()
        )
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [None if raw is None else raw.decode(errors="replace") for raw in joined],
            pa.string(),
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes keep their code point; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or not config["pre_tokenizer"]
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(
            "the tokenizer must be BPE with a pre-tokenizer, and with a byte-level decoder or none"
        )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
