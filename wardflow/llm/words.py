"""Split batches of texts into words so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\v\f\r"
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[sequence[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words, skipping empty strings."""
        split = pc.ascii_split_whitespace(texts)
        encoded = split.values.dictionary_encode()
        indices = encoded.indices.to_numpy()
        offsets = split.offsets.to_numpy()
        blanks = np.flatnonzero(indices == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(indices, blanks),
            offsets - np.searchsorted(blanks, offsets),
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word in ``sequence``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordTokenCache:
    """Cache token ids per word, for a tokenizer that drops whitespace and encodes each word independently.

    Only cache misses are passed to ``encode``. The cache holds the first ``capacity_bytes`` of words
    and ids without eviction, which covers the frequent words in natural-language text.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity_bytes: int = 48 * 2**20,
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        token_ids = self._ids_of(words.distinct).take(words.sequence)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.bounds), token_ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode(new_words)
        if (
            self._words.nbytes + self._ids.nbytes + new_words.nbytes + new_ids.nbytes
            <= self._capacity_bytes
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
