"""Utilities for tokenizers stored in the ``tokenizers`` library's JSON format."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm.words import WHITESPACE, WordTokenCache


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def parse_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace is only a delimiter, so that encoding word by word gives the same token ids."""
    added_token_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or set(added_token_text) & set(WHITESPACE):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probe_words = ["", "a", "b", "", "1", "2", ".", ",", ""]
    expected_tokens = [token for word in probe_words for token in pre_tokenize(word)]
    return all(
        pre_tokenize(separator.join(probe_words)) == expected_tokens
        for separator in WHITESPACE
    )


def with_word_cache(
    tokenizer: Tokenizer, encode: Callable[[pa.Array], pa.ListArray]
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap ``encode`` in a per-word cache if the tokenizer allows it without changing the output."""
    return WordTokenCache(encode) if drops_whitespace(tokenizer) else encode
