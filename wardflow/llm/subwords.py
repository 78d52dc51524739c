"""A text classifier that averages learned embeddings of hashed words and character n-grams.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2017.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.words import Words

# Words never contain whitespace, so it is safe to use for the word-boundary and repeated-word markers.
_EDGE, _REPEAT = " ", "\t"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each word has dozens of features, so featurizing a whole text batch at once would multiply memory usage.
_WORD_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts hashed features for each word and its character n-grams of length ``shortest`` to ``longest``.

    fold_case: lowercase the text first.
    mark_repeats: replace any word that equals the previous word with a shared repeat token.
    """

    shortest: int
    longest: int
    fold_case: bool = False
    mark_repeats: bool = False
    bucket_bits: int = 18

    def words(self, texts: pa.Array) -> Words:
        words = Words.of(pc.utf8_lower(texts) if self.fold_case else texts)
        if not self.mark_repeats:
            return words
        is_repeat = np.diff(words.sequence, prepend=-1, append=-1) == 0
        is_repeat[words.bounds] = False
        sequence = np.where(is_repeat[:-1], len(words.distinct), words.sequence)
        return Words(
            pa.concat_arrays([words.distinct, pa.array([_REPEAT])]),
            sequence,
            words.bounds,
        )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every feature in ``words``."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _EDGE * 2
        )[0].as_py()
        lengths = pc.utf8_length(words).to_numpy() + 2
        char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        starts = np.cumsum(lengths) - lengths
        code_points = np.frombuffer(
            (_EDGE + joined + _EDGE).encode("utf-32-le"), np.uint32
        )[: len(char_to_word)]

        positions = (np.arange(len(char_to_word)) - starts[char_to_word]).astype(
            np.uint32
        )
        word_hashes = np.add.reduceat(
            _mix_bits(_mix_bits(code_points) + positions), starts, dtype=np.uint32
        )
        word_indices = [char_to_word[starts]]
        hashes = [word_hashes]
        ngram_hashes = np.zeros(len(char_to_word) + 1, np.uint32)
        for length in range(1, self.longest + 1):
            ngram_hashes = _mix_bits(ngram_hashes[:-1] + code_points[length - 1 :])
            if length >= self.shortest:
                within_word = (
                    char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
                    if length > 1
                    else code_points != ord(_EDGE)
                )
                word_indices.append(char_to_word[: len(ngram_hashes)][within_word])
                hashes.append(ngram_hashes[within_word])
        return (
            np.concatenate(word_indices),
            np.concatenate(hashes) * _HASH_MULTIPLIER >> 32 - self.bucket_bits,
        )

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct feature buckets and their relative frequencies."""
        words = self.words(pa.array([text], pa.string()))
        word_indices, buckets = self.features(words.distinct)
        unique_buckets, inverse_indices = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            inverse_indices,
            np.bincount(words.sequence, minlength=len(words.distinct))[word_indices],
        )
        return unique_buckets[counts > 0], (counts[counts > 0] / counts.sum()).astype(
            np.float32
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier training settings.

    max_rows, max_bytes: size limits for the training sample of untruncated, labelled texts.
    steps: number of single-example SGD updates, capped at ``max_epochs`` passes over the sample.
    """

    max_rows: int = 4000
    max_bytes: int = 24 * 2**20
    dimensions: int = 16
    steps: int = 12_000
    max_epochs: int = 30
    learning_rate: float = 0.5
    seed: int = 1


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. Averaging is linear, so bucket embeddings are stored premultiplied by the output layer."""

    subwords: SubwordFeaturizer
    bucket_logits: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class logits and word count of each text. Texts are not truncated."""
        words = self.subwords.words(texts)
        word_totals = np.empty((len(self.bucket_logits) + 1, len(words.distinct)))
        for start in range(0, len(words.distinct), _WORD_BATCH_SIZE):
            batch = words.distinct.slice(start, _WORD_BATCH_SIZE)
            word_indices, buckets = (
                indices.astype(np.intp) for indices in self.subwords.features(batch)
            )
            logit_sums = [
                np.bincount(word_indices, class_logits[buckets])
                for class_logits in self.bucket_logits
            ]
            word_totals[:, start : start + len(batch)] = [
                *logit_sums,
                np.bincount(word_indices),
            ]

        text_indices = words.text_numbers()
        *sums, feature_counts = (
            np.bincount(text_indices, values[words.sequence], len(texts))
            for values in word_totals
        )
        return np.column_stack(sums) / np.maximum(1, feature_counts)[:, None], np.diff(
            words.bounds
        )


def fit_classifier(
    texts: Sequence[str],
    labels: Sequence[int],
    num_classes: int,
    featurizer: SubwordFeaturizer,
    config: TrainingConfig,
) -> SubwordClassifier:
    """Train the embeddings and output layer with stochastic gradient descent on softmax cross-entropy loss.

    Embeddings start at zero and there is no bias term, so unseen features favour no class. Embedding
    updates are scaled so that the step size of the mean embedding is independent of text length.
    """
    examples = [
        (*featurizer.bag(text), label)
        for text, label in zip(texts, labels, strict=True)
    ]
    examples = [
        (buckets, frequencies, label)
        for buckets, frequencies, label in examples
        if len(buckets)
    ]
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**featurizer.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (num_classes, config.dimensions)
    ).astype(np.float32)

    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.max_epochs)]
    )[: config.steps]
    for step, example_index in enumerate(order):
        buckets, frequencies, label = examples[example_index]
        learning_rate = config.learning_rate * (1 - step / len(order))
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = softmax(output_weights @ mean_embedding)
        error[label] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies,
            error @ output_weights * (learning_rate / (frequencies @ frequencies)),
        )
        output_weights -= np.outer(error, mean_embedding) * (
            learning_rate / config.dimensions / (1 + mean_embedding @ mean_embedding)
        )
    return SubwordClassifier(featurizer, output_weights @ embeddings.T)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 15
