"""Identify the language of each text with a calibrated score, and reject low-confidence predictions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import column, unused_column_name
from wardflow.llm.sampling import bounded_sample, collect_examples
from wardflow.llm.subwords import (
    SubwordClassifier,
    SubwordFeaturizer,
    TrainingConfig,
    fit_classifier,
    softmax,
)
from wardflow.llm.workers import map_text_batches

UNDETERMINED = "und"

_SUBWORD_FEATURIZER = SubwordFeaturizer(shortest=1, longest=4, fold_case=True)
_CALIBRATION_STRIDE = 5
_EXCERPT_WORD_COUNTS = (1, 2, 4, 8, 16, 32)
_MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling that lowers confidence for short texts, plus the rejection threshold.

    The logits of a text of n words are multiplied by ``sharpness * n / (n + half_trust_words)``.
    """

    sharpness: float = 1.0
    half_trust_words: float = 0.0
    threshold: float = _MIN_THRESHOLD

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        length_weights = word_counts / np.maximum(
            1, word_counts + self.half_trust_words
        )
        return softmax(logits * (self.sharpness * length_weights)[:, None])

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        word_counts: np.ndarray,
        labels: np.ndarray,
        max_reject_rate: float,
    ) -> "Calibration":
        """Grid-search the scaling by log loss, and set the threshold to reject ``max_reject_rate`` of correct predictions.

        Predictions with a probability below 0.5 are always rejected.
        """

        def log_loss(candidate: Calibration) -> float:
            return -np.log(
                candidate.probabilities(logits, word_counts)[
                    np.arange(len(labels)), labels
                ]
                + 1e-9
            ).mean()

        grid = product(
            np.geomspace(0.25, 4, 17).tolist(), (0.0, 0.5, 1.0, 2.0, 4.0, 8.0)
        )
        best_scaling = min((cls(*params) for params in grid), key=log_loss)
        correct_scores = best_scaling.probabilities(logits, word_counts).max(axis=1)[
            logits.argmax(axis=1) == labels
        ]
        threshold = (
            float(np.quantile(correct_scores, max_reject_rate))
            if len(correct_scores) * max_reject_rate >= 1
            else 0.0
        )
        return replace(best_scaling, threshold=max(_MIN_THRESHOLD, threshold))


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    classifier: SubwordClassifier | None
    calibration: Calibration

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the predicted language, score and rejection flag for each text."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.classifier is not None:
            probabilities = self.calibration.probabilities(
                *self.classifier.logits(texts)
            )[has_letter]
            class_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        rejected = ~has_letter | (scores < self.calibration.threshold)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            pa.array(scores),
            pa.array(rejected),
        )


def fit_language_model(
    df: DataFrame,
    config: TrainingConfig = TrainingConfig(
        max_rows=2000, steps=8000, learning_rate=0.3
    ),
    max_reject_rate: float = 0.002,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on a stratified sample, bounded by ``config``, with an equal quota per language.

    Rows without a text or language are skipped, and duplicates count once. Every fifth example of a language
    is held out for calibration; ``max_reject_rate`` is the fraction of correct predictions that may be
    rejected. Full texts are rarely ambiguous, so both splits are augmented with a short excerpt of each text.
    """
    columns = column(text_column).cast("string").alias("text"), column(
        language_column
    ).cast("string").alias("label")
    labelled_df = df.select(*columns).filter("label IS NOT NULL")
    sample_df = bounded_sample(
        labelled_df, config.max_rows, config.seed, stratum=F.col("label")
    )
    texts, labels = collect_examples(sample_df, config.max_bytes, config.seed)
    if not texts:
        return LanguageModel([], None, Calibration(threshold=0.0))

    languages = sorted(set(labels))
    class_ids = np.array([languages.index(label) for label in labels])
    is_holdout = np.zeros(len(labels), bool)
    for class_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(class_ids == class_id)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    rng = np.random.default_rng(config.seed)
    texts = np.array(texts + [_sample_excerpt(text, rng) for text in texts], object)
    class_ids = np.tile(class_ids, 2)
    is_holdout = np.tile(is_holdout, 2)

    classifier = fit_classifier(
        texts[~is_holdout],
        class_ids[~is_holdout],
        len(languages),
        _SUBWORD_FEATURIZER,
        config,
    )
    if not is_holdout.any():
        return LanguageModel(languages, classifier, Calibration())
    logits, word_counts = classifier.logits(pa.array(texts[is_holdout], pa.string()))
    return LanguageModel(
        languages,
        classifier,
        Calibration.fit(logits, word_counts, class_ids[is_holdout], max_reject_rate),
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using only the full text.

    Text that is null or has no letters is labelled 'und', scores 0 and is rejected. Other text gets the most
    probable language, with ties broken alphabetically, and is rejected if it scores below the model's threshold.
    A model fitted on no examples predicts 'und' for every text, but rejects only those without letters.
    Identical texts get identical results, and no rows are dropped.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double, rejected boolean"
    return map_text_batches(
        df,
        text_column,
        output_schema,
        lambda texts: broadcast_model.value.predict(texts),
    )


def filter_identified_languages(
    df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` would reject, leaving the columns unchanged."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    flag_column = unused_column_name(df, "rejected")
    flagged_df = map_text_batches(
        df,
        text_column,
        f"{flag_column} boolean",
        lambda texts: broadcast_model.value.predict(texts)[2:],
    )
    return flagged_df.filter(~F.col(flag_column)).drop(flag_column)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    length = rng.choice(_EXCERPT_WORD_COUNTS)
    start = rng.integers(max(1, len(words) - length + 1))
    return " ".join(words[start : start + length])
