"""Train a text quality classifier on labelled documents, and use it to score and filter training data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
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

QUALITY_THRESHOLD = 0.7

# Preserve case and punctuation: all-caps text and runs of symbols signal low quality, as do repeated words.
_SUBWORD_FEATURIZER = SubwordFeaturizer(shortest=1, longest=3, mark_repeats=True)


@dataclass(frozen=True)
class QualityModel:
    """Scores text from 0 to 1. Without a classifier (no training examples), any text containing a word scores 1."""

    classifier: SubwordClassifier | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.classifier is None:
            return (np.diff(_SUBWORD_FEATURIZER.words(texts).bounds) > 0).astype(float)
        logits, word_counts = self.classifier.logits(texts)
        return np.where(word_counts > 0, softmax(logits)[:, 1], 0.0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on a sample of the documents labelled 1 (good) or 0 (bad), limited in size by ``config``.

    Other labels, null ids and null texts are ignored. Rows are deduplicated, and a document with both labels
    is used for both classes. If an id has several texts, the lexicographically smallest is used.
    Labels are sampled and broadcast before the join to avoid shuffling the texts.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).cast("string").alias("text")
    )
    label_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    label_df = label_df.filter("label IN (0, 1)").join(
        texts.select("id"), "id", "left_semi"
    )
    sampled_labels = F.broadcast(bounded_sample(label_df, config.max_rows, config.seed))
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    examples, classes = collect_examples(sample, config.max_bytes, config.seed)
    return QualityModel(
        fit_classifier(examples, classes, 2, _SUBWORD_FEATURIZER, config)
        if examples
        else None
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that the full text is high quality, based on text alone.

    Text that is null or has no words scores 0. Identical texts get the same score, and no rows are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        docs,
        text_column,
        f"{name} double",
        lambda texts: [pa.array(broadcast_model.value.scores(texts))],
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_column = unused_column_name(docs, "score")
    return (
        score_quality(docs, model, text_column, score_column)
        .filter(F.col(score_column) >= min_score)
        .drop(score_column)
    )
