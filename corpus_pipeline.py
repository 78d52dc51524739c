"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Both
classifiers are trained on the labelled tables in that directory and applied to every input document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import queries
from wardflow.llm.bpe import bpe_encode
from wardflow.llm.language import filter_identified_languages
from wardflow.llm.mixing import prose_quality, word_count
from wardflow.llm.quality import filter_by_quality
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.llm.tokenizer_files import tokenizer_path
from wardflow.sources.scratch import new_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no confident language prediction."""
    return filter_identified_languages(
        docs, queries.train_language_model(spark, sf_dir)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, which includes null and empty texts."""
    return filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SIMHASH)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times, keeping its id. Null counts as its own source, and null text has size 0."""
    return queries.build_default_mix(
        docs, word_count(F.col("text")), prose_quality(F.col("text"))
    ).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null or empty text), with digests of the ids and the decoded text."""
    encoded_df = bpe_encode(
        docs, tokenizer_path(queries.TOKENIZER_FILENAME), decode=True
    )
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
