"""Predefined jobs over a corpus folder containing the Parquet tables ``documents``, ``labels`` and ``embeddings``.

Each job takes a SparkSession and the folder path, and applies one operator to an entire table.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.bpe import bpe_encode
from wardflow.llm.embedding_dedup import group_similar_embeddings
from wardflow.llm.language import LanguageModel, fit_language_model, identify_languages
from wardflow.llm.licenses import scan_licenses
from wardflow.llm.mixing import (
    Budget,
    MixResult,
    assign_cyclic_weights,
    mix_sources,
    prose_quality,
    word_count,
)
from wardflow.llm.pivot_search import build_pivot_index, search_top_k
from wardflow.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from wardflow.llm.sharding import shuffle_into_shards, write_shards
from wardflow.llm.simhash import SimHash, group_by_simhash
from wardflow.llm.token_files import read_token_files, write_token_files
from wardflow.llm.tokenizer_files import tokenizer_path
from wardflow.llm.vectors import quantise
from wardflow.sources.scratch import new_folder, pin

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=4, max_distance=4, seed=42)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = Budget(times_corpus=1.5, max_epochs=2)
NUM_SHARDS = 16


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe_encode(
        _read_table(spark, folder, "documents"),
        tokenizer_path(TOKENIZER_FILENAME),
        decode=True,
    )
    return encoded.select("doc_id", *token_digests())


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and flag the first of each group to keep."""
    return group_similar_embeddings(
        _read_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the 25% holdout set."""
    scored = score_quality(
        _read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the first document in its near-duplicate group."""
    grouped = group_by_simhash(
        _read_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMHASH
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shuffled shards, read them back, and return each document's shard, slot, size and checksum.

    Shards are balanced by row count rather than assigned by key, so ``grown_shard`` is null.
    """
    sharded = shuffle_into_shards(_read_table(spark, folder, "documents"), NUM_SHARDS)
    output_dir = new_folder(spark, "shards")
    write_shards(sharded, output_dir)
    stored = spark.read.schema(sharded.schema).parquet(output_dir)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metrics = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    manifest = stored.select(
        "doc_id", *metrics, F.lit("rows").alias("law"), "shard", "slot"
    )
    return manifest.withColumn("grown_shard", F.lit(None).cast("int"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        _read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT,
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantising to steps of 1/256."""
    vectors = _read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    return search_top_k(
        build_pivot_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document declares, along with the matched notices."""
    scanned = scan_licenses(_read_table(spark, folder, "documents"))
    first_license = F.get("notices", 0).getField("license").alias("license")
    return scanned.select(
        "doc_id",
        first_license,
        F.size("notices").alias("n_notices"),
        "licenses",
        "notices",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the mix."""
    metrics = word_count(F.col("text")).alias("size"), prose_quality(
        F.col("text")
    ).alias("quality")
    with_metrics = pin(
        _read_table(spark, folder, "documents").select("doc_id", "source", *metrics)
    )
    decisions = build_default_mix(
        with_metrics, F.col("size"), F.col("quality")
    ).decisions()
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% holdout set."""
    predictions = identify_languages(
        _read_table(spark, folder, "documents"), train_language_model(spark, folder)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    return fit_language_model(
        _read_table(spark, folder, "documents").filter(~_is_held_out())
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    return fit_quality_model(
        _read_table(spark, folder, "documents"),
        _read_table(spark, folder, "labels").filter(~_is_held_out()),
    )


def build_default_mix(docs: DataFrame, size: Column, quality: Column) -> MixResult:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, size, quality
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` (in decimal) and ``decoded``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def statement(name: str) -> str:
    """Load the DuckDB reference SQL that computes a result by brute force over views of the corpus tables."""
    return (files(__package__) / f"{name}.sql").read_text()


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
