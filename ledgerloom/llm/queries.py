"""Ready-to-run corpus queries. Each takes a session and a folder of tables, and processes every row in full."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import ByteBpe, round_trip_texts
from ledgerloom.llm.context_mixing import train_bit_predictors, score_bits
from ledgerloom.llm.corpus import in_fold, read_table, text_bytes
from ledgerloom.llm.decontamination import contamination_report
from ledgerloom.llm.language_id import identify_languages, train_language_profiles
from ledgerloom.llm.near_duplicates import cluster_near_duplicates
from ledgerloom.llm.recompression import remove_repeated_passages
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from ledgerloom.llm.top_k import quantize, top_k_inner_products
from ledgerloom.llm.toxicity import train_toxicity_model, score_toxicity
from ledgerloom.llm.unigrams import train_unigram_model, score_unigrams

RANK_FILE = "byte_bpe_50k.tiktoken"


def default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding one of five folds of labels out of training."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under unigram and context-mixing models trained on six of seven folds."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(2, 7)
    unigrams = train_unigram_model(docs.filter(~held_out))
    predictors = train_bit_predictors(docs.filter(~held_out))
    return score_unigrams(score_bits(docs, predictors), unigrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "unigrams.n_tokens",
        "unigrams.n_known",
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigrams.log10_prob").alias("base_score"),
        F.col("compression.log10_prob").alias("score"),
        "compression.bits_per_byte",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard, with a limit of 64 MiB of text per shard."""
    return assign_shards(_read_texts(spark, folder)).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        F.col("shard.id").alias("shard_id"),
        F.substr(F.bin("shard.id"), F.lit(2)).alias("hash_prefix"),
        F.col("shard.depth").alias("local_depth"),
        F.col("shard.n_docs").alias("shard_docs"),
        F.col("shard.n_bytes").alias("shard_bytes"),
        "shard.overflows",
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return round_trip_texts(
        _read_texts(spark, folder), default_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of the remaining words."""
    kept_words = F.trim(
        F.regexp_replace("deduplicated.text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, folder), window=13).select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        F.sha2(kept_words, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match ten-word windows of benchmark items, and which items match."""
    report = contamination_report(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark"), window=10
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten inner-product neighbours of every hundredth embedding, quantized in steps of 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its language spans, holding one of five folds out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.spans").alias("n_spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings with an earlier occurrence; return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, folder), min_length=100).select(
        "doc_id",
        "deduplicated.n_bytes",
        "deduplicated.n_removed",
        F.size("deduplicated.spans").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a minimum similarity of 0.8."""
    return cluster_near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", "duplicates.*"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
