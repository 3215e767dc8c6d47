"""Five-stage training data pipeline that converts raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every stage except
the last preserves the input columns. All stages handle nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import round_trip_texts
from ledgerloom.llm.corpus import read_table, store, text_bytes, unique_column_name
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language_id import identify_languages, train_language_profiles
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.queries import default_tokenizer
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from ledgerloom.operators.frames import temporary_pins
from ledgerloom.session import prepare

# Low enough to retain documents that mix two or three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on ``lang`` and drop documents whose best score is below ``MIN_LANGUAGE_SCORE``.

    This removes documents that have no letters, are mostly in unseen scripts, or mix many languages.
    Scores are relative to the trained languages, so gibberish and unseen languages in a known script usually pass.
    If no document has a ``lang`` label to train on, only documents without letters are dropped.
    """
    prepare(spark)
    profiles = train_language_profiles(docs)
    language_col = unique_column_name(docs, "language")
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, profiles, output=language_col)
    return labelled.filter(F.col(language_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        language_col
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    prepare(spark)
    return drop_near_duplicates(docs)


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte spans from ``text``, update ``n_chars``, and drop documents this empties."""
    prepare(spark)
    dedup_col = unique_column_name(docs, "deduplicated")
    deduped_text = F.col(dedup_col)["text"]
    is_modified = F.col(dedup_col)["n_removed"] > 0
    updates = {"text": deduped_text, "n_chars": F.length(deduped_text)}
    return (
        remove_repeated_bytes(docs, output=dedup_col)
        .filter(~is_modified | (deduped_text != ""))
        .withColumns(
            {
                column: F.when(is_modified, value).otherwise(F.col(column))
                for column, value in updates.items()
            }
        )
        .drop(dedup_col)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to the original text)."""
    prepare(spark)
    tokens_col = unique_column_name(docs, "tokens")
    ids = F.col(tokens_col)["ids"]
    decoded = F.col(tokens_col)["decoded"]
    new_columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "round_trips": decoded == text_bytes(),
    }
    return (
        round_trip_texts(docs, default_tokenizer(), tokens_col)
        .withColumns(new_columns)
        .drop(tokens_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_bytes),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_pins(spark, keep_last=True):
            docs = store(stage(spark, docs, sf_dir))
    return docs
