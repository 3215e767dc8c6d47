"""Detect benchmark contamination in a training corpus using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import (
    document_order,
    join_lookup,
    store,
    text_bytes,
    unique_column_name,
)
from ledgerloom.llm.positional_index import PositionalIndex, with_terms

DEFAULT_WINDOW = 10


def benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    slop: int = 0,
) -> DataFrame:
    """Return benchmark n-gram matches as ``doc_id, text_hash, item_id`` and the word offsets ``start, end``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each n-gram is ``window`` consecutive words of an item,
    or the whole item if it is shorter. Items without words match nothing. A match may contain up to ``slop``
    intervening words.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = with_terms(benchmark.select("item_id", "text").distinct()).filter(
        F.size("terms") > 0
    )
    ngram_starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1))
    )
    distinct_ngrams = F.array_distinct(
        F.transform(ngram_starts, lambda start: F.slice("terms", start, window))
    )
    ngrams = items.select("item_id", F.explode(distinct_ngrams).alias("terms"))
    ngrams = store(ngrams.withColumn("phrase_id", F.monotonically_increasing_id()))
    return (
        index.search(ngrams, slop)
        .join(ngrams.drop("terms"), "phrase_id")
        .drop("phrase_id")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW, slop: int = 0
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched word count ``n_hit`` and matching ``item_ids``.

    Null text has zero words. Duplicate rows get identical results, and rows with a shared or null id are evaluated
    on their own text. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``. Other columns
    are ignored.
    """
    index = PositionalIndex.build(docs)
    positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    hits = (
        benchmark_matches(index, benchmark, window, slop)
        .groupBy(document_order().alias("doc"), "text_hash")
        .agg(
            F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    documents = index.documents().withColumn("doc", document_order())
    return documents.join(hits, ["doc", "text_hash"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the remaining rows unchanged."""
    matches = benchmark_matches(PositionalIndex.build(docs), benchmark, window, slop)
    contaminated = store(
        matches.select(document_order().alias("doc"), "text_hash").distinct()
    )
    join_keys = {"doc": document_order(), "text_hash": F.xxhash64(text_bytes())}
    return join_lookup(
        docs, contaminated, join_keys, unique_column_name(docs, "leak"), "left_anti"
    )
