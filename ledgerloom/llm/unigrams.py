"""A word-level unigram model with add-one smoothing, used as a baseline for stronger language models.

Tokenization lowercases A to Z, splits on ASCII whitespace and appends one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import hash_combine
from ledgerloom.llm.corpus import (
    batch_udf,
    prepare_for_udf,
    join_lookup,
    map_batches,
    store,
    text_batches,
    text_bytes,
    unique_column_name,
)
from ledgerloom.llm.key_index import KeyIndex, build_key_index
from ledgerloom.llm.strings import Strings, Words, list_array, struct_array

_BYTES_COUNTED = 24 << 20
_LONGEST_COMMON = 64
_LOOKED_UP = "struct<n_words: long, n_known: long, log_counts: double, rare_words: array<binary>>"


@dataclass(frozen=True)
class UnigramModel:
    """Materialized word counts (``word``, ``n``) and training token totals, including end-of-text tokens."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count tokens across all rows, including duplicates. Null text is treated as empty."""
    texts = prepare_for_udf(docs.select(text_bytes().alias("text")))
    counts = store(
        map_batches(texts, _count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_texts, (n_words, n_distinct) = (
        docs.count(),
        counts.agg(F.sum("n"), F.count("*")).first(),
    )
    return UnigramModel(
        counts, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    common_words: int = 200_000,
    output: str = "unigrams",
) -> DataFrame:
    """Replace ``text`` with a struct of ``n_tokens``, ``n_known`` (tokens seen in training) and ``log10_prob``.

    The ``common_words`` most frequent words of up to 64 bytes are broadcast; all others are looked up with a join.
    This keeps frequent words from skewing the join and supports a vocabulary of any size.
    """
    common_counts = (
        model.counts.filter(F.length("word") <= _LONGEST_COMMON)
        .orderBy(F.desc("n"), "word")
        .limit(common_words)
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_word_index(common_counts.toArrow())
    )
    lookup_udf = batch_udf(
        partial(_look_up_common_words, broadcast_index), _LOOKED_UP, movable=True
    )

    row_id_col, common_col, rare_col = (
        unique_column_name(docs, f"{output}_{name}")
        for name in ("row", "common", "rare")
    )
    indexed_docs = (
        prepare_for_udf(docs)
        .withColumn(common_col, lookup_udf(text_bytes()))
        .drop("text")
    )
    indexed_docs = store(
        indexed_docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    rare_totals = (
        indexed_docs.select(
            F.col(row_id_col).alias("row"),
            F.explode(F.col(common_col)["rare_words"]).alias("word"),
        )
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_counts"),
        )
    )
    n_tokens = F.col(common_col)["n_words"] + 1
    n_known, log_counts = (
        F.col(common_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in ("n_known", "log_counts")
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    result = F.struct(
        n_tokens.alias("n_tokens"),
        (n_known + int(model.n_texts > 0)).alias("n_known"),
        (log_counts + math.log10(model.n_texts + 1) - n_tokens * log_total).alias(
            "log10_prob"
        ),
    )
    return (
        join_lookup(indexed_docs, rare_totals, {"row": F.col(row_id_col)}, rare_col)
        .withColumn(output, result)
        .drop(row_id_col, common_col, rare_col)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buffer, n_bytes = [], 0
    for batch in text_batches(batches):
        buffer.append(Words.of(Strings.of(batch["text"]).lower()).to_arrow())
        if (n_bytes := n_bytes + buffer[-1].nbytes) >= _BYTES_COUNTED:
            yield _word_counts(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _word_counts(buffer)


def _word_counts(words: list[pa.Array]) -> dict:
    counts = pa.chunked_array(words).value_counts()
    return {"word": counts.field("values"), "n": counts.field("counts")}


def _word_keys(words: Strings) -> np.ndarray:
    """Return a non-negative hash of each word's length and first ``_LONGEST_COMMON`` bytes."""
    uint64_view = np.ndarray(
        len(words.data) + 1,
        "<u8",
        np.append(words.data, np.zeros(8, np.uint8)),
        strides=1,
    )
    keys = words.lengths.astype(np.uint64)
    active_idx = np.arange(len(words))
    starts = words.offsets[:-1]
    remaining_bytes = words.lengths
    for _ in range(0, _LONGEST_COMMON, 8):
        keys[active_idx] = hash_combine(
            keys[active_idx],
            uint64_view[starts]
            << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64),
        )
        unfinished = np.flatnonzero(remaining_bytes > 8)
        active_idx = active_idx[unfinished]
        starts = starts[unfinished] + 8
        remaining_bytes = remaining_bytes[unfinished] - 8
    return (keys >> 1).view(np.int64)


def _build_word_index(counts: pa.Table) -> tuple[KeyIndex, pa.Array, np.ndarray]:
    """Build an index of word hashes, along with the word and ``log10(count + 1)`` for each index row."""
    words = counts["word"].combine_chunks().cast(pa.large_binary())
    words_by_row = pa.concat_arrays([pa.array([b""], words.type), words])
    return (
        build_key_index(_word_keys(Strings.of(words))),
        words_by_row,
        np.log10(np.append(0, counts["n"].to_numpy()) + 1),
    )


def _look_up_common_words(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index, common_words, log_counts = shared.value
    words = Words.of(Strings.of(texts).lower())
    word_array = words.to_arrow()
    index_rows = index.rows_of(_word_keys(Strings.of(word_array)))
    # A word whose hash collides with a common word's falls back to the join.
    rare_idx = np.flatnonzero(
        pc.not_equal(common_words.take(index_rows), word_array).to_numpy(
            zero_copy_only=False
        )
    )
    index_rows[rare_idx] = 0
    rare_offsets = np.searchsorted(rare_idx, words.offsets)
    return struct_array(
        n_words=words.counts,
        n_known=words.counts - np.diff(rare_offsets),
        log_counts=np.bincount(words.owner, log_counts.take(index_rows), len(texts)),
        rare_words=list_array(rare_offsets, word_array.take(rare_idx)),
    )
