"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: a segment is a batch of whole documents with consecutive word
positions, and it has one postings list per term. Even the most frequent term's postings list is therefore
bounded by the segment size, building the index needs no shuffle, and segments are searched independently.

A term is a run of a to z, digits and non-ASCII characters, after A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)
from ledgerloom.llm.corpus import (
    batch_udf,
    prepare_for_udf,
    map_batches,
    store,
    text_batches,
    text_bytes,
)
from ledgerloom.llm.strings import (
    Strings,
    Words,
    byte_class,
    dictionary_encode,
    list_array,
    list_lengths,
    struct_array,
)
from ledgerloom.operators.frames import union_by_name

TERM_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# A row with a term is a postings list. Each segment also has one row with a null term that lists its documents.
_INDEX_SCHEMA = (
    "segment long, term binary, positions array<int>, "
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_MATCH_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "text_hash", "phrase_id", "start", "end")
    ]
)
_CANDIDATE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized positional index. Documents are keyed by ``doc_id`` and ``text_hash``."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> PositionalIndex:
        """Index all documents into a new ``folder``, or the shared folder by default. Null text has no words."""
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(text_bytes()).alias("text_hash"),
            text_bytes().alias("text"),
        )
        rows = map_batches(prepare_for_udf(texts), _build_inverted_index, _INDEX_SCHEMA)
        if folder is None:
            return cls(store(rows))
        rows.write.parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``doc_id, text_hash, n_words`` for each indexed row."""
        return self.rows.select(F.inline("documents"))

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 16 << 20
    ) -> DataFrame:
        """Return all phrase matches as ``doc_id, text_hash, phrase_id`` and word positions ``start`` and ``end``.

        ``phrases`` has a long ``phrase_id`` and an array of ``terms``. A match contains the terms in order, in
        one document, with at most ``slop`` other words among them. Only the shortest match at each start
        position is returned. Phrases without terms match nothing. Phrases are broadcast in blocks of about
        ``block_bytes`` to limit the size of each broadcast.
        """
        phrases = phrases.where(F.size("terms") > 0).select(
            "phrase_id", F.col("terms").cast("array<binary>")
        )
        phrase_bytes = F.aggregate(
            "terms", F.lit(0), lambda total, term: total + F.length(term) + 8
        )
        n_blocks = math.ceil(
            (phrases.agg(F.sum(phrase_bytes)).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("phrase_id"), n_blocks)
        block_matches = [
            store(self._search_block(phrases.where(block_id == i), slop))
            for i in range(n_blocks)
        ]
        return union_by_name(*block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        block = phrases.toArrow()
        terms = block["terms"].combine_chunks()
        term_ids, vocabulary = dictionary_encode(terms.flatten())
        phrases_bc = spark.sparkContext.broadcast(
            (block["phrase_id"].to_numpy(), list_lengths(terms), term_ids)
        )
        query_terms = spark.createDataFrame(
            pa.table({"term": vocabulary, "term_id": np.arange(len(vocabulary))})
        )
        return (
            self.rows.join(F.broadcast(query_terms), "term", "left")
            .where(F.col("term_id").isNotNull() | F.col("term").isNull())
            .drop("term")
            .groupBy("segment")
            .applyInArrow(
                lambda rows: _search_segment(phrases_bc, slop, rows),
                from_arrow_schema(_MATCH_SCHEMA),
            )
        )


def with_terms(df: DataFrame, output: str = "terms") -> DataFrame:
    """Add a column with the terms of ``text``, using the same tokenizer as the index."""
    return df.withColumn(
        output, batch_udf(_tokenize_to_lists, "array<binary>")(text_bytes())
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(Strings.of(texts).lower(), TERM_BYTES)


def _tokenize_to_lists(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    term_ids, vocabulary = words.encode()
    return list_array(words.offsets, vocabulary.take(term_ids))


def _build_inverted_index(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for segment, batch in enumerate(
        text_batches(batches), TaskContext.get().partitionId() << 32
    ):
        words = _tokenize(batch["text"])
        doc_metadata = struct_array(
            doc_id=batch["doc_id"], text_hash=batch["text_hash"], n_words=words.counts
        )
        documents = list_array(np.array([0, len(doc_metadata)]), doc_metadata)
        yield {
            "segment": [segment],
            "term": [None],
            "positions": [None],
            "documents": documents,
        }

        term_ids, terms = words.encode()
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
        yield {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "positions": list_array(
                lengths_to_offsets(np.bincount(term_ids)), positions
            ),
            "documents": pa.nulls(len(terms), documents.type),
        }


class _Postings:
    """The postings lists of one segment, stored as a single array sorted by term and position."""

    _BEYOND = 1 << 31

    def __init__(self, postings_table: pa.Table, n_terms: int):
        postings_table = postings_table.sort_by("term_id")
        positions = postings_table["positions"].combine_chunks()
        self.frequency = np.zeros(n_terms, np.int64)
        self.frequency[postings_table["term_id"].to_numpy()] = list_lengths(positions)
        self._offsets = lengths_to_offsets(self.frequency)
        self._positions = positions.flatten().to_numpy()
        self._keys = np.append(
            sequence_indices(self.frequency) << 32 | self._positions, n_terms << 32
        )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated postings lists of ``terms``."""
        return self._positions[
            concat_ranges(self._offsets[terms], self.frequency[terms])
        ]

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past the segment if none."""
        next_keys = self._keys[
            np.searchsorted(
                self._keys, terms << 32 | min_positions.clip(0, self._BEYOND)
            )
        ]
        return next_keys - (terms << 32)

    def match(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of (phrase index, start, end) for equal-length phrases given as a matrix of term ids."""
        frequencies = self.frequency[phrases]
        matchable = np.flatnonzero(frequencies.all(axis=1))
        phrases = phrases[matchable]
        frequencies = frequencies[matchable]
        rarest_first = np.argsort(frequencies, axis=1)
        n_candidates = frequencies.min(axis=1)
        for batch in bounded_slices(n_candidates, _CANDIDATE_BATCH_SIZE // (slop + 1)):
            rows = np.arange(batch.start, batch.stop)
            phrase_idx = np.repeat(rows, n_candidates[batch])
            start = (
                self.of(phrases[rows, rarest_first[rows, 0]])
                - rarest_first[phrase_idx, 0]
            )
            if slop:
                start = (start[:, None] - np.arange(slop + 1)).ravel()
                phrase_idx, start = np.unique(
                    [np.repeat(phrase_idx, slop + 1), start], axis=1
                )
            for offsets in rarest_first.T[1:]:
                expected = start + offsets[phrase_idx]
                within_slop = (
                    self.next_position(
                        phrases[phrase_idx, offsets[phrase_idx]], expected
                    )
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            end = (
                self._shortest_end(phrases[phrase_idx], start)
                if slop
                else start + phrases.shape[1]
            )
            is_match = (start >= 0) & (end - start <= phrases.shape[1] + slop)
            yield np.column_stack([matchable[phrase_idx], start, end])[is_match]

    def _shortest_end(self, phrases: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the exclusive end of each phrase's shortest match that begins exactly at ``start``."""
        position = np.where(
            self.next_position(phrases[:, 0], start) == start, start, self._BEYOND
        )
        for terms in phrases.T[1:]:
            position = self.next_position(terms, position + 1)
        return position + 1


def _search_segment(phrases_bc: Broadcast, slop: int, rows: pa.Table) -> pa.Table:
    phrase_ids, lengths, term_ids = phrases_bc.value
    postings_table = rows.select(["term_id", "positions"]).filter(
        pc.is_valid(rows["term_id"])
    )
    postings = _Postings(postings_table, term_ids.max(initial=0) + 1)
    offsets = lengths_to_offsets(lengths)
    match_batches = [np.empty((0, 3), np.int64)]
    for length in np.unique(lengths):
        phrase_idx = np.flatnonzero(lengths == length)
        for matches in postings.match(
            term_ids[offsets[phrase_idx, None] + np.arange(length)], slop
        ):
            matches[:, 0] = phrase_ids[phrase_idx[matches[:, 0]]]
            match_batches.append(matches)
    phrase_id, start, end = np.concatenate(match_batches).T

    documents = rows["documents"].combine_chunks().flatten()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    doc_keys = [documents.field(name).take(doc_idx) for name in ("doc_id", "text_hash")]
    columns = [
        *doc_keys,
        phrase_id,
        start - doc_offsets[doc_idx],
        end - doc_offsets[doc_idx],
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA).filter(
        end <= doc_offsets[doc_idx + 1]
    )
