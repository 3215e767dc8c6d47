"""Group the parts of a corpus that may contain duplicate windows, without shuffling every window.

Each window has an anchor, a blocking key derived only from its content, so identical windows have the same
anchor. An excerpt is the span of a document covered by consecutive windows that share an anchor.
Excerpts are shuffled as compact records and classified as one of:

- unique: no other excerpt has its anchor, so none of its windows occurs anywhere else;
- copy: it duplicates an earlier excerpt that represents it, so a heavily repeated passage is compared only once;
- contested: its anchor also occurs in different text, so its windows must be compared.

Two excerpts are treated as copies if they match on two independent 64-bit hashes, the anchor and the fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    run_start_mask,
    hash_combine,
    merge_spans,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)
from ledgerloom.llm.corpus import (
    document_order,
    prepare_for_udf,
    join_lookup,
    map_batches,
    store,
    text_batches,
    text_bytes,
    unique_column_name,
)
from ledgerloom.llm.strings import list_array, list_lengths, struct_array

SPANS = "array<struct<start: int, end: int>>"

Columns = dict[str, np.ndarray]

_DOCUMENT_KEY = ["doc", "text_hash"]
_RECORD_SCHEMA = "doc long, text_hash long, start int, end int, state byte, route long, anchor long, fingerprint long"
_UNDECIDED, _CONTESTED, _COPY = range(3)
_WINDOWS_PER_EXCERPT = 256
_BATCH_BYTES = 256 << 10
_COMBINE_BUFFER_RECORDS = 400_000


def split_into_excerpts(
    anchors: np.ndarray,
    offsets: np.ndarray,
    window: int,
    ngram_hashes: np.ndarray,
    ngram_size: int,
) -> Columns:
    """Split concatenated texts into excerpts, given the anchor of the window at every position.

    ``ngram_hashes`` holds the hash of the ``ngram_size`` items at every position. Span offsets are relative to the
    start of the first text.
    """
    boundaries = np.concatenate(
        [np.flatnonzero(run_start_mask(anchors)), offsets, offsets - window + 1]
    )
    boundaries = np.sort(boundaries.clip(0, len(anchors)))
    boundaries = boundaries[run_start_mask(boundaries)]
    run_starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    n_excerpts = np.where(
        run_starts + window <= offsets[text_idx + 1],
        -(-run_lengths // _WINDOWS_PER_EXCERPT),
        0,
    )
    start = (
        np.repeat(run_starts, n_excerpts)
        + concat_ranges(0, n_excerpts) * _WINDOWS_PER_EXCERPT
    )
    end = (
        np.minimum(
            start + _WINDOWS_PER_EXCERPT,
            np.repeat(run_starts + run_lengths, n_excerpts),
        )
        + window
        - 1
    )

    n_ngrams = -((start - end) // ngram_size)
    offset = np.minimum(
        concat_ranges(0, n_ngrams) * ngram_size,
        np.repeat(end - start - ngram_size, n_ngrams),
    )
    fingerprint = np.add.reduceat(
        hash_combine(offset, ngram_hashes[np.repeat(start, n_ngrams) + offset]),
        lengths_to_offsets(n_ngrams)[:-1],
    )
    text_idx = np.repeat(text_idx, n_excerpts)
    return {
        "owner": text_idx,
        "start": start,
        "end": end,
        "anchor": anchors[start],
        "fingerprint": fingerprint,
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key columns, ``doc`` and ``text_hash``, and its ``text`` as binary."""
    return docs.select(
        *(key.alias(name) for name, key in _document_key_columns().items()),
        text_bytes().alias("text"),
    )


def find_duplicate_excerpts(
    texts: DataFrame, cut: Callable[[pa.RecordBatch], Columns], within_documents: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the copies and the contested excerpts as ``doc, text_hash, start, end`` rows.

    ``texts`` is the output of ``select_keyed_texts``. ``cut`` splits a batch of texts into excerpts, with offsets
    relative to each text, and flags those that are ``contested`` on their own. An excerpt can be a copy of one with
    the same document id only if ``within_documents`` is set. Contested excerpts keep their ``anchor`` column.
    """
    # Sort so that the earliest of identical excerpts comes first and a retried task emits the same records.
    sorted_texts = texts.sortWithinPartitions(*_DOCUMENT_KEY)
    records = map_batches(
        sorted_texts,
        partial(_extract_partition_excerpts, cut, within_documents),
        _RECORD_SCHEMA,
    )

    location_cols = [*_DOCUMENT_KEY, "start"]
    content_cols = ["fingerprint", "anchor"]
    route_window = Window.partitionBy("route")
    neighbours = [
        shift("doc").over(route_window.orderBy(*content_cols))
        for shift in (F.lag, F.lead)
    ]
    order_key = F.struct(*location_cols) if within_documents else F.col("doc")
    is_copy = (F.col("state") == _COPY) | (
        F.min(order_key).over(Window.partitionBy("route", *content_cols)) < order_key
    )
    texts_differ = F.min("fingerprint").over(route_window) < F.max("fingerprint").over(
        route_window
    )
    classified = store(
        records.withColumn("has_company", F.coalesce(*neighbours).isNotNull())
        .filter(F.col("has_company") | (F.col("state") != _UNDECIDED))
        .withColumn(
            "is_contested",
            F.bool_or(F.col("state") == _CONTESTED).over(route_window) | texts_differ,
        )
        .withColumn("is_copy", is_copy)
        .filter("is_copy or is_contested")
        .select(
            *location_cols,
            "end",
            F.when(~F.col("is_copy"), F.col("anchor")).alias("anchor"),
        )
    )
    return classified.filter(F.col("anchor").isNull()).drop(
        "anchor"
    ), classified.filter(F.col("anchor").isNotNull())


def with_texts(excerpts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``doc, text_hash, spans, text`` row per document that has excerpts, listing them in ``spans``."""
    return (
        _collect_spans(excerpts)
        .join(select_keyed_texts(docs), _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    cut: Callable[[Column, Column], Column],
    output: str,
) -> DataFrame:
    """Add an ``output`` column by applying ``cut`` to each document's bytes and its nullable list of ``spans``."""
    spans_col = unique_column_name(docs, f"{output}_spans")
    joined = join_lookup(
        prepare_for_udf(docs),
        store(_collect_spans(spans)),
        _document_key_columns(),
        spans_col,
    )
    return joined.withColumn(output, cut(text_bytes(), F.col(spans_col)["spans"])).drop(
        spans_col
    )


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into text indices, starts and ends, with offsets relative to the start of the first text."""
    text_idx = sequence_indices(list_lengths(spans))
    flat_spans = spans.flatten()
    return text_idx, *(
        flat_spans.field(name).to_numpy() + offsets[text_idx]
        for name in ("start", "end")
    )


def merge_span_lists(spans: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Sort each list of spans and merge those that overlap or are adjacent."""
    text_idx, starts, ends = merge_spans(*flatten_spans(spans, offsets))
    merged = struct_array(
        start=starts - offsets[text_idx], end=ends - offsets[text_idx]
    )
    return list_array(np.searchsorted(text_idx, np.arange(len(offsets))), merged)


def _document_key_columns() -> dict[str, Column]:
    return {"doc": document_order(), "text_hash": F.xxhash64(text_bytes())}


def _collect_spans(spans: DataFrame) -> DataFrame:
    fields = [name for name in spans.columns if name not in _DOCUMENT_KEY]
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )


def _extract_partition_excerpts(
    cut: Callable[[pa.RecordBatch], Columns],
    within_documents: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    buffer, n_buffered, previous_key = [], 0, None
    for batch in text_batches(batches, _BATCH_BYTES):
        doc, text_hash = (batch[name].to_numpy() for name in _DOCUMENT_KEY)
        is_new = run_start_mask(doc, text_hash)
        is_new[0], previous_key = (doc[0], text_hash[0]) != previous_key, (
            doc[-1],
            text_hash[-1],
        )
        excerpts = cut(batch.filter(is_new))
        text_idx = np.flatnonzero(is_new)[excerpts.pop("owner")]
        buffer.append(
            excerpts | {"doc": doc[text_idx], "text_hash": text_hash[text_idx]}
        )
        n_buffered += len(text_idx)
        if n_buffered >= _COMBINE_BUFFER_RECORDS:
            yield _combine_and_route(buffer, within_documents)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _combine_and_route(buffer, within_documents)


def _combine_and_route(parts: list[Columns], within_documents: bool) -> Columns:
    """Classify buffered records map-side and assign shuffle keys, sending one text per anchor to limit skew.

    An anchor's first distinct text is keyed by the anchor, and its other texts by their fingerprints. Copies need
    no co-location, so they are spread by a hash of their location.
    """
    records = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    order = np.lexsort((records["fingerprint"], records["anchor"]))
    anchor, fingerprint, doc = (
        records[name][order] for name in ("anchor", "fingerprint", "doc")
    )
    is_new_anchor = run_start_mask(anchor)
    is_new_text = run_start_mask(anchor, fingerprint)
    text_group = np.cumsum(is_new_text) - 1
    anchor_group = np.cumsum(is_new_anchor) - 1
    is_copy = ~is_new_text if within_documents else doc != doc[is_new_text][text_group]
    is_contested = (np.bincount(anchor_group, is_new_text) > 1)[anchor_group] | records[
        "contested"
    ][order]

    location_hash = hash_combine(
        hash_combine(records["doc"], records["text_hash"]), records["start"]
    )[order]
    state = np.empty(len(order), np.int8)
    route = np.empty(len(order), np.uint64)
    state[order] = np.select([is_copy, is_contested], [_COPY, _CONTESTED], _UNDECIDED)
    route[order] = np.select(
        [is_copy, is_new_anchor[is_new_text][text_group]],
        [location_hash, anchor],
        fingerprint,
    )
    hashes = {
        "route": route,
        "anchor": records["anchor"],
        "fingerprint": records["fingerprint"],
    }
    return (
        records
        | {name: values.view(np.int64) for name, values in hashes.items()}
        | {"state": state}
    )
