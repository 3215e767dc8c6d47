"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A single suffix array for the whole corpus would have to be built on one machine. Instead, each window of
``min_length`` bytes is anchored at its minimum-hash substring, and excerpts are sharded by anchor, so identical
windows are co-located. Each task builds its shard's suffix and longest common prefix (LCP) arrays by external
induced sorting. Identical windows sort adjacently, and all but the earliest in each run are duplicates.

An anchor whose text exceeds the shard size is salted across several shards. The first occurrences within those
shards are then repartitioned by window content and deduplicated in a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    blocks,
    bounded_slices,
    ngram_hashes,
    merge_spans,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_min,
)
from ledgerloom.llm.corpus import (
    BATCH_BYTES,
    batch_udf,
    prepare_for_udf,
    map_batches,
    store,
    text_batches,
)
from ledgerloom.llm.excerpts import (
    SPANS,
    Columns,
    split_into_excerpts,
    remove_spans,
    flatten_spans,
    select_keyed_texts,
    merge_span_lists,
    find_duplicate_excerpts,
    with_texts,
)
from ledgerloom.llm.induced_sorting import MAX_COMMON_PREFIX, sort_suffixes
from ledgerloom.llm.spill import SpillConfig, spill_folder
from ledgerloom.llm.strings import Strings, struct_array

_ANCHOR_NGRAM_BYTES = 32
_TILE_BITS = 15
_NO_WINDOW, _FIRST, _REPEAT = range(3)
_EXCERPT_SCHEMA = (
    "doc long, text_hash long, start int, shard int, is_salted boolean, text binary"
)
# Rows with null text are duplicate spans. Rows with text are windows that may still have a match in another shard.
_MATCH_SCHEMA = "doc long, text_hash long, start int, end int, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 4 << 20,
    memory_bytes: int = 192 << 20,
    output: str = "deduplicated",
) -> DataFrame:
    """Remove every window of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same one (overlap is allowed).
    The ``output`` struct contains ``kept`` (the remaining bytes), ``text`` (the same without partially removed
    characters), ``n_bytes``, ``n_removed`` and the maximal removed ``spans``. Each task sorts about ``shard_bytes``
    of text using about ``memory_bytes`` of memory and spills the rest; neither setting affects the result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort last.
    """
    if not 8 <= min_length <= MAX_COMMON_PREFIX:
        raise ValueError(f"min_length must be between 8 and {MAX_COMMON_PREFIX}")
    find_matches = partial(
        _find_shard_duplicates,
        min_length,
        SpillConfig(spill_folder(docs.sparkSession), memory_bytes),
    )
    texts = prepare_for_udf(select_keyed_texts(docs))
    duplicate_excerpts, candidates = find_duplicate_excerpts(
        texts, partial(_extract_excerpts, min_length), within_documents=True
    )

    n_shards = _compute_shard_count(candidates, shard_bytes)
    n_salts = F.ceil(F.sum(F.col("end") - F.col("start")) / shard_bytes).alias("salts")
    hot_anchors = store(candidates.groupBy("anchor").agg(n_salts).filter("salts > 1"))
    salt = F.pmod(F.xxhash64("doc", "text_hash", "start"), "salts")
    sharded = candidates.join(hot_anchors, "anchor", "left").select(
        *duplicate_excerpts.columns,
        _shard_id(n_shards, "anchor", salt),
        F.col("salts").isNotNull().alias("is_salted"),
    )
    excerpts = map_batches(
        with_texts(sharded, docs), _materialize_excerpts, _EXCERPT_SCHEMA
    )
    matches = store(
        map_batches(
            _partition_by_shard(excerpts, n_shards), find_matches, _MATCH_SCHEMA
        )
    )
    duplicate_spans = matches.filter(F.col("text").isNull())

    if not hot_anchors.isEmpty():
        n_occurrences = F.count("*").over(Window.partitionBy("text"))
        windows = store(
            matches.filter(F.col("text").isNotNull())
            .withColumn("rivals", n_occurrences)
            .filter("rivals > 1")
        )
        n_shards = _compute_shard_count(windows, shard_bytes)
        excerpts = windows.select(
            "*", _shard_id(n_shards, "text"), F.lit(False).alias("is_salted")
        )
        duplicate_spans = duplicate_spans.union(
            map_batches(
                _partition_by_shard(excerpts, n_shards), find_matches, _MATCH_SCHEMA
            )
        )

    remove_udf = batch_udf(
        _remove_byte_spans,
        f"struct<kept: binary, text: string, n_bytes: long, n_removed: long, spans: {SPANS}>",
    )
    return remove_spans(
        docs,
        duplicate_excerpts.unionByName(duplicate_spans.drop("text")),
        remove_udf,
        output,
    )


def _compute_shard_count(excerpts: DataFrame, shard_bytes: int) -> int:
    total_bytes = excerpts.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    return max(
        excerpts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_bytes),
    )


def _shard_id(n_shards: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), n_shards).cast("int").alias("shard")


def _partition_by_shard(excerpts: DataFrame, n_shards: int) -> DataFrame:
    """Partition by shard and sort in corpus order, so a window's first occurrence has the lowest position."""
    return excerpts.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc", "text_hash", "start"
    )


def _extract_excerpts(min_length: int, batch: pa.RecordBatch) -> Columns:
    """Split texts into excerpts, anchoring each window at its minimum-hash n-gram (leftmost on ties)."""
    texts = Strings.of(batch["text"])
    ngram_size = min(_ANCHOR_NGRAM_BYTES, min_length)
    n_bytes = len(texts.data)
    uint64_view = np.ndarray(
        max(n_bytes - 7, 0), "<u8", texts.data.tobytes(), strides=1
    )
    hashes = np.zeros(n_bytes, np.uint64)
    anchor_positions = np.empty(max(n_bytes - min_length + 1, 0), np.int64)
    position_bits = (2**_TILE_BITS + min_length).bit_length()
    for tile in blocks(len(anchor_positions), 2**_TILE_BITS):
        tile_hashes = ngram_hashes(
            mix(uint64_view[tile.start : tile.stop + min_length - 8].copy()),
            ngram_size,
            width=8,
        )
        hashes[tile.start : tile.start + len(tile_hashes)] = tile_hashes
        minimizers = sliding_min(
            tile_hashes << position_bits | np.arange(len(tile_hashes), dtype=np.uint64),
            min_length - ngram_size + 1,
        )
        anchor_positions[tile] = (
            minimizers.view(np.int64) & (2**position_bits - 1)
        ) + tile.start

    excerpts = split_into_excerpts(
        hashes[anchor_positions], texts.offsets, min_length, hashes, ngram_size
    )
    has_repeated_anchor = (
        anchor_positions[excerpts["start"]]
        != anchor_positions[excerpts["end"] - min_length]
    )
    relative_bounds = {
        bound: excerpts[bound] - texts.offsets[excerpts["owner"]]
        for bound in ("start", "end")
    }
    return excerpts | relative_bounds | {"contested": has_repeated_anchor}


def _iter_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[slice, pa.Array]]:
    lengths = ends - starts
    for chunk in bounded_slices(lengths, BATCH_BYTES):
        yield chunk, Strings(
            data[concat_ranges(starts[chunk], lengths[chunk])],
            lengths_to_offsets(lengths[chunk]),
        ).to_arrow()


def _materialize_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in text_batches(batches):
        texts, excerpts = Strings.of(batch["text"]), batch["spans"].flatten()
        doc_idx, starts, ends = flatten_spans(batch["spans"], texts.offsets)
        for chunk, text in _iter_substrings(texts.data, starts, ends):
            doc_columns = {
                name: batch[name].take(doc_idx[chunk]) for name in ("doc", "text_hash")
            }
            excerpt_columns = {
                name: excerpts.field(name)[chunk]
                for name in ("start", "shard", "is_salted")
            }
            yield doc_columns | excerpt_columns | {"text": text}


def _find_shard_duplicates(
    min_length: int, space: SpillConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Find duplicate windows in one shard.

    Excerpts are concatenated without separators; windows that cross an excerpt boundary are ignored.
    """
    with space.file() as spill_file:
        n_bytes, writer = 0, None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(spill_file, batch.schema)
            writer.write_batch(batch)
            n_bytes += len(Strings.of(batch["text"]).data)
        if not n_bytes:
            return
        data = space.array(n_bytes, np.uint8)
        states = space.array(n_bytes, np.uint8)
        for _, texts, byte_range in _read_spilled_batches(spill_file):
            data[byte_range] = texts.data
            states[byte_range][
                concat_ranges(texts.offsets[:-1], texts.lengths - min_length + 1)
            ] = _REPEAT
        _mark_first_occurrences(
            states, *sort_suffixes(data, min_length, space), min_length, space
        )
        for batch, texts, byte_range in _read_spilled_batches(spill_file):
            yield from _emit_matches(batch, texts, states[byte_range], min_length)


def _read_spilled_batches(
    spill_file: IO[bytes],
) -> Iterator[tuple[pa.RecordBatch, Strings, slice]]:
    spill_file.seek(0)
    position = 0
    for batch in pa.ipc.open_stream(pa.PythonFile(spill_file, "r")):
        texts = Strings.of(batch["text"])
        yield batch, texts, slice(position, position + len(texts.data))
        position += len(texts.data)


def _mark_first_occurrences(
    states: np.ndarray,
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    min_length: int,
    space: SpillConfig,
) -> None:
    """Set ``_FIRST`` on the earliest window in each run of suffixes that share a ``min_length``-byte prefix."""
    sentinel = len(states)
    open_run_min = sentinel
    for chunk in space.blocks(len(suffix_array)):
        window_starts = np.append(
            open_run_min,
            np.where(states[suffix_array[chunk]], suffix_array[chunk], sentinel),
        )
        run_mins = np.minimum.reduceat(
            window_starts, np.flatnonzero(np.append(True, lcp[chunk] < min_length))
        )
        closed_run_mins = run_mins[:-1]
        open_run_min = run_mins[-1]
        states[closed_run_mins[closed_run_mins < sentinel]] = _FIRST
    states[open_run_min : open_run_min + 1] = _FIRST


def _emit_matches(
    batch: pa.RecordBatch, texts: Strings, states: np.ndarray, min_length: int
) -> Iterator[dict]:
    def to_doc_spans(starts: np.ndarray, counts: np.ndarray | int) -> dict:
        excerpt_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        start = (
            batch["start"].to_numpy()[excerpt_idx] + starts - texts.offsets[excerpt_idx]
        )
        doc_columns = {
            name: batch[name].take(excerpt_idx) for name in ("doc", "text_hash")
        }
        return doc_columns | {"start": start, "end": start + counts + min_length - 1}

    starts, counts = find_runs(states)
    is_repeat = states[starts] == _REPEAT
    yield to_doc_spans(starts[is_repeat], counts[is_repeat]) | {
        "text": pa.nulls(is_repeat.sum())
    }

    is_salted = np.repeat(
        batch["is_salted"].to_numpy(zero_copy_only=False), texts.lengths
    )
    candidate_starts = np.flatnonzero(is_salted & (states == _FIRST))
    for chunk, text in _iter_substrings(
        texts.data, candidate_starts, candidate_starts + min_length
    ):
        yield to_doc_spans(candidate_starts[chunk], 1) | {"text": text}


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Strings.of(column)
    spans = merge_span_lists(spans, texts.offsets)
    doc_idx, starts, ends = flatten_spans(spans, texts.offsets)
    kept_bytes = texts.without(doc_idx, starts, ends)

    is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation_byte[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    text = (
        texts.without(*merge_spans(doc_idx, starts, ends))
        .to_arrow()
        .view(pa.large_string())
    )
    n_removed = texts.lengths - kept_bytes.lengths
    return struct_array(
        kept=kept_bytes.to_arrow(),
        text=text,
        n_bytes=texts.lengths,
        n_removed=n_removed,
        spans=spans,
    )
