"""Score texts with PAQ-style online logistic context mixing (Mahoney, 2005).

Each text is encoded as its ASCII-lowercased bytes followed by an end-of-text marker. Every bit is predicted under
several contexts, using counts from the whole training corpus. A mixer computes a weighted sum of the predicted log
odds, selecting its weight set by whether the long contexts have enough support. An adaptive probability map (APM)
then refines the sum. The mixer and APM are updated only after scoring each chunk and are reset for every text, so
a score is a valid probability that is independent of the other scored rows.

As in PAQ, context statistics are stored per nibble, so one lookup serves four bits. Bytes are encoded with a prefix
code of one to three nibbles, which leaves fewer bits to predict. Contexts consist of whole bytes in any script.

Every context has its own counts, so the model grows with the corpus. The most frequent contexts are broadcast in a
hash table, and the rest are joined to the texts that contain them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    blocks,
    run_start_mask,
    covered,
    gather,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.context_counts import (
    ODDS_STEP,
    PAGES,
    ContextTable,
    merge_unsorted_counts,
    split_by_frequency,
    context_odds,
    encode_count_pages,
    map_page_totals,
)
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
from ledgerloom.llm.strings import Strings, list_array, struct_array

# End-of-text marker. This byte never occurs in valid UTF-8.
_END = 0xFF
# The most frequent bytes in Latin-script text take one nibble, the next most frequent two, and all others three.
_ONE_NIBBLE = b" etaoinsrhldcu"
_TWO_NIBBLES = b"mfpgwyb,.vk\n-xq\xc3"
_HISTORY = 8
# The contexts are the last 2, 4 and 6 bytes, and the length and last 4 bytes of the current word prefix.
_ORDERS, _WORD_BYTES = (2, 4, 6), 4
_PREDICTORS = len(_ORDERS) + 1
_LONGEST, _WORD = _PREDICTORS - 2, _PREDICTORS - 1
# Bit layout of a packed position, low to high: nibble, code prefix of its byte, word length, preceding bytes.
_PLACE_AT = 4
_LENGTH_AT = 9
_HISTORY_AT = 13
_PREDICTOR_AT = 61
# Initial mixer weights for when neither, the first, the second or both of the last two contexts have enough support.
_FIRST_WEIGHTS = np.array(
    [
        [0.5, 0.35, 0.1, 0.35],
        [0.5, 0.35, 0.1, 0.35],
        [0.2, 0.5, 0.25, 0.15],
        [0.15, 0.45, 0.25, 0.25],
    ],
    np.float32,
)
_MIXER_RATE, _MAP_RATE = 0.002, 0.002
# The APM has one gain per bucket of absolute log odds. Each bucket is one nat wide.
_MAP_BUCKETS = 12

# The mixer is updated after each chunk (stretch) of nibbles. It resets after each lane of consecutive chunks, so
# the lanes of a long text can be scored in parallel.
_STRETCH, _STRETCHES_PER_LANE = 192, 48
_LANES_AT_ONCE = 32
# Only the mixer benefits from large batches. The other passes are faster when their arrays fit in the CPU cache.
_BATCH_BYTES, _PIECE_BYTES = 1 << 20, 1 << 18
_POSITIONS_AT_ONCE = 128 * _STRETCH
_POSITIONS_LOOKED_UP = 512 * _STRETCH
_POSITIONS_SORTED = 1 << 23
_POSITIONS_PAGED = 1 << 21
# Number of most frequent contexts that cache a copy of the odds of their shorter suffix contexts.
_BUNDLED_ROWS = 1 << 19
# Counts are aggregated in pages: a fixed minimum, plus one page per _BYTES_PER_PAGE bytes of text.
_LEAST_PAGES, _BYTES_PER_PAGE = 256, 2 << 20


@dataclass(frozen=True)
class BitPredictors:
    """An in-memory table of ``common`` contexts, plus materialized ``context, odds`` rows for any ``rare`` ones."""

    common: ContextTable
    rare: DataFrame | None


def train_bit_predictors(docs: DataFrame, table_bits: int = 22) -> BitPredictors:
    """Count the nibbles that follow each context in the corpus and return the per-bit log odds.

    The common contexts use at most ``16 * 2 ** table_bits`` bytes, plus up to 32 MB in each scoring worker. The
    table size does not affect scores. Null text is treated as empty, duplicate rows are counted each time, and an
    unseen context predicts every bit with probability 0.5.
    """
    if not 16 <= table_bits <= 26:
        raise ValueError("table_bits must be between 16 and 26")
    texts = docs.select(text_bytes().alias("text"))
    n_pages = (
        _LEAST_PAGES
        + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _BYTES_PER_PAGE
    )
    # A packed position determines all its contexts, so derive context counts from the totals per distinct position.
    position_counts = map_batches(
        prepare_for_udf(texts), partial(_count_positions, n_pages), PAGES
    )
    contexts = store(
        context_odds(
            map_page_totals(position_counts, partial(_count_nibbles, n_pages), PAGES)
        )
    )
    return BitPredictors(*split_by_frequency(contexts, 1 << table_bits - 1))


def score_bits(
    docs: DataFrame, predictors: BitPredictors, output: str = "compression"
) -> DataFrame:
    """Add a struct column with each text's ``log10_prob`` and its code length in ``bits`` and ``bits_per_byte``.

    The end-of-text marker counts as a byte and is the only cost of a null or empty text. Scores depend only on the
    text, so duplicate rows and null ids need no special handling. If the model has rare contexts, ``docs`` is read
    twice and must not change between reads.
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(predictors.common)
    return_type = "struct<log10_prob: double, bits: double, bits_per_byte: double>"
    score_udf = batch_udf(
        partial(_score_batch, common_broadcast), return_type, _BATCH_BYTES, movable=True
    )
    docs = prepare_for_udf(docs)
    if predictors.rare is None:
        return docs.withColumn(output, score_udf(text_bytes()))

    # Hash collisions are harmless: colliding texts just receive each other's entries in addition to their own.
    text_hash = F.xxhash64(text_bytes())
    rare_col = unique_column_name(docs, f"{output}_rare")
    rare_contexts_udf = batch_udf(
        lambda texts: _find_rare_contexts(Strings.of(texts), common_broadcast.value),
        "array<long>",
        _PIECE_BYTES,
    )
    entries = store(
        docs.select(
            text_hash.alias("text_hash"),
            rare_contexts_udf(text_bytes()).alias("contexts"),
        )
        .distinct()
        .select("text_hash", F.explode("contexts").alias("context"))
        .join(predictors.rare, "context")
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("context", "odds")).alias("entries"))
    )
    joined = join_lookup(docs, entries, {"text_hash": text_hash}, rare_col)
    return joined.withColumn(
        output, score_udf(text_bytes(), F.col(rare_col)["entries"])
    ).drop(rare_col)


def code_lengths(texts: Strings, predictors: BitPredictors) -> np.ndarray:
    """Return the code length in bits of each text in a small in-memory batch."""
    if predictors.rare is None:
        return _code_lengths(texts, predictors.common, None)
    rare_keys = pa.table(
        {"context": _find_rare_contexts(texts, predictors.common).flatten()}
    )
    entries = predictors.rare.join(
        predictors.rare.sparkSession.createDataFrame(rare_keys), "context", "left_semi"
    )
    return _code_lengths(texts, predictors.common, ContextTable.of(entries.toArrow()))


def _score_batch(
    common: Broadcast, column: pa.Array, entries: pa.Array | None = None
) -> pa.Array:
    texts = Strings.of(column)
    rare = (
        None
        if entries is None
        else ContextTable.of(pa.Table.from_struct_array(entries.flatten()))
    )
    bits = _code_lengths(texts, common.value, rare).clip(0)
    return struct_array(
        log10_prob=-bits * math.log10(2),
        bits=bits,
        bits_per_byte=bits / (texts.lengths + 1),
    )


def _find_rare_contexts(texts: Strings, common: ContextTable) -> pa.Array:
    """Return each text's distinct context keys that are missing from the common table."""
    stream, is_coded, n_chunks = _lay_out(texts)
    # A suffix is at least as frequent as the context it ends, so checking the longest contexts is enough.
    needs_lookup = is_coded.copy()
    for block in blocks(len(stream), _POSITIONS_LOOKED_UP):
        positions = stream[block]
        is_missing = common.rows_of(_context_keys(positions, _LONGEST)) == 0
        long_words = np.flatnonzero(_is_in_long_word(positions))
        is_missing[long_words] |= (
            common.rows_of(_context_keys(positions.take(long_words), _WORD)) == 0
        )
        needs_lookup[block] &= is_missing
    indices = np.flatnonzero(needs_lookup)
    contexts = np.concatenate(
        [_context_keys(stream[indices], predictor) for predictor in range(_PREDICTORS)]
    )
    text_idx = np.tile(sequence_indices(n_chunks)[indices // _STRETCH], _PREDICTORS)
    missing = np.flatnonzero(common.rows_of(contexts) == 0)
    missing = missing[np.lexsort((contexts[missing], text_idx[missing]))]
    missing = missing[run_start_mask(text_idx[missing], contexts[missing])]
    return list_array(
        np.searchsorted(text_idx[missing], np.arange(len(texts) + 1)), contexts[missing]
    )


def _is_in_long_word(positions: np.ndarray) -> np.ndarray:
    """Flag positions whose word may start before the longest context, which otherwise determines the word context."""
    return positions & 15 << _LENGTH_AT >= _ORDERS[-1] << _LENGTH_AT


@lru_cache(maxsize=1)
def _bundled_odds(table: ContextTable) -> np.ndarray:
    """Precompute both half-rows of every predictor for the highest-order contexts among the table's first rows."""
    bundles = np.zeros((min(len(table.keys), _BUNDLED_ROWS), 2, _PREDICTORS), np.int64)
    for block in blocks(len(bundles), _POSITIONS_LOOKED_UP):
        rows = block.start + np.flatnonzero(
            table.keys[block] >> _PREDICTOR_AT == _LONGEST
        )
        positions = table.keys[rows]
        in_word = np.ones(len(rows), np.int64)
        for lag in range(_ORDERS[-1]):
            in_word &= positions >> _HISTORY_AT + 8 * lag & 255 != 0
            positions += in_word << _LENGTH_AT
        for predictor in range(_PREDICTORS):
            bundles[rows, :, predictor] = gather(
                table.odds, table.rows_of(_context_keys(positions, predictor))
            )
    return bundles.reshape(-1, _PREDICTORS)


def _lookup_half_rows(
    positions: np.ndarray, common: ContextTable, rare: ContextTable | None
) -> np.ndarray:
    """Look up the half-row of odds for each position and predictor, usually from the longest context's bundle."""
    longest_rows = common.rows_of(_context_keys(positions, _LONGEST))
    first_bits = positions >> 3 & 1
    is_bundled = (longest_rows > 0) & (longest_rows < _BUNDLED_ROWS)
    half_rows = gather(
        _bundled_odds(common), (longest_rows << 1 | first_bits) * is_bundled
    )
    cache_misses = dict.fromkeys(range(_WORD), np.flatnonzero(~is_bundled))
    cache_misses[_WORD] = np.flatnonzero(~is_bundled | _is_in_long_word(positions))
    for predictor, indices in cache_misses.items():
        contexts = _context_keys(gather(positions, indices), predictor)
        half_idx = gather(first_bits, indices)
        rows = (
            gather(longest_rows, indices)
            if predictor == _LONGEST
            else common.rows_of(contexts)
        )
        odds = common.halves(rows, half_idx)
        if rare is not None and len(missing := np.flatnonzero(rows == 0)):
            odds[missing] = rare.halves(
                rare.rows_of(contexts[missing]), half_idx[missing]
            )
        half_rows[:, predictor][indices] = odds
    return half_rows


def _build_mixer_inputs(
    stream: np.ndarray,
    is_coded: np.ndarray,
    common: ContextTable,
    rare: ContextTable | None,
) -> np.ndarray:
    """Return the quantized log odds of the observed bits for each chunk and predictor."""
    inputs = np.empty((len(stream) // _STRETCH, _PREDICTORS, 4 * _STRETCH), np.int8)
    for block in blocks(len(stream), _POSITIONS_LOOKED_UP):
        half_rows = _lookup_half_rows(stream[block], common, rare)
        block_inputs = inputs[block.start // _STRETCH :]
        for part in blocks(len(half_rows), _POSITIONS_AT_ONCE):
            chunks = slice(part.start // _STRETCH, part.stop // _STRETCH)
            block_inputs[chunks] = _observed_bit_log_odds(
                half_rows[part], stream[block][part], is_coded[block][part]
            )
    return inputs


def _observed_bit_log_odds(
    half_rows: np.ndarray, positions: np.ndarray, is_coded: np.ndarray
) -> np.ndarray:
    """Extract each nibble's four log odds from its half-rows, signed so that they refer to the observed bits."""
    low, high = half_rows.view("<u4").reshape(-1, _PREDICTORS, 2).T.copy()
    nibbles = positions.astype(np.uint32)
    coded_mask = is_coded.view(np.int8)
    odds = np.empty((4, _PREDICTORS, len(positions)), np.int8)
    odds[0], odds[1] = low, low >> 8
    low >>= 16 + (nibbles << 1 & 8)
    high >>= nibbles << 2 & 24
    odds[2], odds[3] = low, high
    is_one = (
        nibbles.astype(np.int8) & np.array([8, 4, 2, 1], np.int8)[:, None, None] != 0
    )
    odds = (odds & -2) * (
        (2 * is_one.view(np.int8) - 1) * coded_mask
    ) | odds & coded_mask
    return (
        odds.reshape(4, _PREDICTORS, -1, _STRETCH)
        .transpose(2, 1, 0, 3)
        .reshape(-1, _PREDICTORS, 4 * _STRETCH)
    )


def _code_lengths(
    texts: Strings, common: ContextTable, rare: ContextTable | None
) -> np.ndarray:
    stream, is_coded, n_chunks = _lay_out(texts)
    inputs = _build_mixer_inputs(stream, is_coded, common, rare)

    n_lanes = -(-n_chunks // _STRETCHES_PER_LANE)
    text_idx = sequence_indices(n_lanes)
    chunk_offsets = concat_ranges(0, n_lanes) * _STRETCHES_PER_LANE
    lane_starts = lengths_to_offsets(n_chunks)[text_idx] + chunk_offsets
    lane_lengths = np.minimum(n_chunks[text_idx] - chunk_offsets, _STRETCHES_PER_LANE)
    nats = np.zeros(len(text_idx))
    longest_first = np.argsort(-lane_lengths)
    for block in blocks(len(text_idx), _LANES_AT_ONCE):
        lanes = longest_first[block]
        nats[lanes] = _mix_predictions(inputs, lane_starts[lanes], lane_lengths[lanes])
    # Padding has zero log odds under every predictor, so each padding bit costs one bit and contributes no gradient.
    n_padding = np.bincount(
        sequence_indices(n_chunks),
        np.count_nonzero(~is_coded.reshape(-1, _STRETCH), axis=1),
        len(texts),
    )
    return np.bincount(text_idx, nats, len(texts)) / math.log(2) - 4 * n_padding


def _mix_predictions(
    inputs: np.ndarray, lane_starts: np.ndarray, lane_lengths: np.ndarray
) -> np.ndarray:
    """Return the log loss in nats of each lane of chunks. Lanes must be sorted by descending length.

    Inputs are the log odds of the observed bits. The APM is symmetric, so the probabilities of the two bit values
    sum to one.
    """
    weights = np.tile(_FIRST_WEIGHTS * ODDS_STEP, (len(lane_starts), 1, 1))
    gains = np.ones(len(lane_starts) * _MAP_BUCKETS, np.float32)
    nats = np.zeros(len(lane_starts))
    bucket_offsets = (
        np.arange(len(lane_starts), dtype=np.int32)[:, None].repeat(
            inputs.shape[2], axis=1
        )
        * _MAP_BUCKETS
    )
    gates = np.arange(len(_FIRST_WEIGHTS), dtype=np.int8)[:, None]
    for step in range(lane_lengths[0]):
        n_active = np.count_nonzero(lane_lengths > step)
        packed = gather(inputs, lane_starts[:n_active] + step)
        odds = (packed & -2).astype(np.float32)
        gate = (packed[:, -2] & 1) + 2 * (packed[:, -1] & 1)
        gate_mask = (gate[:, None] == gates).astype(np.float32)
        # For matrices this narrow, per-row products are faster than a single matrix product.
        logits = np.einsum(
            "lgb,lgb->lb",
            (weights[:n_active, :, None] @ odds[:, None])[:, :, 0],
            gate_mask,
        )

        buckets = (
            np.abs(logits).clip(0, _MAP_BUCKETS - 1).astype(np.int32)
            + bucket_offsets[:n_active]
        ).astype(np.int64)
        odds_against = np.exp((logits * gather(-gains, buckets)).clip(-16, 16))
        normalizer = 1 + odds_against
        nats[:n_active] += np.log(normalizer).sum(axis=1)

        error = odds_against / normalizer
        error_by_gate = np.multiply(gate_mask, error[:, None], out=gate_mask)
        weights[:n_active] += (
            error_by_gate @ odds.mT * (_MIXER_RATE * ODDS_STEP)
        ).clip(-0.1, 0.1) * ODDS_STEP
        gains += (
            _MAP_RATE
            * np.bincount(buckets.ravel(), (error * logits).ravel(), len(gains))
        ).clip(-0.1, 0.1)
    return nats


def _byte_to_nibbles(byte: int) -> list[int]:
    """Encode a byte as nibbles, each with its code prefix in the higher bits. A third nibble is keyed by the second."""
    if byte in _ONE_NIBBLE:
        return [_ONE_NIBBLE.index(byte)]
    if byte in _TWO_NIBBLES:
        return [14, 1 << _PLACE_AT | _TWO_NIBBLES.index(byte)]
    return [15, 2 << _PLACE_AT | byte >> 4, 16 << _PLACE_AT | byte]


_CODE_SIZES = bytes(len(_byte_to_nibbles(byte)) for byte in range(256))
_FIRST_NIBBLES = bytes(_byte_to_nibbles(byte)[0] for byte in range(256))
_LATER_NIBBLES = np.array(
    [[*_byte_to_nibbles(byte), 0, 0][1:3] for byte in range(256)]
).T.copy()


def _lay_out(texts: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as one packed position per nibble, with spaces as initial history and padding to whole chunks.

    Return the positions, a mask of the non-padding positions, and the number of chunks per text.
    """
    data = np.insert(texts.lower().data, texts.offsets[1:], _END)
    code_sizes = np.frombuffer(data.tobytes().translate(_CODE_SIZES), np.uint8)
    offsets = lengths_to_offsets(texts.lengths + 1)
    lengths = np.add.reduceat(code_sizes, offsets[:-1], dtype=np.int64)
    n_chunks = -(-(lengths + _HISTORY) // _STRETCH)
    bounds = lengths_to_offsets(n_chunks * _STRETCH)
    stream = np.zeros(bounds[-1], np.int64)
    steps = code_sizes.astype(np.int16)
    steps[offsets[1:] - 1] += n_chunks * _STRETCH - lengths

    starts = lengths_to_offsets(steps)
    histories = _encode_histories(data, offsets[:-1], texts.lengths + 1)
    for nibble_idx, nibbles in enumerate(_LATER_NIBBLES, 1):
        indices = np.flatnonzero(code_sizes > nibble_idx)
        stream[nibble_idx:][gather(starts, indices)] = gather(
            histories, indices
        ) | gather(nibbles, gather(data, indices))
    histories |= np.frombuffer(data.tobytes().translate(_FIRST_NIBBLES), np.uint8)
    stream[starts[:-1]] = histories
    return stream, covered(bounds[-1], bounds[:-1], bounds[:-1] + lengths), n_chunks


def _encode_histories(
    data: np.ndarray, text_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each byte's preceding bytes within its text and its word prefix length into the position bit layout."""
    # Map spaces to zero, so that a cleared history is equivalent to all spaces.
    padded = np.append(np.zeros(_HISTORY, np.uint8), data ^ ord(" "))
    history = np.ndarray(
        len(data), "<i8", padded[::-1].copy(), offset=len(data), strides=-1
    ).copy()
    history &= 256 ** _ORDERS[-1] - 1
    word_length = np.zeros(len(data), np.uint8)
    in_word = (padded != 0).view(np.uint8)
    for shift in range(_HISTORY):
        word_length = (word_length + 1) * in_word[shift : shift - _HISTORY]
    for prefix_length in range(_HISTORY):
        indices = text_starts[lengths > prefix_length] + prefix_length
        history[indices] &= 256**prefix_length - 1
        word_length[indices] = np.minimum(word_length[indices], prefix_length)
    history <<= _HISTORY_AT
    history |= word_length.astype(np.uint16) << _LENGTH_AT
    return history


def _order_mask(order: int) -> int:
    """Return the bitmask that selects the context of the given order from a packed position."""
    return 256**order - 1 << _HISTORY_AT | 31 << _PLACE_AT


_WORD_MASKS = np.array(
    [_order_mask(min(length, _WORD_BYTES)) | 15 << _LENGTH_AT for length in range(16)]
)


def _predictor_masks(positions: np.ndarray, predictor: int) -> np.ndarray | int:
    return (
        _WORD_MASKS.take(positions >> _LENGTH_AT & 15)
        if predictor == _WORD
        else _order_mask(_ORDERS[predictor])
    )


def _context_keys(positions: np.ndarray, predictor: int) -> np.ndarray:
    """Return each position's context key for the given predictor. Keys are collision-free."""
    return (
        positions & _predictor_masks(positions, predictor) | predictor << _PREDICTOR_AT
    )


def _count_nibbles(
    n_pages: int, finer: np.ndarray, counts: np.ndarray
) -> Iterator[dict]:
    """Aggregate position counts into pages of (context, nibble) counts for every predictor."""
    # Roll up each order from the next higher order's cells, which are fewer than the positions.
    for predictor in reversed(range(_PREDICTORS)):
        cells, totals = merge_unsorted_counts(
            finer & (_predictor_masks(finer, predictor) | 15), counts
        )
        if predictor != _WORD:
            finer, counts = cells, totals
        yield encode_count_pages(cells | predictor << _PREDICTOR_AT, totals, n_pages)


def _count_positions(n_pages: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield pages of occurrence counts for the packed positions in the texts."""
    for positions in _coded_positions(batches):
        positions.sort()
        run_starts, counts = find_runs(positions)
        for block in blocks(len(run_starts), _POSITIONS_PAGED):
            yield encode_count_pages(
                gather(positions, run_starts[block]), counts[block], n_pages
            )


def _coded_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the non-padding positions one sort buffer at a time. Each yielded array overwrites the previous one."""
    buffer = np.empty(_POSITIONS_SORTED, np.int64)
    n_buffered = 0
    for batch in text_batches(batches, _PIECE_BYTES):
        stream, is_coded, _ = _lay_out(Strings.of(batch["text"]))
        for block in blocks(len(stream), len(buffer)):
            positions = stream[block][is_coded[block]]
            if n_buffered + len(positions) > len(buffer):
                yield buffer[:n_buffered]
                n_buffered = 0
            buffer[n_buffered : n_buffered + len(positions)] = positions
            n_buffered += len(positions)
    yield buffer[:n_buffered]
