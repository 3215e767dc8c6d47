"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

Each suspect span becomes a lattice whose edges are the candidate decodings of a run of characters, weighted
by channel cost. Viterbi decoding finds the path with the lowest combined cost under the channel and a
character language model trained on the corpus. The unchanged span is always one of the candidate paths.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import covered, lengths_to_offsets
from ledgerloom.llm.corpus import (
    batch_udf,
    prepare_for_udf,
    map_batches,
    text_batches,
    valid_text,
)

# Maps digits and punctuation to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
}
# Characters inserted between letters to space out a word.
SEPARATORS = " .-_*"

# Channel costs in nats for a leetspeak substitution, an inserted separator, a repeated letter, and
# literal punctuation inside a word.
_LEET_COST = 2.0
_SPACING_COST = 0.5
_REPEAT_COST = 3.0
_SIGN_COST = 4.0

# Model alphabet: a word boundary, a to z, one symbol for all digits, and four buckets for all other letters.
_BREAK = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_SYMBOLS = 32
_ORDER = 4
_NUM_HISTORIES = _SYMBOLS ** (_ORDER - 1)
_BATCH_BYTES = 256 << 10


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a within-word character 4-gram model with Witten-Bell smoothing and return its costs in nats."""
    partial_counts = map_batches(
        prepare_for_udf(docs.select(valid_text().alias("text"))),
        _count_ngrams,
        "cell int, n long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_SYMBOLS,) * _ORDER)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_marginalized in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_types = np.count_nonzero(ngram_counts, axis=-1, keepdims=True).clip(1)
        probabilities = (ngram_counts + n_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def restore_texts(
    docs: DataFrame, character_costs: np.ndarray, output: str = "restored"
) -> DataFrame:
    """Add a column with the lowercased, deobfuscated text. Null text is treated as empty."""
    return prepare_for_udf(docs).withColumn(
        output, batch_udf(TextRestorer(character_costs).restore, "string")(valid_text())
    )


class TextRestorer:
    """Per-task decoder that deobfuscates text using the character model."""

    def __init__(self, character_costs: np.ndarray):
        self._costs = character_costs

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        return _build_symbol_table()

    @cached_property
    def _decode_once(self):
        return lru_cache(maxsize=100_000)(self.decode)

    def restore(self, texts: pa.Array) -> pa.Array:
        lowered = [text.lower() for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) + 1 for text in lowered])
        starts, ends = _find_suspect_spans(_to_code_points(lowered), self._symbol_of)
        bounds = np.searchsorted(starts, offsets)
        for row in np.flatnonzero(np.diff(bounds)):
            row_spans = slice(bounds[row], bounds[row + 1])
            text, parts, cursor = lowered[row], [], 0
            for start, end in zip(
                (starts[row_spans] - offsets[row]).tolist(),
                (ends[row_spans] - offsets[row]).tolist(),
            ):
                parts += text[cursor:start], self._decode_once(text[start:end])
                cursor = end
            lowered[row] = "".join(parts) + text[cursor:]
        return pa.array(lowered, pa.string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost Viterbi decoding. States encode the last three symbols, and paths are linked lists."""
        costs = memoryview(self._costs)
        symbol_table = memoryview(self._symbol_of)
        states = {0: (0.0, None)}
        for character, run in groupby(span):
            next_states = {}
            for decoding, channel_cost in _candidate_decodings(
                character, sum(1 for _ in run)
            ):
                symbols = [symbol_table[ord(letter)] for letter in decoding]
                for history, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram_id = history * _SYMBOLS + symbol
                        cost += costs[ngram_id] if ngram_id else 0.0
                        history = ngram_id % _NUM_HISTORIES if symbol != _BREAK else 0
                    if history not in next_states or cost < next_states[history][0]:
                        next_states[history] = cost, (path, decoding)
            states = next_states

        best_state = min(
            states,
            key=lambda history: states[history][0]
            + (costs[history * _SYMBOLS] if history else 0.0),
        )
        path, decodings = states[best_state][1], []
        while path:
            path, decoding = path
            decodings.append(decoding)
        return "".join(reversed(decodings))


def _candidate_decodings(
    character: str, run_length: int
) -> Iterator[tuple[str, float]]:
    """Yield each candidate decoding of a run of one character, with its channel cost."""
    yield character * run_length, (
        0.0 if character.isalnum() or character == " " else _SIGN_COST
    )
    if character in SEPARATORS:
        yield "", _SPACING_COST
    elif character in LEETSPEAK:
        for letter in LEETSPEAK[character]:
            for repeats in range(1, min(run_length, 2) + 1):
                yield letter * repeats, repeats * _LEET_COST + (
                    repeats < run_length
                ) * _REPEAT_COST
    else:
        for repeats in range(1, min(run_length - 1, 2) + 1):
            yield character * repeats, _REPEAT_COST


def _find_suspect_spans(
    code_points: np.ndarray, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that may be obfuscated.

    These are words that contain leetspeak next to a letter, a repeated letter or non-space separators, and
    sequences of three or more single characters delimited by runs of separators.
    """

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    ascii_bytes = np.minimum(code_points, 128).astype(np.uint8).tobytes()

    def is_in(charset: str) -> np.ndarray:
        return np.frombuffer(
            ascii_bytes.translate(bytes(chr(byte) in charset for byte in range(256))),
            bool,
        )

    symbols = symbol_table.take(code_points)
    is_letter = (symbols != _BREAK) & (symbols != _DIGIT)
    is_leet = is_in("".join(LEETSPEAK)) & ~(is_in("!|") & lead(symbols == _BREAK))
    in_word = is_letter | is_leet
    is_single = in_word & ~lead(in_word) & ~lead(in_word, -1)

    # Each run of separators lies between the characters at ``before`` and ``after``.
    separator_starts, after = _spans(is_in(SEPARATORS))
    before = separator_starts - 1
    adjoins_letter = is_letter[before] | is_letter[after]
    is_spacer = is_single[before] & is_single[after]
    spacers = np.flatnonzero(is_spacer)
    left, right = spacers[:-1], spacers[1:]
    chained_spacers = left[
        (after[left] == before[right]) & (adjoins_letter[left] | adjoins_letter[right])
    ]

    punct_starts, punct_ends = _spans(is_in(SEPARATORS.replace(" ", "")))
    is_inner = (
        in_word[punct_starts - 1]
        & in_word[punct_ends]
        & (is_letter[punct_starts - 1] | is_letter[punct_ends])
    )

    is_suspect = is_leet & (lead(is_letter) | lead(is_letter, -1))
    is_suspect |= is_letter & (code_points == lead(code_points))
    is_suspect[separator_starts[chained_spacers]] = is_suspect[
        punct_starts[is_inner]
    ] = True
    is_connector = covered(len(code_points), separator_starts[spacers], after[spacers])
    is_connector |= covered(
        len(code_points), punct_starts[is_inner], punct_ends[is_inner]
    )
    starts, ends = _spans(in_word | is_connector)
    suspect_idx = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
    )
    return starts[suspect_idx], ends[suspect_idx]


def _spans(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each run of true values. The mask must end with a false value."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def _to_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate texts into one array of code points, with a newline after each text."""
    return np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    table = np.where(
        np.strings.isalpha(code_points.view("U1")),
        _OTHER_LETTERS + code_points % 4,
        _BREAK,
    )
    table[[ord(letter) for letter in string.ascii_lowercase]] = np.arange(1, 27)
    table[[ord(digit) for digit in string.digits]] = _DIGIT
    return table.astype(np.uint8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    symbol_table = _build_symbol_table()
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in text_batches(batches, _BATCH_BYTES):
        symbols = symbol_table.take(
            _to_code_points([text.lower() for text in batch["text"].to_pylist()])
        )
        ngram_ids = symbols.astype(np.int32)
        in_same_word = True
        for lag in range(1, _ORDER):
            lagged_symbols = np.roll(symbols, lag) * in_same_word
            ngram_ids += lagged_symbols * np.int32(_SYMBOLS**lag)
            in_same_word = lagged_symbols != _BREAK
        np.add.at(counts, ngram_ids, 1)
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield {"cell": ngram_ids, "n": counts[ngram_ids]}
