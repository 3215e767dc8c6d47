"""Span-level language identification.

A word is a run of letters in a single script. The script restricts the candidates to the languages that use it,
and hashed character n-grams score the word under each candidate. Viterbi decoding then assigns a language to
every word, with a penalty per switch, so loanwords keep their sentence's language while longer foreign passages
get their own span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_combine,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.corpus import (
    BATCH_BYTES,
    batch_udf,
    prepare_for_udf,
    map_batches,
    text_batches,
    valid_text,
)
from ledgerloom.llm.strings import Strings, dictionary_encode, list_array, struct_array

UNDETERMINED = "und"

# Unicode ranges for each script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_SMOOTHING = 1e-7
# Minimum fraction of a language's words that must be in a script for the language to count as using it.
_SCRIPT_SHARE = 0.01
# Per-word penalties in nats: the cap for a candidate language, and the value that excludes a non-candidate.
_WORD_EVIDENCE, _RULED_OUT = 6.0, 1000.0

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Script usage and n-gram log probabilities per language, in descending order of training text size."""

    languages: list[str]
    uses_script: np.ndarray
    gram_scores: np.ndarray


def train_language_profiles(
    docs: DataFrame, max_languages: int = 500
) -> LanguageProfiles:
    """Train language profiles from the script and n-gram counts of documents with a non-null ``lang``.

    Each profile takes 256 KB regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), valid_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")

    partial_counts = map_batches(
        prepare_for_udf(labelled), partial(_count_ngrams, languages), "cell int, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NUM_SCRIPTS + (1 << _NGRAM_HASH_BITS)))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    order = np.argsort(-counts.sum(axis=1), kind="stable")
    scripts, ngrams = (
        x / x.sum(axis=1, keepdims=True).clip(1)
        for x in np.hsplit(counts[order], [_NUM_SCRIPTS])
    )
    ngram_scores = np.log(ngrams + _SMOOTHING).astype(np.float32)
    return LanguageProfiles(
        [languages[i] for i in order], scripts >= _SCRIPT_SHARE, ngram_scores
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = 10.0,
    output: str = "language",
) -> DataFrame:
    """Add a struct column with each document's main ``lang``, a ``score`` in [0, 1] and character-offset ``spans``.

    The main language is the one whose spans contain the most letters; ties go to the language with more training
    text. The score is its fraction of the letters multiplied by its probability given those words. Words in a
    script that no language uses form ``und`` spans, and a text with only such words gets the most common language
    with score 0. Null text and text without letters get ``und`` with score 0, as does every text if the profiles
    are empty. The result depends only on the text, so duplicate rows and null ids need no special handling.
    """
    max_batch_bytes = 8 * BATCH_BYTES // max(8, len(profiles.languages))
    label_udf = batch_udf(
        _LanguageLabeller(profiles, switch_penalty).label,
        _RESULT_SCHEMA,
        max_batch_bytes,
    )
    return prepare_for_udf(docs).withColumn(output, label_udf(valid_text()))


def viterbi_decode(
    scores: np.ndarray, ids: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi state of each item in a batch of sequences. Item ``j`` scores ``scores[state, ids[j]]``."""
    step = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(step)).tolist()
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    column_idx = np.take(step_offsets, step) + np.repeat(length_rank, lengths)
    ids_by_step = np.empty_like(ids)
    ids_by_step[column_idx] = ids

    # Forward pass: each column holds the best path score for each state, relative to the column maximum.
    trellis = scores.take(ids_by_step, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in zip(step_offsets, step_offsets[1:]):
        current = trellis[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    # Backtrack only through ambiguous items: a state that leads by more than the penalty is always on the best path.
    can_stay = trellis >= -switch_penalty
    states = trellis.argmax(axis=0)[column_idx]
    is_ambiguous = (can_stay.sum(axis=0) > 1)[column_idx] & (
        step < np.repeat(lengths, lengths) - 1
    )
    frontier = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while len(frontier):
        next_states = states[frontier + 1]
        states[frontier] = np.where(
            can_stay[next_states, column_idx[frontier]], next_states, states[frontier]
        )
        frontier = frontier[is_ambiguous[frontier - 1]] - 1
    return states


@dataclass(frozen=True)
class _ScriptWords:
    """A tokenized batch: each word's character offsets in its text, plus each distinct word's spelling and script."""

    owner: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    spellings: Strings
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, script_table: np.ndarray) -> _ScriptWords:
        # U+0130 is the only character that gets longer when lowercased, which would shift the offsets.
        joined = "".join(
            text.replace("İ", "i").lower() + " " for text in texts.to_pylist()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_scripts = script_table.take(code_points)
        starts, lengths = find_runs(char_scripts)
        is_word = char_scripts[starts] != _NO_LETTER
        starts = starts[is_word]
        lengths = lengths[is_word]
        letter_bytes = code_points[char_scripts != _NO_LETTER].view(np.uint8)
        ids, vocabulary = dictionary_encode(
            Strings(letter_bytes, 4 * lengths_to_offsets(lengths)).to_arrow()
        )
        distinct_words = Strings.of(vocabulary)
        spellings = Strings(
            distinct_words.data.view(np.uint32), distinct_words.offsets // 4
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_idx = sequence_indices(np.diff(np.searchsorted(starts, offsets)))
        scripts = script_table[spellings.data[spellings.offsets[:-1]]]
        return cls(
            text_idx, starts - offsets[text_idx], lengths, ids, spellings, scripts
        )

    def grams(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the number of n-grams per distinct word, and their hash buckets for each n-gram order.

        For each order, one n-gram ends at each letter and one at the end-of-word marker.
        """
        sizes = self.spellings.lengths + 1
        symbols = np.insert(self.spellings.data, self.spellings.offsets[1:], 0).astype(
            np.uint64
        )
        word_starts = lengths_to_offsets(sizes)[:-1]
        hashes = [symbols * GOLDEN_RATIO_64]
        for order in range(1, _MAX_NGRAM_LENGTH):
            prefix_hashes = np.roll(hashes[-1], 1)
            prefix_hashes[word_starts] = order
            hashes.append(hash_combine(prefix_hashes, symbols))
        return sizes, [
            (hashed >> (64 - _NGRAM_HASH_BITS)).view(np.int64) for hashed in hashes
        ]


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to ``_NO_LETTER``."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    return table


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    n_features = _NUM_SCRIPTS + (1 << _NGRAM_HASH_BITS)
    script_table = _build_script_table()
    counts = np.zeros(len(languages) * n_features, np.int64)
    for batch in text_batches(batches):
        words = _ScriptWords.of(batch["text"], script_table)
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()[words.owner]
        pairs, freqs = np.unique(
            words.ids * len(languages) + lang_ids, return_counts=True
        )
        word, lang_ids = np.divmod(pairs, len(languages))
        np.add.at(counts, lang_ids * n_features + words.scripts[word], freqs)
        sizes, ngrams = words.grams()
        ngram_idx = concat_ranges(lengths_to_offsets(sizes)[word], sizes[word])
        offsets = np.repeat(lang_ids * n_features + _NUM_SCRIPTS, sizes[word])
        freqs = np.repeat(freqs, sizes[word])
        for buckets in ngrams:
            np.add.at(counts, offsets + buckets[ngram_idx], freqs)
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "n": counts[cells]}


class _LanguageLabeller:
    """Applies the language profiles within a task. There is one state per language, followed by one for ``und``."""

    def __init__(self, profiles: LanguageProfiles, switch_penalty: float):
        self._profiles = profiles
        self._switch_penalty = switch_penalty
        self._names = pa.array([*profiles.languages, UNDETERMINED])

    @cached_property
    def _script_of(self) -> np.ndarray:
        return _build_script_table()

    def label(self, texts: pa.Array) -> pa.Array:
        words = _ScriptWords.of(texts, self._script_of)
        scores = self._word_scores(words)
        states = viterbi_decode(
            scores,
            words.ids,
            np.bincount(words.owner, minlength=len(texts)),
            self._switch_penalty,
        )
        main_lang, score = self._main_language(len(texts), words, scores, states)

        run_starts, run_lengths = find_runs(words.owner, states)
        ends = (words.starts + words.lengths)[run_starts + run_lengths - 1]
        spans = struct_array(
            start=words.starts[run_starts],
            end=ends,
            lang=self._names.take(states[run_starts]),
        )
        span_offsets = np.searchsorted(
            words.owner[run_starts], np.arange(len(texts) + 1)
        )
        return struct_array(
            lang=self._names.take(main_lang),
            score=score,
            spans=list_array(span_offsets, spans),
        )

    def _word_scores(self, words: _ScriptWords) -> np.ndarray:
        """Return each distinct word's log likelihood under each state, relative to its best candidate."""
        sizes, ngrams = words.grams()
        starts = lengths_to_offsets(sizes)[:-1]
        scores = np.zeros((len(self._names), len(sizes)), np.float32)
        for lang_id, table in enumerate(self._profiles.gram_scores):
            scores[lang_id] = np.add.reduceat(
                sum(table.take(buckets) for buckets in ngrams), starts
            ) / len(ngrams)
        is_candidate = self._profiles.uses_script[:, words.scripts]
        is_candidate = np.vstack([is_candidate, ~is_candidate.any(axis=0)])
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
        return np.where(is_candidate, scores.clip(-_WORD_EVIDENCE), -_RULED_OUT)

    def _main_language(
        self, n_texts: int, words: _ScriptWords, scores: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_states = len(self._names)
        n_letters = np.bincount(
            words.owner * n_states + states, words.lengths, n_texts * n_states
        ).reshape(n_texts, -1)
        total_letters = n_letters.sum(axis=1)
        n_letters[:, -1] = 0
        main_lang = np.where(total_letters > 0, n_letters.argmax(axis=1), n_states - 1)

        is_main_lang = states == main_lang[words.owner]
        text_idx = words.owner[is_main_lang]
        word_ids = words.ids[is_main_lang]
        log_likelihoods = np.array(
            [np.bincount(text_idx, row.take(word_ids), n_texts) for row in scores]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        probability = likelihoods[main_lang, np.arange(n_texts)] / likelihoods.sum(
            axis=0
        )
        return main_lang, n_letters.max(axis=1) / total_letters.clip(1) * probability
