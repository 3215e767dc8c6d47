import random

import numpy as np
import pytest

from ledgerloom.llm.arrays import ngram_hashes, mix
from ledgerloom.llm.recompression import (
    recompress,
    remove_repeated_passages,
    window_anchors,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_text,
    generate_repetitive_corpus,
)


def brute_force_kept_words(rows, window):
    def extract_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids, kept_words = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, ngrams = extract_ngrams(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_ids.setdefault(ngram, doc_id) != doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words[doc_id, text] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


def assert_matches_brute_force(spark, rows, window):
    actual = collect_annotations(
        remove_repeated_passages(documents(spark, rows), window), "deduplicated", rows
    )
    for (doc_id, text), expected in brute_force_kept_words(rows, window).items():
        result, n_words = actual[doc_id, text], len((text or "").encode().split())
        assert (result.text.encode().split(), result.n_words, result.n_removed) == (
            expected,
            n_words,
            n_words - len(expected),
        )
        assert sum(span.end - span.start for span in result.spans) == result.n_removed
        assert result.n_removed or result.text == (text or "")


@pytest.mark.parametrize("window", [1, 13, 30])
def test_removed_words_match_brute_force(spark, window):
    assert_matches_brute_force(
        spark, generate_repetitive_corpus(window) + EDGE_CASE_ROWS, window
    )


def test_detects_duplicates_at_end_of_very_long_text(spark):
    long_text = generate_text(random.Random(1), 500_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text[-200:]), (2, long_text), (3, "x " + long_text[-900:-500])],
        13,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("vocabulary", [2, 3, 50])
def test_identical_windows_get_same_anchor_regardless_of_context(vocabulary):
    rng = np.random.default_rng(vocabulary)
    passages = rng.integers(0, vocabulary, (20, 17))
    parts = [
        part
        for row in rng.choice(passages, 400)
        for part in (row, rng.integers(0, vocabulary, rng.integers(4)))
    ]
    words = mix(np.concatenate(parts).astype(np.uint64) + 1)
    anchor_by_window = {}
    for start, anchor in enumerate(
        window_anchors(words, 13, ngram_hashes(words, 5), 5)
    ):
        assert (
            anchor_by_window.setdefault(words[start : start + 13].tobytes(), anchor)
            == anchor
        )


def test_recompress_assigns_unambiguous_ids_and_builds_long_symbols():
    words = mix(np.random.default_rng(3).integers(1, 5, 5000).astype(np.uint64))
    symbols, expansions = recompress(words, 40), {}
    for symbol_id, start, end in zip(symbols.names, symbols.starts, symbols.ends):
        assert (
            expansions.setdefault(symbol_id, words[start:end].tobytes())
            == words[start:end].tobytes()
        )
    assert (symbols.ends - symbols.starts).max() >= 12
