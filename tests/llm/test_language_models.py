import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import context_counts, context_mixing, unigrams
from ledgerloom.llm.context_counts import ContextTable, merge_unsorted_counts
from ledgerloom.llm.context_mixing import code_lengths, train_bit_predictors, score_bits
from ledgerloom.llm.strings import Strings
from ledgerloom.llm.unigrams import train_unigram_model, score_unigrams
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_text,
)

TRAINING_ROWS = [
    (doc_id, generate_text(random.Random(doc_id), 300).title()) for doc_id in range(100)
] + EDGE_CASE_ROWS


def reference_unigram_scores(training_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(sum(math.log10((count + 1) / total) for count in freqs)),
        )
        for freqs in ([counts[token] for token in tokenize(text)] for text in texts)
    ]


@pytest.mark.parametrize("training", [TRAINING_ROWS, []])
def test_unigram_scores_match_reference_for_common_and_rare_words(spark, training):
    rows = [
        (1, generate_text(random.Random(-1), 400_000)),
        (2, "never seen BA"),
        *EDGE_CASE_ROWS,
    ]
    model = train_unigram_model(documents(spark, training))
    docs_df = documents(spark, rows).selectExpr("*", "text as original")
    scored = score_unigrams(docs_df, model, common_words=20).collect()
    assert len(scored) == len(rows) and all(
        row[name] == name for row in scored for name in CONFLICTING_COLUMN_NAMES
    )
    expected = reference_unigram_scores(
        [text for _, text in training], [row.original for row in scored]
    )
    assert [tuple(row.unigrams) for row in scored] == expected


@pytest.fixture(scope="module")
def predictors(spark):
    return train_bit_predictors(documents(spark, TRAINING_ROWS), table_bits=20)


def bits(texts, predictors):
    return code_lengths(Strings.of(pa.array(texts)), predictors)


def test_code_length_is_near_entropy_for_held_out_text_and_higher_when_shuffled(
    predictors,
):
    rng = random.Random(-1)
    text = generate_text(rng, 3000)
    entropy = 3000 * 2 + len(text.replace(" ", "")) / 2 * math.log2(10)
    held_out_bits, shuffled_bits = bits(
        [text, "".join(rng.sample(text, len(text)))], predictors
    )
    assert entropy < held_out_bits < 1.1 * entropy < shuffled_bits / 2


def test_mixer_adapts_to_out_of_distribution_text(predictors, monkeypatch):
    unseen_texts = [generate_text(random.Random(1), 1000, syllables="ab ed ik ol um")]
    adaptive_bits = bits(unseen_texts, predictors)
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 0.0)
    map_only_bits = bits(unseen_texts, predictors)
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0.0)
    assert adaptive_bits < map_only_bits < bits(unseen_texts, predictors)


def test_next_byte_probabilities_sum_to_one(predictors, monkeypatch):
    original_lay_out = context_mixing._lay_out

    def lay_out_without_end_marker(texts):
        stream, is_coded, n_chunks = original_lay_out(texts)
        return stream, is_coded & np.roll(is_coded, -3), n_chunks

    monkeypatch.setattr(context_mixing, "_lay_out", lay_out_without_end_marker)
    prefix = generate_text(random.Random(5), 70).encode()
    costs = bits(
        [
            prefix,
            *(prefix + bytes([byte]) for byte in range(256) if not 65 <= byte <= 90),
        ],
        predictors,
    )
    assert np.exp2(costs[0] - costs[1:]).sum() == pytest.approx(1, abs=0.002)


def test_rows_are_scored_independently(spark, predictors):
    rows = [
        (1, generate_text(random.Random(7), 400_000)),
        *TRAINING_ROWS[:20],
        *EDGE_CASE_ROWS,
    ]
    scored = score_bits(documents(spark, rows), predictors).collect()
    assert len(scored) == len(rows) and all(
        row[name] == name for row in scored for name in CONFLICTING_COLUMN_NAMES
    )
    for row in scored:
        (n_bits,), n_bytes = (
            bits([row.text or ""], predictors),
            len((row.text or "").encode()) + 1,
        )
        assert tuple(row.compression) == pytest.approx(
            (-n_bits * math.log10(2), n_bits, n_bits / n_bytes), rel=1e-4
        )


def test_untrained_model_costs_four_bits_per_nibble(spark):
    untrained_model = train_bit_predictors(documents(spark, []), table_bits=16)
    assert bits(["", "four"], untrained_model) == pytest.approx(
        [4 * 3, 4 * (2 + 1 + 1 + 1 + 3)], abs=1e-3
    )
    assert score_bits(documents(spark, []), untrained_model).collect() == []


@pytest.fixture(scope="module")
def varied_rows():
    """Return synthetic rows of random letters with more contexts than the smallest table can hold."""
    rng = random.Random(3)
    return [(doc_id, "".join(rng.choices("etaoinsr", k=2000))) for doc_id in range(100)]


def test_unseen_contexts_do_not_collide_with_stored_contexts(spark, varied_rows):
    small_table_model = train_bit_predictors(
        documents(spark, varied_rows), table_bits=16
    )
    short_text_bits, long_text_bits = bits(
        ["hldcu" * 4, "hldcu" * 24], small_table_model
    )
    assert long_text_bits - short_text_bits == pytest.approx(4 * 100, abs=1e-2)


def test_scores_are_independent_of_broadcast_table_size(spark, varied_rows):
    train_df = documents(spark, varied_rows + TRAINING_ROWS)
    small_table_model = train_bit_predictors(train_df, table_bits=16)
    default_model = train_bit_predictors(train_df)
    rows = [
        *varied_rows[:5],
        (1, varied_rows[9][1][::-1]),
        *TRAINING_ROWS[:5],
        *EDGE_CASE_ROWS,
    ]
    actual = collect_annotations(
        score_bits(documents(spark, rows), small_table_model), "compression", rows
    )
    expected = bits([text or "" for _, text in rows], default_model)
    assert [actual[row].bits for row in rows] == pytest.approx(expected, rel=1e-5)
    assert small_table_model.rare is not None and default_model.rare is None


@pytest.mark.parametrize(
    "one, other, middle", [("д", "ж", "ом"), ("漢", "語", "字"), ("1", "2", "00000")]
)
def test_contexts_span_six_bytes_in_any_script(spark, one, other, middle):
    # In these synthetic words, only the first character predicts the last.
    rows = list(enumerate([one + middle + one, other + middle + other] * 50))
    model = train_bit_predictors(documents(spark, rows))
    seen_bits = bits([one + middle + one, other + middle + other], model)
    unseen_bits = bits([one + middle + other, other + middle + one], model)
    assert seen_bits.mean() + 1 < unseen_bits.mean()


def test_adaptive_map_learns_from_every_bit_in_chunk():
    def compute_loss(position):
        inputs = np.zeros((2, 4, 4 * context_mixing._STRETCH), np.int8)
        inputs[0, :, position] = inputs[1] = -40
        return context_mixing._mix_predictions(inputs, np.array([0]), np.array([2]))[0]

    assert [compute_loss(position) for position in range(1, 6)] == pytest.approx(
        [compute_loss(0)] * 5, rel=1e-5
    )


def test_common_long_context_skips_shorter_context_lookups(predictors, monkeypatch):
    texts = [text for _, text in TRAINING_ROWS[:20]]
    expected = bits(texts, predictors)
    key_counts = []
    rows_of = ContextTable.rows_of
    monkeypatch.setattr(
        ContextTable,
        "rows_of",
        lambda self, keys: key_counts.append(len(keys)) or rows_of(self, keys),
    )
    assert (bits(texts, predictors) == expected).all()
    assert sum(key_counts) < 2.5 * len(
        context_mixing._lay_out(Strings.of(pa.array(texts)))[0]
    )


@pytest.mark.parametrize("high_key", [9, 2**45 - 1, 2**60])
def test_counts_are_summed_by_key_with_and_without_bit_packing(high_key):
    keys, totals = merge_unsorted_counts(
        np.array([high_key, 3, high_key, 0]), np.array([2**19 - 1, 5, 2, 1])
    )
    assert (keys.tolist(), totals.tolist()) == ([0, 3, high_key], [1, 5, 2**19 + 1])


def reference_mixture_loss(chunks):
    weights = context_mixing._FIRST_WEIGHTS.astype(float)
    gains = np.ones(context_mixing._MAP_BUCKETS)
    nats = 0.0
    for chunk in chunks:
        weight_gradients = np.zeros_like(weights)
        gain_gradients = np.zeros_like(gains)
        for inputs in chunk.T:
            logits = (inputs & -2) * context_counts.ODDS_STEP
            gate = (inputs[-2] & 1) + 2 * (inputs[-1] & 1)
            mixed_logit = weights[gate] @ logits
            bucket = min(int(abs(mixed_logit)), len(gains) - 1)
            odds_against = math.exp(min(max(-mixed_logit * gains[bucket], -16), 16))
            nats += math.log1p(odds_against)
            weight_gradients[gate] += odds_against / (1 + odds_against) * logits
            gain_gradients[bucket] += odds_against / (1 + odds_against) * mixed_logit
        weights += (context_mixing._MIXER_RATE * weight_gradients).clip(-0.1, 0.1)
        gains += (context_mixing._MAP_RATE * gain_gradients).clip(-0.1, 0.1)
    return nats


@pytest.mark.parametrize("attested", [0.0, 0.5, 1.0])
def test_vectorized_mixing_matches_sequential_reference(attested, monkeypatch):
    rng = np.random.default_rng(4)
    # Round-number weights would put sums on the map's bucket boundaries, making the result sensitive to rounding.
    monkeypatch.setattr(
        context_mixing,
        "_FIRST_WEIGHTS",
        rng.uniform(0.1, 0.4, (4, 4)).astype(np.float32),
    )
    shape = (6, 4, 4 * context_mixing._STRETCH)
    inputs = (2 * rng.integers(-20, 40, shape) + (rng.random(shape) < attested)).astype(
        np.int8
    )
    inputs[:, :, -50:] = 0
    actual = context_mixing._mix_predictions(
        inputs, np.array([0, 3, 5]), np.array([3, 2, 1])
    )
    assert actual == pytest.approx(
        [reference_mixture_loss(lane) for lane in np.split(inputs, [3, 5])], rel=1e-5
    )


def test_scores_are_independent_of_bundled_context_count(predictors, monkeypatch):
    texts = [text or "" for _, text in TRAINING_ROWS[-20:]]
    expected = bits(texts, predictors)
    common = predictors.common
    monkeypatch.setattr(context_mixing, "_BUNDLED_ROWS", 500)
    rebuilt_model = context_mixing.BitPredictors(
        ContextTable(common.slots, common.keys, common.odds), predictors.rare
    )
    assert (bits(texts, rebuilt_model) == expected).all()


@pytest.mark.parametrize("sorted_at_once", [1000, 1_000_000])
def test_map_tasks_emit_only_exact_position_counts(sorted_at_once, monkeypatch):
    monkeypatch.setattr(context_mixing, "_POSITIONS_SORTED", sorted_at_once)
    monkeypatch.setattr(context_mixing, "_POSITIONS_PAGED", 300)
    monkeypatch.setattr(context_counts, "_CELLS_COMBINED", 700)
    texts = pa.array([text or "" for _, text in TRAINING_ROWS[:5] + EDGE_CASE_ROWS])
    pages = pa.concat_tables(
        map(
            pa.table,
            context_mixing._count_positions(16, [pa.record_batch({"text": texts})]),
        )
    )
    cells, totals = map(
        np.concatenate,
        zip(*context_counts._merge_pages(pages.sort_by("page").to_batches())),
    )
    stream, is_coded, _ = context_mixing._lay_out(Strings.of(texts))
    assert sorted(zip(cells.tolist(), totals.tolist())) == sorted(
        Counter(stream[is_coded].tolist()).items()
    )


def test_word_with_key_collision_falls_back_to_join(monkeypatch):
    monkeypatch.setattr(unigrams, "_word_keys", lambda words: words.lengths)
    broadcast = SimpleNamespace(
        value=unigrams._build_word_index(
            pa.table({"word": [b"the", b"and"], "n": [99, 9]})
        )
    )
    assert unigrams._look_up_common_words(
        broadcast, pa.array(["The cat and the hound", ""])
    ).to_pylist() == [
        {
            "n_words": 5,
            "n_known": 2,
            "log_counts": 4.0,
            "rare_words": [b"cat", b"and", b"hound"],
        },
        {"n_words": 0, "n_known": 0, "log_counts": 0.0, "rare_words": []},
    ]


def test_common_words_differing_by_one_byte_are_found_without_join():
    words = [
        b"a" * before + b"b" + b"a" * after
        for before in range(64)
        for after in range(64 - before)
    ]
    broadcast = SimpleNamespace(
        value=unigrams._build_word_index(
            pa.table({"word": words, "n": range(1, len(words) + 1)})
        )
    )
    actual = unigrams._look_up_common_words(broadcast, pa.array(words))
    assert actual.field("log_counts").to_pylist() == pytest.approx(
        np.log10(np.arange(len(words)) + 2)
    )
    assert len(actual.field("rare_words").flatten()) == 0
