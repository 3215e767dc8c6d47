import random
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_text,
)

# Three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "str ung sch ein pf ä",
    "cc": "при вет мир да ко",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text_in_language(lang, num_words, seed=0):
    return generate_text(random.Random(seed), num_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text_in_language(lang, 200, n), lang)
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 5, 1)
    ]
    return train_language_profiles(
        documents(
            spark,
            [
                *rows,
                (None, None, "bb"),
                (99, generate_text_in_language("bb", 900), None),
            ],
            LABELLED_SCHEMA,
        )
    )


def run_language_id(spark, profiles, rows):
    return collect_annotations(
        identify_languages(documents(spark, rows), profiles), "language", rows
    )


def test_creates_spans_for_foreign_passages_but_not_loanwords(spark, profiles):
    parts = [
        f"{generate_text_in_language('aa', 40)} schein {generate_text_in_language('aa', 40)}",
        generate_text_in_language("bb", 12),
        "мир",
        generate_text_in_language("aa", 6),
    ]
    row = (1, "İİ😀 " + ". ".join(parts).upper())
    prediction = run_language_id(spark, profiles, [row])[row]
    assert [span.lang for span in prediction.spans] == ["aa", "bb", "cc", "aa"]
    assert [
        row[1][span.start : span.end].lower() for span in prediction.spans[1:]
    ] == parts[1:]
    assert prediction.lang == "aa" and 0.7 < prediction.score < 0.9


def test_handles_edge_case_texts(spark, profiles):
    rows = [
        (1, "漢字 かな"),
        (
            2,
            generate_text_in_language("aa", 20_000)
            + " "
            + generate_text_in_language("bb", 60_000),
        ),
        *EDGE_CASE_ROWS,
    ]
    predictions = {
        doc_id: result
        for (doc_id, _), result in run_language_id(spark, profiles, rows).items()
    }
    assert [predictions[doc_id] for doc_id in (9001, 9002, 9003, 9005)] == [
        ("und", 0, [])
    ] * 4
    assert predictions[1] == ("aa", 0, [(0, 5, "und")])
    assert predictions[2].lang == "bb" and len(predictions[2].spans) == 2


def test_handles_empty_input_and_empty_training_data(spark, profiles):
    assert run_language_id(spark, profiles, []) == {}
    empty_profiles = train_language_profiles(documents(spark, [], LABELLED_SCHEMA))
    assert run_language_id(spark, empty_profiles, [(1, "word")]) == {
        (1, "word"): ("und", 0, [(0, 4, "und")])
    }


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="distinct"):
        train_language_profiles(
            documents(spark, [(n, "text", str(n)) for n in range(4)], LABELLED_SCHEMA),
            max_languages=3,
        )


def test_viterbi_matches_brute_force_optimum():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 60)
    scores = -3 * rng.random((3, 40))
    ids = rng.integers(0, 40, lengths.sum())

    def score_path(path, observations):
        return scores[list(path), observations].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    split_indices = np.cumsum(lengths)[:-1]
    for path, observations in zip(
        np.split(viterbi_decode(scores, ids, lengths, 1.5), split_indices),
        np.split(ids, split_indices),
    ):
        assert score_path(path, observations) == pytest.approx(
            max(
                score_path(p, observations)
                for p in product(range(3), repeat=len(observations))
            )
        )
