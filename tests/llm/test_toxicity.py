import random

import pytest

from ledgerloom.llm.deobfuscation import restore_texts
from ledgerloom.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_words,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults and their obfuscated spellings are synthetic test data.
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot": "idiot",
    "i d i o t": "idiot",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "id-iot": "idiot",
    "id--i_ot": "idiot",
    "iddiot": "idiot",
    "$tup1d": "stupid",
    "s.t.u.p.1.d": "stupid",
    "STUUUUPIIID": "stupid",
    "ssttuuppiidd": "stupid",
    "c10wn": "clown",
    "c-l-0-w-n": "clown",
    "cl0000wn": "clown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(400):
        words = generate_words(rng, rng.randint(10, 80)) + [
            str(rng.randrange(3000)),
            "mp3",
        ]
        words += (
            rng.sample(["idiot", "stupid", "clown"], rng.randint(1, 2))
            if doc_id % 5 == 0
            else []
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(380)] + [
        (0, 0),
        (390, None),
        (None, 1),
        (9001, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    expected = {
        f"Bade {obfuscated}, kilo!": f"bade {word}, kilo!"
        for obfuscated, word in OBFUSCATIONS.items()
    }
    expected |= {
        text: text
        for text in ["mp3 from 2019 for $15", "1 2 3 4", "bade! kilo | muna", ""]
    } | {None: ""}
    expected |= {text: text for text in ["stupid-clown", "idiot...clown", "3.14 - 2"]}
    rows = list(enumerate(expected))
    actual = collect_annotations(
        restore_texts(documents(spark, rows), model.character_costs), "restored", rows
    )
    assert {text: restored for (_, text), restored in actual.items()} == expected


def test_detects_obfuscated_toxicity_in_unseen_and_very_long_texts(spark, model):
    rng = random.Random(9)
    toxic_texts = [
        f"{generate_text(rng, 30)} {obfuscated} {generate_text(rng, 5)}"
        for obfuscated in OBFUSCATIONS
    ]
    toxic_texts.append(generate_text(rng, 400_000) + " 1diot")
    rows = [
        *enumerate(toxic_texts + [generate_text(rng, 60) for _ in range(30)]),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_annotations(
        score_toxicity(documents(spark, rows), model), "toxicity", rows
    )
    assert {text for (_, text), result in actual.items() if result.score >= 0.5} == set(
        toxic_texts
    )
    assert "idiot " in actual[rows[0]].cues
    assert 0 < actual[9001, None].score == actual[9002, ""].score < 0.1


def test_score_defaults_to_prior_without_labels(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(
        documents(spark, [(1, "s0me text")]), model
    ).first().toxicity == (pytest.approx(1 / 3), [])
    assert score_toxicity(documents(spark, []), model).collect() == []
