"""Tests for the predefined queries and the corpus pipeline on sample tables."""

import os
import random
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.llm.test_byte_bpe import load_tiktoken_encoding
from tests.llm.test_language_models import reference_unigram_scores
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_suffix_dedup import brute_force_removal_masks

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def collect_by_doc_id(query, spark, data_dir):
    rows = query(spark, str(data_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(data_dir, "documents", "text")
    )
    return {row.doc_id: row for row in rows}


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture
def small(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_contamination", "nearest_embeddings"]
)
def test_queries_match_reference_sql(spark, sample, name):
    expected = run_sql(str(sample), getattr(queries_sql, name.upper()))
    assert_same_table(getattr(queries, name)(spark, str(sample)).toArrow(), expected)


@pytest.fixture(scope="module")
def toxic_and_flagged(spark, data_root):
    """Return the actual and predicted toxic IDs among the labelled held-out documents."""
    data_dir = data_root / "sf0.1"
    scores = collect_by_doc_id(queries.toxicity_scores, spark, data_dir)
    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert all(row.held_out == (fold(doc_id, 5) == 0) for doc_id, row in scores.items())
    toxic_ids = {
        doc_id for doc_id, label in labels.items() if label and scores[doc_id].held_out
    }
    return toxic_ids, {
        doc_id
        for doc_id in labels
        if scores[doc_id].predicted and scores[doc_id].held_out
    }


def test_toxicity_precision_on_held_out_documents(toxic_and_flagged):
    toxic_ids, flagged_ids = toxic_and_flagged
    assert len(toxic_ids & flagged_ids) >= 0.95 * len(flagged_ids)


@pytest.mark.parametrize(
    "recall",
    [0.9, pytest.param(0.95, marks=pytest.mark.xfail(reason="0.93 from 3,200 labels"))],
)
def test_toxicity_recall_on_held_out_documents(toxic_and_flagged, recall):
    toxic_ids, flagged_ids = toxic_and_flagged
    assert len(toxic_ids & flagged_ids) >= recall * len(toxic_ids)


def test_language_detection_accuracy_on_held_out_documents(spark, sample):
    languages = read_column_by_id(sample, "documents", "lang")
    held_out = [
        row
        for row in collect_by_doc_id(queries.document_languages, spark, sample).values()
        if row.held_out
    ]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98


def test_language_model_scores_match_reference_and_meet_compression_target(
    spark, sample
):
    scores = collect_by_doc_id(queries.language_model_scores, spark, sample)
    texts = read_column_by_id(sample, "documents", "text")
    training_texts = [text for doc_id, text in texts.items() if fold(doc_id, 7) != 2]
    actual = [
        (scores[doc_id].n_tokens, scores[doc_id].n_known, scores[doc_id].base_score)
        for doc_id in texts
    ]
    assert actual == reference_unigram_scores(training_texts, texts.values())
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores.values() if not row.held_out
    )
    assert (
        np.median([row.bits_per_byte for row in scores.values() if row.held_out]) < 2.6
    )


def test_token_digests_match_tiktoken(spark, small):
    encoding = load_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )
    actual = collect_by_doc_id(queries.token_round_trips, spark, small)
    for doc_id, text in read_column_by_id(small, "documents", "text").items():
        token_ids = encoding.encode_ordinary(text)
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        ]
        assert actual[doc_id] == (doc_id, len(token_ids), *digests)


def test_repeated_bytes_match_brute_force(spark, sample):
    actual = collect_by_doc_id(queries.repeated_bytes, spark, sample)
    for (doc_id, text), mask in brute_force_removal_masks(
        read_column_by_id(sample, "documents", "text").items(), 100
    ).items():
        digest = sha256(np.frombuffer(text.encode(), np.uint8)[~mask]).hexdigest()
        n_spans = np.diff(mask, prepend=False, append=False).sum() // 2
        assert actual[doc_id] == (doc_id, len(mask), mask.sum(), n_spans, digest)


def test_near_duplicates_match_brute_force(spark, small):
    actual = collect_by_doc_id(queries.near_duplicates, spark, small)
    expected = brute_force_clusters(
        list(read_column_by_id(small, "documents", "text").items())
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        row[0]: result for row, result in expected.items()
    }


def test_small_corpus_fits_in_one_shard(spark, small):
    rows = collect_by_doc_id(queries.document_shards, spark, small).values()
    assert {row[2:] for row in rows} == {
        (1, "", 0, len(rows), sum(row.n_bytes for row in rows), False)
    }


def run_pipeline(spark, data_dir, rows, benchmark_text):
    records = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text, lang in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )
    for name in ("language", "deduplicated", "keeper"):
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(8)
    original, passage, benchmark_text, prefix_a, prefix_b = (
        generate_text(rng, n) for n in (200, 60, 15, 100, 150)
    )
    texts = {
        1: original,
        2: original,
        3: original + " again",
        4: f"{prefix_a} {passage}",
        5: f"{prefix_b}.{passage}",
        6: f"{generate_text(rng, 50)} {benchmark_text}",
        7: "1234 5678",
        8: passage[:150],
    }
    rows = [(doc_id, text, "aa") for doc_id, text in texts.items()] + [
        (9, "только чужие буквы", None)
    ]
    result = run_pipeline(
        spark, tmp_path, rows + [(*row, None) for row in EDGE_CASE_ROWS], benchmark_text
    )

    output_texts = {row.doc_id: row.text for row in result if row.doc_id in range(10)}
    assert output_texts == {1: original, 4: texts[4], 5: f"{prefix_b}."}
    assert sorted(row.doc_id or 0 for row in result if row.doc_id not in range(10)) == [
        0,
        9004,
        9006,
        9007,
        9008,
        9008,
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)
    assert all(row.n_chars == len(row.text) for row in result)
    assert {(row.language, row.deduplicated, row.keeper) for row in result} == {
        ("language", "deduplicated", "keeper")
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], "an item") == []
