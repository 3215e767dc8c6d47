"""Score document toxicity after reversing the obfuscation used to evade word blocklists.

The candidate features (cues) of a deobfuscated text are its words and their stems of three to eight characters.
Cues significantly associated with the toxic label feed a logistic regression with balanced class weights. A cue
is counted once per distinct word that contains it, and is upweighted in texts of below-average length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import run_start_mask
from ledgerloom.llm.corpus import (
    batch_udf,
    prepare_for_udf,
    map_batches,
    store,
    text_batches,
    valid_text,
)
from ledgerloom.llm.deobfuscation import (
    TextRestorer,
    train_character_model,
    restore_texts,
)
from ledgerloom.llm.strings import (
    Strings,
    Words,
    byte_class,
    dictionary_encode,
    list_array,
    struct_array,
)
from ledgerloom.session import task_rows

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
# Broadcast the labels up to this row count; above it, use a shuffle join.
_MAX_BROADCAST_LABELS = 2_000_000
_STEM_LENGTHS = range(3, 9)
# Cap on the multiplier applied to cue counts in short texts.
_MAX_LENGTH_WEIGHT = 8
# Minimum G-test statistic for a cue to be significant (a p-value of about 1/3,000).
_SIGNIFICANCE_THRESHOLD = 13.0
# Elastic net regularization strength (before dividing by the document count) and L1 ratio.
_PENALTY, _LASSO_SHARE = 0.6, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and the log odds that each cue adds to ``intercept``. Whole-word cues end in a space."""

    character_costs: np.ndarray
    usual_bytes: float
    cues: list[str]
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_cues: int = 20_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and an id is toxic
    if any of its rows is labelled toxic. The model keeps up to ``max_cues`` of the most significant cues. If there
    are none, e.g. when labels are missing or all one class, it predicts the smoothed toxic rate for every text.
    """
    character_costs = train_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    should_broadcast = labels.count() <= _MAX_BROADCAST_LABELS
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels) if should_broadcast else doc_labels, "doc_id"
    )
    is_toxic = (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    examples = store(
        restore_texts(labelled, character_costs, "text").select("text", is_toxic)
    )
    stats = examples.selectExpr(
        "count(*)", "count_if(toxic = 1)", "avg(octet_length(text))"
    )
    n_docs, n_toxic, avg_bytes = stats.first()

    cues = (
        _select_significant_cues(examples, n_docs, n_toxic, max_cues)
        if 0 < n_toxic < n_docs
        else []
    )
    if not cues:
        return ToxicityModel(
            character_costs,
            0,
            [],
            np.zeros(0),
            math.log((n_toxic + 0.5) / (n_docs - n_toxic + 1)),
        )

    features_udf = batch_udf(
        partial(_extract_features, pa.array(cues), avg_bytes),
        "cues array<string>, emphasis double",
    )
    class_weight = (
        n_docs / 2 / F.when(F.col("toxic") == 1, n_toxic).otherwise(n_docs - n_toxic)
    )
    features = (
        prepare_for_udf(examples)
        .withColumn("found", features_udf("text"))
        .select("toxic", "found.*")
    )
    counts = CountVectorizerModel.from_vocabulary(cues, "cues", "counts").transform(
        features
    )
    vectors = Interaction(
        inputCols=["emphasis", "counts"], outputCol="features"
    ).transform(counts)
    vectors = vectors.select(
        F.col("toxic").alias("label"), class_weight.alias("weight"), "features"
    )
    vectors = store(vectors.withMetadata("features", {}))
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY / n_docs,
        elasticNetParam=_LASSO_SHARE,
        standardization=False,
        maxIter=50,
    ).fit(vectors.coalesce(math.ceil(n_docs / task_rows(docs.sparkSession))))
    return ToxicityModel(
        character_costs,
        avg_bytes,
        cues,
        lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and the ``cues`` in the full deobfuscated text that increased it.

    Null or empty text gets the same score as any text without cues. Scoring depends only on the text, so
    duplicate rows and null ids need no special handling.
    """
    score_batch = partial(_score_texts, model, TextRestorer(model.character_costs))
    return prepare_for_udf(docs).withColumn(
        output,
        batch_udf(score_batch, "struct<score: double, cues: array<string>>")(
            valid_text()
        ),
    )


def _select_significant_cues(
    examples: DataFrame, n_docs: int, n_toxic: int, max_cues: int
) -> list[str]:
    counts = map_batches(
        prepare_for_udf(examples), _count_cues, "cue string, docs long, toxic long"
    )
    totals = counts.groupBy("cue").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )
    doc_count = F.col("docs")
    toxic_count = F.col("toxic")
    base_rate = n_toxic / n_docs
    g_statistic = 2 * (
        _g_test_term(toxic_count, doc_count * base_rate)
        + _g_test_term(doc_count - toxic_count, doc_count * (1 - base_rate))
    )
    significant = totals.filter(
        (toxic_count > doc_count * base_rate) & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    return [
        row.cue
        for row in significant.orderBy(g_statistic.desc(), "cue")
        .limit(max_cues)
        .collect()
    ]


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _extract_words_and_cues(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the distinct (text index, word id) pairs, and one array per cue type over the batch vocabulary.

    A stem is null if the word is no longer than the stem length.
    """
    words = Words.of(Strings.of(texts), _WORD_BYTES)
    word_ids, vocabulary = words.encode()
    vocabulary = vocabulary.cast(pa.string())
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    stems = [
        pc.if_else(
            word_lengths > size, pc.utf8_slice_codeunits(vocabulary, 0, size), None
        )
        for size in _STEM_LENGTHS
    ]
    return *_distinct_pairs(words.owner, word_ids), [
        pc.binary_join_element_wise(vocabulary, "", " "),
        *stems,
    ]


def _distinct_pairs(
    doc_idx: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_idx << 32 | ids)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in text_batches(batches):
        doc_idx, word_ids, cue_arrays = _extract_words_and_cues(batch["text"])
        for cue_array in cue_arrays:
            word_to_cue, cues = dictionary_encode(pc.fill_null(cue_array, ""))
            cue_doc_idx, cue_ids = _distinct_pairs(doc_idx, word_to_cue[word_ids])
            doc_counts = np.bincount(cue_ids)
            toxic_counts = np.bincount(cue_ids, batch["toxic"].to_numpy()[cue_doc_idx])
            is_cue = pc.binary_length(cues).to_numpy() > 0
            yield {
                "cue": cues.filter(is_cue),
                "docs": doc_counts[is_cue],
                "toxic": toxic_counts[is_cue],
            }


def _find_cues(cues: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and cue index for every cue matched by each distinct word in a text."""
    doc_idx, word_ids, cue_arrays = _extract_words_and_cues(texts)
    cue_ids = np.column_stack(
        [
            pc.fill_null(pc.index_in(cue_array, cues), -1).to_numpy()
            for cue_array in cue_arrays
        ]
    )
    matched_words = np.flatnonzero((cue_ids >= 0).any(axis=1)[word_ids])
    match_idx, cue_type = np.nonzero(cue_ids[word_ids[matched_words]] >= 0)
    return (
        doc_idx[matched_words[match_idx]],
        cue_ids[word_ids[matched_words[match_idx]], cue_type],
    )


def _length_weights(usual_bytes: float, texts: pa.Array) -> np.ndarray:
    return (usual_bytes / Strings.of(texts).lengths.clip(1)).clip(1, _MAX_LENGTH_WEIGHT)


def _build_cue_lists(
    cues: pa.Array, doc_idx: np.ndarray, cue_ids: np.ndarray, n_texts: int
) -> pa.Array:
    return list_array(
        np.searchsorted(doc_idx, np.arange(n_texts + 1)), cues.take(cue_ids)
    )


def _extract_features(cues: pa.Array, usual_bytes: float, texts: pa.Array) -> pa.Array:
    doc_idx, cue_ids = _find_cues(cues, texts)
    return struct_array(
        cues=_build_cue_lists(cues, doc_idx, cue_ids, len(texts)),
        emphasis=_length_weights(usual_bytes, texts),
    )


def _score_texts(
    model: ToxicityModel, restorer: TextRestorer, texts: pa.Array
) -> pa.Array:
    cues = pa.array(model.cues, pa.string())
    restored = restorer.restore(texts)
    (doc_idx, cue_ids), length_weights = _find_cues(cues, restored), _length_weights(
        model.usual_bytes, restored
    )
    log_odds = model.intercept + length_weights * np.bincount(
        doc_idx, model.weights[cue_ids], len(texts)
    )
    positive_matches = _distinct_pairs(
        doc_idx[model.weights[cue_ids] > 0], cue_ids[model.weights[cue_ids] > 0]
    )
    return struct_array(
        score=np.exp(-np.logaddexp(0, -log_odds)),
        cues=_build_cue_lists(cues, *positive_matches, len(texts)),
    )
