import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerloom.llm.probminhash import Shingles
from ledgerloom.llm.strings import Strings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_words,
    generate_text,
)


def count_shingles(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def probability_jaccard(x, y):
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        freq
        / sum(
            other_freq * max(c / a, d / b) for (c, d), other_freq in count_pairs.items()
        )
        for (a, b), freq in count_pairs.items()
        if a and b
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


def generate_near_duplicate_corpus(seed):
    """Generate near-duplicates above and below the threshold, an edit chain, a large cluster and shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = generate_words(rng, rng.randint(60, 200))
        texts += [
            words,
            *(apply_random_edits(rng, words, rng.randint(0, 5)) for _ in range(3)),
        ]
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    base_words = generate_words(rng, 100)
    boilerplate = generate_words(rng, 80)
    texts += [apply_random_edits(rng, base_words, rng.randint(0, 3)) for _ in range(60)]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 60)) for _ in range(25)]
    texts += [["Spam"] * count + generate_words(rng, 8) for count in (20, 90, 100)]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def brute_force_clusters(rows):
    counts = {text or "": count_shingles(text) for _, text in rows}
    clusters = {text: {text} for text in counts}
    for left, right in combinations(counts, 2):
        if not counts[left].keys().isdisjoint(counts[right]):
            if probability_jaccard(counts[left], counts[right]) >= 0.8 - 1e-9:
                clusters |= dict.fromkeys(
                    clusters[left] | clusters[right], clusters[left] | clusters[right]
                )
    members = {
        row: [doc_id for doc_id, text in rows if (text or "") in clusters[row[1] or ""]]
        for row in rows
    }
    return {
        row: (min(set(ids) - {None}, default=None), len(ids))
        for row, ids in members.items()
    }


@pytest.mark.parametrize("block_texts", [256, 7])
def test_clusters_match_brute_force(spark, block_texts):
    rows = generate_near_duplicate_corpus(block_texts) + EDGE_CASE_ROWS
    clustered_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_annotations(
        clustered_df, "duplicates", rows
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_including_very_long_texts(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 400_000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (4, long_text[:800_000] + generate_text(rng, 250_000)),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    id_counts = Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    )
    assert id_counts == Counter(
        [3, 4, 9001, 9003, 9004, 9005, 9006, 9007, 9008, 9008, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(6)
    prefix = generate_text(rng, 60)
    phrase = " we sing the same refrain"
    texts = [
        prefix + phrase * 2,
        prefix + phrase * 30,
        generate_text(rng, 60) + phrase * 30,
        "two words",
        "",
    ]
    shingles = Shingles.of(Strings.of(pa.array(texts)), 5)
    signatures = shingles.signatures(4096)
    for left, right in combinations(range(4), 2):
        expected = probability_jaccard(
            count_shingles(texts[left]), count_shingles(texts[right])
        )
        assert shingles.similarity(left, right) == pytest.approx(expected)
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            expected, abs=0.03
        )
    assert (shingles[1:2].signatures(4096) == signatures[1]).all()
