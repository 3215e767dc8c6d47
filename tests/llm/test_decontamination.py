import random
import re

import pytest

from ledgerloom.llm.decontamination import contamination_report, drop_contaminated
from ledgerloom.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, BENCHMARK_ITEM),
    (10, BENCHMARK_ITEM),
    (9, "Três-palavras só"),
    (8, "?!"),
    (7, None),
    (None, "solitary"),
    (2, BENCHMARK_ITEM[4:-7]),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def test_report_counts_matched_words_and_lists_benchmark_items(spark, benchmark):
    rows = [
        (1, f"Before. {BENCHMARK_ITEM.upper().replace(' ', ',  ')} after"),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven twelve três palavras só TRÊS palavras só"),
        (4, generate_text(random.Random(1), 500_000) + " " + BENCHMARK_ITEM[8:]),
        *EDGE_CASE_ROWS,
    ]
    report = contamination_report(documents(spark, rows), benchmark).collect()
    assert sorted(tuple(row) for row in report if row.n_hit) == [
        (1, 14, 12, [2, 10]),
        (3, 9, 3, [9]),
        (4, 500_010, 10, [10]),
        (9004, 1, 1, []),
    ]
    clean_rows = [(row.n_words, row.item_ids) for row in report if not row.n_hit]
    assert sorted(clean_rows) == [
        (n_words, []) for n_words in (0, 0, 0, 0, 2, 5, 9, 40, 40, 42, 45, 45)
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, benchmark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sorted(repr(row[:2]) for row in clean_df.collect()) == sorted(
        repr(row) for row in rows if row[1] != BENCHMARK_ITEM
    )


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).collect() == []
    assert contamination_report(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
    ).collect() == [(1, 12, 0, [])]


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_search_matches_full_scan(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcd", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    phrases = [
        (phrase_id, rng.choices("abcde", k=phrase_id % 5)) for phrase_id in range(40)
    ]
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        spark.createDataFrame(phrases, "phrase_id long, terms array<string>"),
        slop,
        block_bytes=400,
    )
    expected = [
        (doc_id, phrase_id, *match.span(1))
        for doc_id, text in rows
        for phrase_id, terms in phrases
        for match in re.finditer(f"(?=({'.*?'.join(terms)}))", text.replace(" ", ""))
        if 0 < len(match[1]) <= len(terms) + slop
    ]
    assert sorted(map(tuple, matches_df.drop("text_hash").collect())) == sorted(
        expected
    )
