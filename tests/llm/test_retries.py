"""Tests for corpus operators when tasks fail after emitting rows and are retried, as on executor loss."""

from ledgerloom.llm.decontamination import contamination_report
from ledgerloom.llm.recompression import remove_repeated_passages
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_repetitive_corpus
from tests.llm.test_recompression import brute_force_kept_words
from tests.test_retries import inject_task_failure


def test_task_retry_does_not_miss_repeated_passages(spark):
    rows = generate_repetitive_corpus(21)
    actual = remove_repeated_passages(
        inject_task_failure(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert {
        row[:2]: row.deduplicated.text.encode().split() for row in actual
    } == brute_force_kept_words(rows, 13)


def test_task_retry_does_not_index_documents_twice(spark):
    docs_df = inject_task_failure(
        spark.createDataFrame(
            [(doc_id, "a leaked item") for doc_id in range(30)], DOCUMENTS_SCHEMA
        )
    )
    report_df = contamination_report(
        docs_df,
        spark.createDataFrame([(7, "leaked item")], "item_id long, text string"),
    )
    assert sorted(report_df.collect()) == [(doc_id, 3, 2, [7]) for doc_id in range(30)]
