import random

import pytest

from ledgerloom.llm.sharding import (
    HASH_BITS,
    assign_shards,
    document_hash,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_annotations, documents


def generate_corpus(n_docs):
    rng = random.Random(3)
    return [
        (doc_id, "é" * rng.choice([40, rng.randrange(200)])) for doc_id in range(n_docs)
    ]


def reference_shard_assignments(entries, max_bytes, prefix=""):
    """Map each hash to its shard's ID, prefix length, row count, byte size and overflow flag."""
    n_bytes = sum(size for _, size in entries)
    if n_bytes <= max_bytes or len({doc_hash for doc_hash, _ in entries}) == 1:
        shard = (
            int("1" + prefix, 2),
            len(prefix),
            len(entries),
            n_bytes,
            n_bytes > max_bytes,
        )
        return {doc_hash: shard for doc_hash, _ in entries}
    left, right = (
        [entry for entry in entries if entry[0].startswith(prefix + bit)]
        for bit in "01"
    )
    return reference_shard_assignments(
        left, max_bytes, prefix + "0"
    ) | reference_shard_assignments(right, max_bytes, prefix + "1")


@pytest.mark.parametrize("directory_bits", [4, 12])
def test_only_oversized_buckets_are_split(spark, directory_bits):
    rows = (
        generate_corpus(300)
        + EDGE_CASE_ROWS
        + [(500, "x" * 3_000_000)]
        + [(501, "the same row")] * 200
    )
    docs_df = documents(spark, rows)
    hashed_rows = docs_df.select("doc_id", "text", document_hash()).collect()
    hash_by_row = {
        (doc_id, text): format(value, f"0{HASH_BITS}b")
        for doc_id, text, value in hashed_rows
    }
    expected = reference_shard_assignments(
        [(hash_by_row[row], len((row[1] or "").encode())) for row in rows], 2000
    )
    actual = collect_annotations(
        assign_shards(docs_df, 2000, directory_bits), "shard", rows
    )
    assert actual == {row: expected[hash_by_row[row]] for row in rows}
    assert {doc_id for (doc_id, _), shard in actual.items() if shard.overflows} == {
        500,
        501,
    }


def test_writes_one_file_per_shard_within_size_limit(spark, tmp_path):
    write_shards(documents(spark, generate_corpus(100)), str(tmp_path / "shards"), 4000)
    sizes_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "shard", "octet_length(text) as size"
    )
    totals = sizes_df.groupBy("shard").sum("size").collect()
    assert sizes_df.count() == 100 and max(total for _, total in totals) <= 4000
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(totals) > 2


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, [])).collect() == []
