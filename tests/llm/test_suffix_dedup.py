import os
import random
import tracemalloc

import numpy as np
import pytest

from ledgerloom.llm.induced_sorting import sort_suffixes
from ledgerloom.llm.spill import (
    SPILL_FOLDER_SETTING,
    DiskQueue,
    SpillConfig,
    spill_folder,
)
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_text,
    generate_repetitive_corpus,
)


def brute_force_removal_masks(rows, length):
    """Return a boolean mask of the bytes to remove for each (doc_id, text) pair."""
    seen, masks = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        masks[doc_id, text] = mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = True
            seen.add(data[start : start + length])
    return masks


def assert_matches_brute_force(spark, rows, length, **options):
    actual = collect_annotations(
        remove_repeated_bytes(documents(spark, rows), length, **options),
        "deduplicated",
        rows,
    )
    for (doc_id, text), mask in brute_force_removal_masks(rows, length).items():
        result, data = actual[doc_id, text], (text or "").encode()
        assert bytes(result.kept) == np.frombuffer(data, np.uint8)[~mask].tobytes()
        assert (result.n_bytes, result.n_removed) == (len(data), mask.sum())
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        assert [boundary for span in result.spans for boundary in span] == boundaries
        kept_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(data)])
        assert result.text == "".join(
            data[start:end].decode(errors="ignore") for start, end in kept_spans
        )


@pytest.mark.parametrize("length", [12, 100])
def test_removed_bytes_match_brute_force(spark, length):
    rows = generate_repetitive_corpus(length) + [
        row for row in EDGE_CASE_ROWS if row[0] != 9008 or length == 100
    ]
    assert_matches_brute_force(
        spark, [*rows, (600, "é" * 51), (601, "z" * 101), (602, "y" * 100)], length
    )


def test_hot_anchor_salting_and_shard_spilling_do_not_change_results(spark):
    assert_matches_brute_force(
        spark,
        generate_repetitive_corpus(5, 50),
        100,
        shard_bytes=1500,
        memory_bytes=32 << 10,
    )


def test_detects_duplicates_at_end_of_very_long_text(spark):
    long_text = generate_text(random.Random(1), 400_000)
    assert_matches_brute_force(
        spark, [(1, long_text[-200:]), (2, long_text + long_text[70_000:70_300])], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


@pytest.mark.parametrize("memory_bytes", [1 << 10, 8 << 10, 1 << 26])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    rng = random.Random(memory_bytes)
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_inputs = [
        bytes(rng.choices(range(rng.choice([2, 3, 256])), k=rng.randrange(150)))
        for _ in range(12)
    ]
    for data in [
        b"",
        b"\x00",
        b"\xff" * 40,
        b"banana",
        b"abc" * 30,
        fibonacci[-1],
        *random_inputs,
    ]:
        limit = rng.choice([1, 7, 1000])
        positions, lcp = sort_suffixes(
            np.frombuffer(data, np.uint8),
            limit,
            SpillConfig(str(tmp_path), memory_bytes),
        )
        expected = sorted(range(len(data)), key=lambda start: data[start:])
        full_lcp = [
            len(os.path.commonprefix([data[a:], data[b:]]))
            for a, b in zip([len(data), *expected], expected)
        ]
        assert (positions.tolist(), lcp.tolist()) == (
            expected,
            [min(length, limit) for length in full_lcp],
        )


def test_external_sort_stays_within_memory_budget_and_removes_spill_files(tmp_path):
    data = np.random.default_rng(0).integers(0, 4, 600_000, dtype=np.uint8)
    spill_config = SpillConfig(str(tmp_path), 512 << 10)
    sort_suffixes(data[:2000], 20, spill_config)
    tracemalloc.start()
    positions, _ = sort_suffixes(data, 20, spill_config)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    text = data.tobytes()
    assert all(
        text[a : a + 40] < text[b : b + 40]
        for a, b in zip(positions[:-1].tolist(), positions[1:].tolist())
    )
    assert peak_bytes < spill_config.memory_bytes < positions.nbytes / 4
    assert not list(tmp_path.iterdir())


def test_disk_queue_is_fifo_for_equal_priorities_across_spills(tmp_path):
    queue = DiskQueue(SpillConfig(str(tmp_path), 4 << 10))
    rng = random.Random(2)
    pushed = [
        (rng.randrange(9), np.arange(10 * i, 10 * i + rng.randint(1, 10)))
        for i in range(200)
    ]
    for priority, items in pushed:
        queue.push(priority, items)
    popped = []
    while queue:
        popped += queue.pop().tolist()
    queue.close()
    assert popped == [
        item
        for _, items in sorted(pushed, key=lambda entry: entry[0])
        for item in items
    ]


def test_spilling_requires_mounted_directory(spark, setting):
    setting(SPILL_FOLDER_SETTING, "hdfs://made-up-host/spill")
    with pytest.raises(RuntimeError, match="mounted"):
        spill_folder(spark)
