import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from ledgerloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    serialise_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_annotations,
    documents,
    generate_text,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def load_tiktoken_encoding(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, rank_file):
    rng = random.Random(1)
    path = Path(os.environ["TOKENIZER_DIR"], rank_file)
    fragments = [
        *"aaeehilnst 'T019.=-\n\t\r\x00\x1c\x85\xa0é▁漢😀�Ā",
        "'ll",
        "  ",
        "<unk>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = [
        *enumerate(
            [
                *texts,
                "a" * 20_001,
                " " * 3000 + "x",
                "=" * 777,
                generate_text(rng, 400_000),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = ByteBpe.from_rank_file(path)
    reference = load_tiktoken_encoding(path)

    encoded_df = encode_texts(documents(spark, rows), tokenizer)
    assert collect_annotations(encoded_df, "token_ids", rows) == {
        row: reference.encode_ordinary(row[1] or "") for row in rows
    }
    decoded_rows = (
        decode_tokens(encoded_df, tokenizer).select("text", "decoded").collect()
    )
    assert all(bytes(row.decoded) == (row.text or "").encode() for row in decoded_rows)


def test_merges_lowest_rank_first_and_skips_merges_for_exact_token_match(spark):
    tokenizer = ByteBpe(serialise_model([*SINGLE_BYTES, b"bc", b"ab", b"xyz"]))
    rows = [(1, "abc"), (2, "xyz"), (3, "xyzab")]
    token_ids = collect_annotations(
        encode_texts(documents(spark, rows), tokenizer), "token_ids", rows
    )
    assert [token_ids[row] for row in rows] == [[97, 256], [258], [120, 121, 122, 257]]
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
    assert (
        decode_tokens(
            spark.createDataFrame([(None,)], "token_ids array<int>"), tokenizer
        )
        .first()
        .decoded
        == b""
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model(SINGLE_BYTES[1:])
