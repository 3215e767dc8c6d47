"""Small synthetic corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "text_hash",
    "start",
    "end",
    "spans",
    "anchor",
    "digest",
    "node",
    "label",
    "keeper",
    "hash",
    "slot",
    "entry",
    "found_shard",
    "leak",
    "word",
    "row",
    "n",
    "deduplicated_spans",
    "duplicates_class",
    "odd.name",
]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "solitary"),
    (9005, "12 345 ?! \x00"),
    (9006, "İstanbul ẞ 漢字かな 😀😀 é x"),
    (9007, "a row that comes twice " * 9),
    (9007, "a row that comes twice " * 9),
    (9008, "one of two texts under a single id " * 5),
    (9008, "another of two texts under a single id " * 5),
    (None, "a text without any id at all " * 6),
    (None, None),
]


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, **options) -> str:
    return " ".join(generate_words(rng, num_words, **options))


def generate_repetitive_corpus(seed: int, num_docs: int = 90) -> list[tuple]:
    """Generate a corpus of repetitive documents with shuffled IDs.

    Includes exact and near duplicates, a widely shared passage, periodic texts and texts with a two-word vocabulary.
    """
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 30, syllables="çé ñu ßo 漢 ar")
    texts = [generate_text(rng, 80)]
    while len(texts) < num_docs:
        words = rng.choice(texts).split(" ")
        split_index = rng.randrange(len(words))
        texts += rng.choices(
            [
                generate_text(rng, rng.randint(1, 120)),
                " ".join(words),
                " ".join([*words[:split_index], "edit", *words[split_index + 1 :]]),
                rng.choice(["\n", "  ", " "]).join(words[split_index:])
                + " "
                + generate_text(rng, 9),
                f"{generate_text(rng, rng.randint(0, 25))} {shared_passage} {generate_text(rng, rng.randint(0, 25))}",
                f"{generate_text(rng, rng.randint(1, 3), syllables='la li')} "
                * rng.randint(5, 300),
                " ".join(rng.choices(["yes", "noooooooooooo"], k=rng.randint(10, 150))),
            ],
            weights=[2, 1, 2, 2, 4, 1, 1],
        )
    return list(zip(rng.sample(range(-20, 500), num_docs), texts))


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame of documents with extra columns whose names collide with the operators' internal columns."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], f"{schema}, {extra_ddl}"
    )


def collect_annotations(result_df, output_column: str, input_rows: list[tuple]) -> dict:
    """Map each (doc_id, text) to its ``output_column`` value, asserting that input rows and columns are preserved."""
    result_rows = result_df.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in result_rows) == sorted(
        repr(row[:2]) for row in input_rows
    )
    assert all(
        row[name] == name for row in result_rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert set(result_df.columns) - {"lang"} == {
        "doc_id",
        "text",
        output_column,
        *CONFLICTING_COLUMN_NAMES,
    }
    annotations = {(row.doc_id, row.text): row[output_column] for row in result_rows}
    assert all(
        row[output_column] == annotations[row.doc_id, row.text] for row in result_rows
    )
    return annotations
