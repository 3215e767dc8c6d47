"""Test exact arithmetic against Python's Decimal across the full range of the column types."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from ledgerloom.functions import decimals
from ledgerloom.tables import AMOUNT, USD
from tests.builders import dollars, make_df, collect_mapping, collect_records

seeded_rngs = st.randoms(use_true_random=True)


def number(rng, precision, scale):
    return Decimal(rng.randrange(-(10**precision) + 1, 10**precision)).scaleb(-scale)


def random_factors(rng):
    if rng.random() < 0.4:
        return Decimal(rng.randrange(-9, 10)) / 4, number(rng, 1, 10)
    precision = rng.randint(1, 38)
    return number(rng, precision, 18), number(
        rng, rng.randint(1, min(38, 55 - precision)), 10
    )


def evaluate_expression(schema, rows, expression):
    return [
        row["result"]
        for row in collect_records(
            make_df(schema, rows).select(expression.alias("result"))
        )
    ]


@given(seeded_rngs)
def test_products_are_rounded_once(rng):
    rows = [random_factors(rng) for _ in range(3000)] + [
        (Decimal(1), Decimal("9" * 28 + ".9999999999"))
    ]
    assert evaluate_expression(
        f"a {AMOUNT}, p {USD}", rows, decimals.usd_value("a", "p")
    ) == [dollars(a * p) for a, p in rows]


@given(seeded_rngs)
def test_sums_of_products_are_rounded_once(rng):
    rows = [(rng.randrange(1500), *random_factors(rng)) for _ in range(3000)]
    rows += [(-1, Decimal(1), Decimal(1)), (-1, Decimal("-0.5"), Decimal("1e-10"))]
    expected = defaultdict(Decimal)
    for group, amount, price in rows:
        expected[group] += amount * price
    totals = (
        make_df(f"g int, a {AMOUNT}, p {USD}", rows)
        .groupBy("g")
        .agg(decimals.total_value("a", "p").alias("t"))
    )
    assert collect_mapping(totals, "g", "t") == {
        group: dollars(total) for group, total in expected.items()
    }


@given(seeded_rngs)
def test_addition_subtraction_and_negation_preserve_precision(rng):
    pairs = [
        (number(rng, rng.choice([1, 20, 38]), 18), number(rng, rng.randint(1, 38), 18))
        for _ in range(2000)
    ]
    rows = [(a, b) for a, b in pairs if abs(a) + abs(b) < 10**20]
    schema = f"a {AMOUNT}, b {AMOUNT}"
    assert evaluate_expression(schema, rows, decimals.add("a", "b")) == [
        a + b for a, b in rows
    ]
    assert evaluate_expression(schema, rows, decimals.subtract("a", "b")) == [
        a - b for a, b in rows
    ]
    assert evaluate_expression(
        schema, [(abs(a), b) for a, b in rows], decimals.negate("a")
    ) == [-abs(a) for a, _ in rows]


@given(seeded_rngs)
def test_gains_are_rounded_once(rng):
    rows = [
        (number(rng, rng.randint(1, 24), 10), number(rng, rng.randint(1, 30), 10))
        for _ in range(2000)
    ]
    rows += [
        (Decimal(4), Decimal(3)),
        (Decimal("1.000000005"), Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]
    expected = [
        (
            ((new - old) * 100 / old).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if old > 0
            else None
        )
        for new, old in rows
    ]
    assert (
        evaluate_expression(f"n {USD}, o {USD}", rows, decimals.percent_gain("n", "o"))
        == expected
    )


def test_exact_value_sorts_at_full_precision():
    rows = [
        (Decimal(units).scaleb(-18), Decimal("1e-10"))
        for units in (3, -1, 10**18, 2, 10**18 - 1)
    ]
    sorted_df = make_df(f"a {AMOUNT}, p {USD}", rows).orderBy(
        decimals.exact_value("a", "p")
    )
    assert [row["a"] for row in collect_records(sorted_df)] == sorted(
        a for a, _ in rows
    )


def test_equal_ratios_have_equal_sort_keys():
    rows = [
        (Decimal("0.1"), Decimal("0.3")),
        (Decimal(1), Decimal(3)),
        (Decimal("0.7"), Decimal("2.1")),
    ]
    first_key, *other_keys = evaluate_expression(
        f"n {USD}, d {USD}", rows, decimals.ratio_sort_key("n", "d")
    )
    assert other_keys == [first_key, first_key]


def test_usd_value_raises_on_overflow():
    with pytest.raises(ArithmeticException):
        make_df(f"a {AMOUNT}, p {USD}", [(Decimal(10**19), Decimal(10**9))]).select(
            decimals.usd_value("a", "p")
        ).collect()


def test_parse_decimal_parses_valid_text_and_returns_null_otherwise():
    valid_cases = {
        "1": "1",
        "+.5": "0.5",
        "2.": "2",
        "-1E2": "-100",
        "5e-19": "1e-18",
        "1e-999999999": "0",
        "0e99": "0",
    }
    invalid_cases = [
        "",
        ".",
        "1e",
        "1 ",
        "1\n",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1,5",
        "١",
        "1e20",
        "1e999999999",
    ]
    parsed = evaluate_expression(
        "t string",
        [(text,) for text in [*valid_cases, *invalid_cases]],
        decimals.parse_decimal("t", AMOUNT),
    )
    assert parsed == [*map(Decimal, valid_cases.values()), *[None] * len(invalid_cases)]
