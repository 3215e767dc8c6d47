from datetime import date, datetime

import pytest

from ledgerloom.functions.times import (
    HOUR,
    MICROSECOND,
    Ticks,
    month_ends,
    parse_time,
    to_utc,
)
from tests.builders import NOW, ago, make_df, collect_mapping


def test_parse_time_handles_valid_and_invalid_strings():
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-10-01 12:05": datetime(2024, 10, 1, 12, 5),
        "2024-10-01T12:05Z": datetime(2024, 10, 1, 12, 5),
        "2024-10-01T12:05-08:00": datetime(2024, 10, 1, 20, 5),
        "2024-10-01T12:05:06.25+05:30": datetime(2024, 10, 1, 6, 35, 6, 250000),
    }
    invalid_cases = [
        "2025-02-29",
        "2025-01-01T24:00",
        "2025-01-01T10:00:60",
        "12:00:00",
        "2025",
        "now",
        "01/02/2025",
    ]
    input_df = make_df("t string", [(text,) for text in [*valid_cases, *invalid_cases]])
    expected = {text: to_utc(ts) for text, ts in valid_cases.items()} | dict.fromkeys(
        invalid_cases
    )
    assert (
        collect_mapping(input_df.withColumn("at", parse_time("t")), "t", "at")
        == expected
    )

    expected["01/02/2025"] = to_utc(date(2025, 2, 1))
    assert (
        collect_mapping(
            input_df.withColumn("at", parse_time("t", ["dd/MM/yyyy"])), "t", "at"
        )
        == expected
    )


def test_tick_boundaries_are_inclusive():
    ticks = Ticks(ago(hours=2), NOW, HOUR)
    expected = {
        ago(days=9): (0, False),
        ago(hours=2): (0, True),
        ago(hours=2) + MICROSECOND: (1, False),
        NOW: (2, True),
        NOW + HOUR: (3, False),
    }
    timestamps_df = make_df("at timestamp", [(ts,) for ts in expected])
    result_df = timestamps_df.withColumns(
        {"no": ticks.first_from("at"), "is_tick": ticks.contains("at")}
    )
    assert collect_mapping(result_df, "at", "no", "is_tick") == expected


def test_ticks_between_two_times():
    ticks = Ticks(ago(hours=5), NOW, HOUR)
    subrange = ticks.between(ago(minutes=200), ago(minutes=30))
    assert (subrange.start, subrange.last, subrange.count) == (
        ago(hours=3),
        ago(hours=1),
        3,
    )
    assert ticks.between(ago(minutes=50), ago(minutes=10)) is None
    with pytest.raises(ValueError):
        Ticks(NOW, ago(hours=1), HOUR)


def test_month_ends_cross_year_boundary():
    assert month_ends(date(2024, 11, 30), date(2024, 12, 1)) == [
        to_utc(date(2024, 12, 1)),
        to_utc(date(2025, 1, 1)),
    ]
