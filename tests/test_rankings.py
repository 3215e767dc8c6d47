"""Test rank streaks against reference leaderboards computed for each valuation run."""

import random
from itertools import groupby

import pytest

from ledgerloom.analytics.rankings import top_rank_streaks
from ledgerloom.tables import VALUE_HISTORY
from tests.builders import ago, make_df, collect_tuples, value


@pytest.mark.parametrize("run_count", [1, 32, 77])
def test_top_rank_streaks_with_sparse_history(run_count):
    rng = random.Random(run_count)
    run_times = [ago(hours=hours_ago) for hours_ago in range(run_count, 0, -1)]
    history = [
        value(f"u{n}", rng.randrange(-3, 12), ts)
        for ts in run_times
        for n in rng.sample(range(40), 2)
    ]

    latest_values, ranks = {}, {}
    for ts in run_times:
        latest_values |= {
            row["user_id"]: row["total_value_usd"]
            for row in history
            if row["calculated_at"] == ts
        }
        for user, user_value in latest_values.items():
            ranks[user, ts] = 1 + len(
                {
                    other_value
                    for other_value in latest_values.values()
                    if other_value > user_value
                }
            )
    expected = set()
    for user in latest_values:
        for is_top_ranked, streak in groupby(
            run_times, lambda ts: ranks.get((user, ts), 99) <= 3
        ):
            runs = list(streak)
            if is_top_ranked:
                best_rank = min(ranks[user, ts] for ts in runs)
                expected.add(
                    (
                        user,
                        runs[0],
                        runs[-1],
                        len(runs),
                        best_rank,
                        runs[-1] == run_times[-1],
                    )
                )

    assert collect_tuples(
        top_rank_streaks(make_df(VALUE_HISTORY, history), places=3)
    ) == sorted(expected, key=str)
