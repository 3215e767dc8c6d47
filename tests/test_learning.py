"""Test models against brute-force results, against simple baselines on holdout data, and for data leakage."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.learning.dormancy import predict_dormant_users
from ledgerloom.learning.forecasts import forecast_token_activity
from ledgerloom.learning.mixes import portfolio_allocations
from ledgerloom.learning.neighbours import similar_portfolios
from ledgerloom.learning.outliers import score_unusual_transactions
from ledgerloom.learning.segments import segment_portfolios
from ledgerloom.learning.suggestions import recommend_tokens
from ledgerloom.operators.frames import materialize
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.session import TASK_ROWS_SETTING
from ledgerloom.sources.parquet import read_table
from ledgerloom.tables import LEDGER, TOKEN_PRICES, TOKENS
from tests.builders import (
    NOW,
    ago,
    make_df,
    collect_mapping,
    price,
    collect_records,
    collect_tuples,
    tx,
)
from tests.comparison import assert_same_table
from tests.traffic import count_shuffled_rows

CUTOFF = ago(days=31)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return lambda table: read_table(spark, data_root / "sf0.01", table)


@pytest.fixture(scope="module")
def mixes(sample):
    return materialize(
        portfolio_allocations(compute_holdings(sample(LEDGER)), sample(TOKEN_PRICES))
    )


def edge_case_allocations():
    """Build allocations from proportional portfolios, a disjoint portfolio and users with no eligible holdings."""
    purchases = [
        ("a", "BTC", 1),
        ("a", "ETH", 2),
        ("twin", "BTC", "0.3"),
        ("twin", "ETH", "0.6"),
        ("b", "ETH", 1),
    ]
    purchases += [
        ("loner", "USDC", 1),
        ("unpriced", "NEVER", 1),
        ("worthless", "ZERO", 1),
        (None, "BTC", 1),
    ]
    ledger = [
        tx(str(n), "BUY", amount, user, token)
        for n, (user, token, amount) in enumerate(purchases)
    ]
    prices = [
        price(token, usd, NOW)
        for token, usd in [("BTC", 2), ("ETH", 1), ("USDC", 1), ("ZERO", 0)]
    ]
    return portfolio_allocations(
        compute_holdings(make_df(LEDGER, [*ledger, tx("s", "SELL")])),
        make_df(TOKEN_PRICES, prices),
    )


def to_allocation_matrix(allocations):
    shares = {
        row["user_id"]: {entry["token"]: entry["share"] for entry in row["mix"]}
        for row in collect_records(allocations)
    }
    return pd.DataFrame.from_dict(shares, orient="index").fillna(0).sort_index(axis=1)


def before(ledger, cutoff):
    return ledger.where(F.col("occurred_at") < cutoff)


@pytest.mark.parametrize(
    ("scale", "options"), [("sf0.01", {}), ("sf0.1", {}), ("sf0.1", {"reach": 16})]
)
def test_neighbours_approximate_brute_force_search(spark, data_root, scale, options):
    ledger, prices = (
        read_table(spark, data_root / scale, table) for table in (LEDGER, TOKEN_PRICES)
    )
    allocations = materialize(portfolio_allocations(compute_holdings(ledger), prices))
    unit_vectors = to_allocation_matrix(allocations).pipe(
        lambda shares: shares.div(np.linalg.norm(shares, axis=1), axis=0)
    )
    similarities = unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))
    exact_top5_sums = pd.Series(
        np.sort(similarities, axis=1)[:, -5:].sum(axis=1), similarities.index
    )

    neighbours = (
        similar_portfolios(allocations, **options)
        .toPandas()
        .sort_values("neighbour_no")
    )
    assert np.allclose(
        neighbours.similarity,
        [
            similarities.at[pair]
            for pair in zip(neighbours.user_id, neighbours.neighbour_id)
        ],
    )
    for _, user_neighbours in neighbours.groupby("user_id"):
        assert (
            list(user_neighbours.neighbour_no)
            == [1, 2, 3, 4, 5][: len(user_neighbours)]
        )
        assert (
            user_neighbours.neighbour_id.is_unique
            and user_neighbours.similarity.is_monotonic_decreasing
        )
    approx_top5_sums = (
        neighbours.groupby("user_id")
        .similarity.sum()
        .reindex(exact_top5_sums.index, fill_value=0)
    )
    assert (approx_top5_sums >= 0.9 * exact_top5_sums).mean() >= 0.95


def test_neighbours_must_share_a_token():
    pairs = collect_tuples(
        similar_portfolios(edge_case_allocations()), "user_id", "neighbour_id"
    )
    assert pairs == [
        (user, neighbour)
        for user in ("a", "b", "twin")
        for neighbour in ("a", "b", "twin")
        if user != neighbour
    ]


def test_segments_outperform_largest_token_baseline(mixes):
    shares = to_allocation_matrix(mixes)

    def compute_squared_distances(labels):
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    segmentation = segment_portfolios(mixes)
    members = segmentation.members.toPandas().set_index("user_id").loc[shares.index]
    largest_token = shares.idxmax(axis=1)
    baseline_labels = largest_token.where(
        largest_token.isin(largest_token.value_counts().index[:7]), "others"
    )
    assert set(members.segment) == set(range(8))
    assert np.allclose(
        members.squared_distance, compute_squared_distances(members.segment)
    )
    assert (
        members.squared_distance.sum()
        < compute_squared_distances(baseline_labels).sum()
    )
    assert collect_mapping(segmentation.profiles, "segment", "user_count") == Counter(
        members.segment
    )


def test_equal_allocations_share_a_segment():
    segments = collect_mapping(
        segment_portfolios(edge_case_allocations()).members, "user_id", "segment"
    )
    assert (
        set(segments) == {"a", "twin", "b", "loner"}
        and segments["a"] == segments["twin"]
    )


def test_recommendations_outperform_popularity_baseline_without_leakage(sample):
    ledger, tokens = sample(LEDGER), sample(TOKENS)
    is_active = collect_mapping(tokens, "symbol", "is_active")
    rows = [
        row
        for row in collect_tuples(ledger, "user_id", "token_symbol", "occurred_at")
        if row[0] and row[1] in is_active
    ]
    train_pairs, holdout_pairs = (
        {row[:2] for row in rows if (row[2] < CUTOFF) == is_train}
        for is_train in (True, False)
    )
    users = {user for user, _ in train_pairs}
    trader_counts = Counter(token for _, token in train_pairs)
    popular_tokens = sorted(
        filter(is_active.get, is_active),
        key=lambda token: (-trader_counts[token], token),
    )
    baseline_pairs = [
        (user, token)
        for user in users
        for token in [t for t in popular_tokens if (user, t) not in train_pairs][:5]
    ]

    recommendations = recommend_tokens(ledger, tokens, CUTOFF)
    actual = set(collect_tuples(recommendations, "user_id", "token_symbol", "is_hit"))
    assert Counter(user for user, _, _ in actual) == dict.fromkeys(users, 5)
    assert all(
        is_active[t] and (u, t) not in train_pairs and hit == ((u, t) in holdout_pairs)
        for u, t, hit in actual
    )
    assert sum(hit for _, _, hit in actual) > len(
        holdout_pairs.intersection(baseline_pairs)
    )
    train_only_recommendations = recommend_tokens(
        before(ledger, CUTOFF), tokens, CUTOFF
    )
    assert_same_table(
        train_only_recommendations.drop("is_hit").toArrow(),
        recommendations.drop("is_hit").toArrow(),
    )


def test_recommendations_use_rare_token_interactions_in_large_catalogue():
    baskets = {f"r{n}": ["RA", "RB"] for n in range(10)} | {"u1": ["RA"]}
    baskets |= {f"c{n}": [f"T{n % 100 * 5 + k}" for k in range(5)] for n in range(1200)}
    ledger = [
        tx(user + token, user_id=user, token_symbol=token)
        for user in baskets
        for token in baskets[user]
    ]
    symbols = ["RA", "RB", *(f"T{n}" for n in range(19_998))]
    tokens = make_df(
        TOKENS, [{"symbol": symbol, "is_active": True} for symbol in symbols]
    )
    recommendations = recommend_tokens(make_df(LEDGER, ledger), tokens, NOW).where(
        "user_id = 'u1'"
    )
    assert collect_mapping(recommendations, "suggestion_no", "token_symbol") == {
        1: "RB",
        2: "T0",
        3: "T1",
        4: "T10",
        5: "T100",
    }


def test_recommendations_are_personalized_and_limited_to_eligible_tokens():
    baskets = {f"p{n}": "AB" for n in range(9)} | {f"q{n}": "CD" for n in range(4)}
    baskets |= {"u1": "C", "all": "ABCD", "x": "?"}
    ledger = [
        tx(user + token, user_id=user, token_symbol=token)
        for user in baskets
        for token in baskets[user]
    ]
    tokens = make_df(
        TOKENS, [{"symbol": symbol, "is_active": symbol != "E"} for symbol in "ABCDE"]
    )
    actual = collect_tuples(
        recommend_tokens(make_df(LEDGER, ledger), tokens, NOW),
        "user_id",
        "suggestion_no",
        "token_symbol",
    )
    recommended_tokens = [token for user, _, token in actual if user == "u1"]
    assert recommended_tokens[0] == "D" and sorted(recommended_tokens) == [
        "A",
        "B",
        "D",
    ]
    assert not {"all", "x"} & {user for user, _, _ in actual}


@pytest.mark.usefixtures("no_broadcasts")
def test_all_token_scores_are_shuffled_only_when_model_is_too_large_to_broadcast(
    setting,
):
    rng = np.random.default_rng(0)
    symbols = [f"T{n}" for n in range(100)]
    baskets = {
        f"u{n}": rng.choice(symbols, 8, replace=False).tolist() for n in range(200)
    }
    ledger = [
        tx(user + token, user_id=user, token_symbol=token)
        for user in baskets
        for token in baskets[user]
    ]
    inputs = make_df(LEDGER, ledger), make_df(
        TOKENS, [{"symbol": symbol, "is_active": True} for symbol in symbols]
    )
    recommendations = recommend_tokens(*inputs, NOW)
    assert count_shuffled_rows(recommendations) < len(baskets) * len(symbols) / 2
    setting(TASK_ROWS_SETTING, "100")
    assert_same_table(
        recommend_tokens(*inputs, NOW).toArrow(), recommendations.toArrow()
    )


def test_dormancy_model_outperforms_constant_baseline_without_leakage(sample):
    predictions = predict_dormant_users(sample(LEDGER), CUTOFF)
    users = predictions.toPandas()
    dormant_probs = users.probability[users.went_dormant]
    active_probs = users.probability[~users.went_dormant]
    assert (
        np.sign(
            np.subtract.outer(dormant_probs.to_numpy(), active_probs.to_numpy())
        ).mean()
        + 1
    ) / 2 >= 0.8
    assert (
        (users.probability - users.went_dormant) ** 2
    ).mean() < users.went_dormant.var(ddof=0)
    train_only_probs = collect_mapping(
        predict_dormant_users(before(sample(LEDGER), CUTOFF), CUTOFF),
        "user_id",
        "probability",
    )
    assert train_only_probs == pytest.approx(
        dict(zip(users.user_id, users.probability))
    )


def test_dormancy_horizon_includes_start_and_excludes_end():
    next_tx_times = {
        "at start": CUTOFF,
        "at end": CUTOFF + timedelta(days=28),
        None: CUTOFF,
    }
    ledger = [
        tx("a", user_id=user, occurred_at=ts)
        for user, next_ts in next_tx_times.items()
        for ts in (ago(days=32), next_ts)
    ]
    predictions = predict_dormant_users(
        make_df(LEDGER, [*ledger, tx("b", user_id="new", occurred_at=CUTOFF)]), CUTOFF
    )
    assert collect_tuples(predictions) == [
        ("at end", 0.5, True),
        ("at start", 0.5, False),
    ]


def test_forecasts_outperform_seasonal_naive_baseline_without_leakage(sample):
    start = ago(days=8)
    forecasts = forecast_token_activity(sample(LEDGER), start.date())
    daily_pdf = forecasts.toPandas()
    assert (daily_pdf.forecast >= 0).all()
    assert (daily_pdf.forecast - daily_pdf.actual_count).abs().sum() < (
        daily_pdf.last_week_count - daily_pdf.actual_count
    ).abs().sum()
    train_only_forecasts = forecast_token_activity(
        before(sample(LEDGER), start), start.date()
    )
    assert_same_table(
        train_only_forecasts.drop("actual_count").toArrow(),
        forecasts.drop("actual_count").toArrow(),
    )


def test_forecasts_capture_weekly_seasonality():
    rows = [
        ("BTC", ago(days=days_ago))
        for days_ago in range(1, 29)
        for _ in range(100 if days_ago % 7 else 300)
    ]
    rows += [("OLD", ago(days=700)), ("NEW", ago(days=7)), (None, ago(days=9))]
    ledger = make_df("token_symbol string, occurred_at timestamp", rows)
    forecasts = collect_tuples(forecast_token_activity(ledger, ago(days=7).date()))
    assert Counter(token for token, *_ in forecasts) == {"BTC": 7, "OLD": 7}
    assert all(
        forecast == pytest.approx(actual, rel=0.01) and actual == last_week
        for _, _, forecast, actual, last_week in forecasts
    )


def test_forecasts_train_on_full_history():
    ledger = make_df(
        "token_symbol string, occurred_at timestamp", [("OLD", ago(days=100))] * 500
    )
    assert (
        forecast_token_activity(ledger, NOW.date()).where("forecast > 0").count() == 7
    )


def test_flags_amount_and_timestamp_outliers():
    normal_txs = [
        tx(f"{user}{token}{n}", "BUY", multiplier * (10 + n % 7), user, token)
        for user, multiplier in [("u1", 1), ("whale", 1000)]
        for token in (["BTC", "NEVER"] if user == "u1" else ["BTC"])
        for n in range(60)
    ]
    outlier_txs = [
        tx("extra zeros", amount=12_000),
        tx("lost zeros", amount=12, user_id="whale"),
    ]
    outlier_txs += [
        tx("unpriced", amount=12_000, token_symbol="NEVER"),
        tx("next year", amount=12, occurred_at=ago(days=-365)),
    ]
    benign_txs = [
        tx("old", amount=12, occurred_at=ago(days=300)),
        tx("first", amount=12, user_id="u2", created_at=None),
    ]
    ledger = make_df(
        LEDGER, [*normal_txs, *outlier_txs, *benign_txs, tx("ownerless", user_id=None)]
    )
    scored_df = materialize(
        score_unusual_transactions(
            ledger, make_df(TOKEN_PRICES, [price("BTC", 5, ago(days=900))])
        )
    )
    assert scored_df.where("score >= 0").count() == len(
        normal_txs + outlier_txs + benign_txs
    )
    assert collect_mapping(scored_df.where("is_unusual"), "tx_id", "reasons") == {
        "extra zeros": ["TOO_LARGE"],
        "lost zeros": ["TOO_SMALL"],
        "unpriced": ["TOO_LARGE"],
        "next year": ["FUTURE_DATED"],
    }
    assert collect_mapping(scored_df, "tx_id", "reasons")["old"] == ["BACKDATED"]
