import pytest

from ledgerloom.jobs.prices import seed_tokens
from ledgerloom.operators.catalogue import get_new_tokens
from ledgerloom.tables import REFUSED_LISTINGS, TOKEN_LISTINGS, TOKENS
from tests.builders import (
    NOW,
    populate_warehouse,
    make_df,
    collect_mapping,
    collect_tuples,
)


def apply_listings_sequentially(tokens, listings):
    tokens = list(tokens)
    for listing in sorted(listings, key=lambda row: row["listing_no"]):
        fields = {name: value for name, value in listing.items() if value is not None}
        conflict = any(
            key in fields and fields[key] == token[key]
            for token in tokens
            for key in ("symbol", "feed_id")
        )
        if "symbol" in fields and not conflict:
            tokens.append({"decimals": 18, "is_active": True, "feed_id": None} | fields)
    return {
        token["symbol"]: (
            token.get("listing_no"),
            token["decimals"],
            token["is_active"],
        )
        for token in tokens
    }


@pytest.mark.usefixtures("any_task_size")
def test_seed_tokens_matches_sequential_inserts(warehouse, awkward):
    tokens = awkward[TOKENS]
    listings = awkward[TOKEN_LISTINGS]
    populate_warehouse(warehouse, {TOKENS: tokens})
    seed_tokens(warehouse, make_df(TOKEN_LISTINGS, listings), NOW)

    tokens_df = warehouse.read(TOKENS)
    assert collect_mapping(
        tokens_df, "symbol", "listing_no", "decimals", "is_active"
    ) == apply_listings_sequentially(tokens, listings)
    assert None not in collect_mapping(tokens_df, "token_id", "symbol")
    rejected_listings = collect_mapping(
        warehouse.read(REFUSED_LISTINGS), "listing_no", "reason"
    )
    assert set(rejected_listings) == {
        row["listing_no"] for row in listings if row["symbol"] is None
    }

    version = warehouse.version().number
    seed_tokens(warehouse, make_df(TOKEN_LISTINGS, listings), NOW)
    assert warehouse.version().number == version


@pytest.mark.parametrize("task_rows", [250_000, 999])
def test_accepts_alternating_listings_in_long_conflict_chain(monkeypatch, task_rows):
    monkeypatch.setattr("ledgerloom.session.DEFAULT_TASK_ROWS", task_rows)
    listings = [
        {"listing_no": n, "symbol": f"S{n // 2}", "feed_id": f"f{(n + 1) // 2}"}
        for n in range(3000)
    ]
    new_tokens_df = get_new_tokens(
        make_df(TOKENS, []), make_df(TOKEN_LISTINGS, listings), NOW
    )
    assert sorted(collect_tuples(new_tokens_df, "listing_no")) == [
        (n,) for n in range(0, 3000, 2)
    ]
