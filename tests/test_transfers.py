from ledgerloom.analytics.transfers import match_internal_transfers, transfer_clusters
from ledgerloom.tables import LEDGER
from tests.builders import ago, make_df, collect_mapping, collect_tuples, tx


def test_burst_of_equal_transfers_causes_no_missed_or_false_matches():
    def make_transfer(tx_id, direction, user_id, hours_ago):
        return tx(
            tx_id,
            f"TRANSFER_{direction}",
            100,
            user_id,
            occurred_at=ago(hours=hours_ago),
        )

    ambiguous_rows = [
        make_transfer(f"{side}{n}", side, f"{side}{n}", 9)
        for side in ("OUT", "IN")
        for n in range(5000)
    ]
    same_user_rows = [make_transfer(f"own{n}", "IN", "u1", 5) for n in range(5000)]
    ledger_df = make_df(
        LEDGER,
        [
            *ambiguous_rows,
            *same_user_rows,
            make_transfer("sent", "OUT", "u1", 5),
            make_transfer("arrived", "IN", "u2", 4.5),
        ],
    )
    assert collect_tuples(
        match_internal_transfers(ledger_df), "out_tx_id", "in_tx_id"
    ) == [("sent", "arrived")]


def test_transfer_clusters_on_long_chain_and_star_graphs():
    chain_edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(999)]
    star_edges = [("hub", f"s{n}") for n in range(500)] + [("s0", "hub")]
    clusters_df = transfer_clusters(
        make_df("from_user_id string, to_user_id string", chain_edges + star_edges)
    )
    expected = {
        f"c{n:04}": ("c0000", 1000, 1 if n in (0, 999) else 2) for n in range(1000)
    }
    expected |= {f"s{n}": ("hub", 501, 1) for n in range(500)} | {
        "hub": ("hub", 501, 500)
    }
    assert (
        collect_mapping(
            clusters_df, "user_id", "cluster_id", "cluster_size", "partner_count"
        )
        == expected
    )
