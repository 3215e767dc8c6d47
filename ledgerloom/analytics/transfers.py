"""Match transfers between users, which have no explicit join key, and cluster the accounts they connect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import prepare_lookup_side, materialize
from ledgerloom.operators.holdings import get_movements
from ledgerloom.operators.timeline import (
    RunningAggregate,
    Timeline,
    tally,
    toggled,
    total,
)

MAX_DELAY = timedelta(minutes=30)

_MATCH_KEYS = ["token_symbol", "amount"]
_SENT, _ARRIVED, _EXPIRED = -1, 0, 1


def match_internal_transfers(
    ledger: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Match outgoing transfers to the corresponding incoming transfers of other users.

    A candidate pair has the same token and amount, with the incoming transfer following within
    ``max_delay``. The pair matches only if neither side has another candidate.
    """
    unambiguous = materialize(
        _count_candidates(ledger, max_delay).filter("candidates = 1")
    )
    outgoing = unambiguous.filter("is_outgoing").selectExpr(
        *_MATCH_KEYS,
        "sender_mark",
        "tx_id as out_tx_id",
        "user_id as from_user_id",
        "occurred_at as sent_at",
    )
    incoming = unambiguous.filter("not is_outgoing").selectExpr(
        *_MATCH_KEYS,
        "sender_mark",
        "tx_id as in_tx_id",
        "user_id as to_user_id",
        "occurred_at as arrived_at",
    )
    # sender_mark is a hash, so revalidate the joined pairs to guard against collisions.
    is_within_delay = F.col("arrived_at").between(
        F.col("sent_at"), F.col("sent_at") + F.lit(max_delay)
    )
    return (
        outgoing.join(incoming, [*_MATCH_KEYS, "sender_mark"])
        .filter(is_within_delay & (F.col("from_user_id") != F.col("to_user_id")))
        .select(
            "out_tx_id",
            "in_tx_id",
            "from_user_id",
            "to_user_id",
            *_MATCH_KEYS,
            "sent_at",
            "arrived_at",
        )
    )


def transfer_clusters(matches: DataFrame) -> DataFrame:
    """Group users into connected components of matched transfers, each identified by its lowest user id."""
    forward_edge = "(from_user_id as node, to_user_id as neighbour)"
    reverse_edge = "(to_user_id as node, from_user_id as neighbour)"
    edges = materialize(
        matches.selectExpr(f"inline(array({forward_edge}, {reverse_edge}))").distinct()
    )
    partner_counts = edges.groupBy("node").agg(F.count("*").alias("partner_count"))
    members = materialize(connected_components(edges).join(partner_counts, "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return members.join(prepare_lookup_side(clusters), "component").selectExpr(
        "node as user_id", "cluster_id", "cluster_size", "partner_count"
    )


def _count_candidates(ledger: DataFrame, max_delay: timedelta) -> DataFrame:
    """Count each transfer's candidates without enumerating them, as a common amount may have millions.

    An outgoing transfer emits a sent event and an expiry event. An incoming transfer's candidates
    are the transfers in flight when it arrives; an outgoing transfer's are the arrivals between its
    two events. Both are differences of running counts: the count for all users minus the user's own.
    Each outgoing event also XORs a hash of its id into a running value, so when exactly one transfer
    is in flight, ``sender_mark`` identifies it.
    """
    is_outgoing = F.col("is_outgoing")
    phase = F.col("phase")
    events = (
        get_movements(ledger)
        .filter("tx_type in ('TRANSFER_OUT', 'TRANSFER_IN')")
        .selectExpr(
            "tx_id",
            "user_id",
            *_MATCH_KEYS,
            "occurred_at",
            "tx_type = 'TRANSFER_OUT' as is_outgoing",
        )
        .withColumn(
            "phase",
            F.explode(
                F.when(is_outgoing, F.lit([_SENT, _EXPIRED])).otherwise(
                    F.lit([_ARRIVED])
                )
            ),
        )
        .withColumn(
            "at",
            F.col("occurred_at") + F.lit(max_delay) * (phase == _EXPIRED).cast("int"),
        )
    )

    def build_aggregates(scope: str) -> dict[str, RunningAggregate]:
        return {
            f"{scope}_under_way": total(-phase),
            f"{scope}_arrivals": tally(~is_outgoing),
            f"{scope}_marks": toggled(
                F.when(is_outgoing, F.xxhash64("tx_id")).otherwise(0)
            ),
        }

    order_cols = ["at", "phase", "tx_id"]
    running_counts = (
        Timeline(events, _MATCH_KEYS, order_cols)
        .running(**build_aggregates("all"))
        .rows
    )
    running_counts = (
        Timeline(running_counts, [*_MATCH_KEYS, "user_id"], order_cols, like=events)
        .running(**build_aggregates("own"))
        .rows
    )
    return running_counts.groupBy(
        "tx_id", "user_id", *_MATCH_KEYS, "occurred_at", "is_outgoing"
    ).agg(
        F.expr(
            "sum(if(is_outgoing, phase * (all_arrivals - own_arrivals), all_under_way - own_under_way)) as candidates"
        ),
        F.expr(
            "max(if(is_outgoing, xxhash64(tx_id), all_marks ^ own_marks)) as sender_mark"
        ),
    )
