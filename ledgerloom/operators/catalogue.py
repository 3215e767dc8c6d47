"""Rules for adding tokens to the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import stable_id
from ledgerloom.functions.times import instant
from ledgerloom.operators.components import find_conflict_groups
from ledgerloom.operators.frames import first_per_key, materialize, union_by_name
from ledgerloom.tables import TOKEN_LISTINGS, TOKENS

# Default values for fields that are null in a listing.
TOKEN_DEFAULTS = {"decimals": 18, "is_active": True}

# Tokens that seed a new catalogue, as (symbol, name, feed id, decimals).
SEED_TOKENS = [
    ("BTC", "Bitcoin", "bitcoin", 8),
    ("ETH", "Ethereum", "ethereum", 18),
    ("USDC", "USD Coin", "usd-coin", 6),
]


def refused_listings(listings: DataFrame) -> DataFrame:
    """Return invalid listings with a rejection reason. Duplicate symbols or feed ids are skipped, not reported."""
    return listings.filter("symbol is null").select(
        "listing_no", F.lit("symbol missing").alias("reason")
    )


def create_seed_listings(spark: SparkSession) -> DataFrame:
    """Create the listings that seed a new catalogue."""
    rows = [(listing_no, *token, True) for listing_no, token in enumerate(SEED_TOKENS)]
    return spark.createDataFrame(rows, TOKEN_LISTINGS.ddl)


def get_new_tokens(
    tokens: DataFrame, listings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the tokens to insert, as if listings were processed sequentially in ``listing_no`` order.

    A listing is accepted unless its symbol or feed id is already in use. Skipped listings reserve no keys, so
    conflicts can chain. Listings that are earliest for both keys are accepted up front and those conflicting with
    them are dropped, which handles hot keys. The rest are resolved independently per connected component.
    """
    candidates = _drop_conflicting_listings(
        listings.filter("symbol is not null"), tokens
    )
    accepted = materialize(_get_first_per_symbol_and_feed(candidates))
    unresolved = materialize(
        first_per_key(
            _drop_conflicting_listings(candidates, accepted),
            ["symbol", "feed_id"],
            ["listing_no"],
        )
    )
    keys = F.array(
        F.concat(F.lit("symbol "), "symbol"), F.concat(F.lit("feed "), "feed_id")
    )
    groups = find_conflict_groups(
        unresolved.select(
            F.col("listing_no").alias("node"), F.explode(keys).alias("claim")
        ).dropna()
    )
    grouped = unresolved.join(groups.toDF("listing_no", "group"), "listing_no", "left")
    return (
        union_by_name(
            accepted,
            _resolve_conflict_groups(
                grouped.withColumn("group", F.coalesce("group", "listing_no"))
            ),
        )
        .fillna(TOKEN_DEFAULTS)
        .withColumns(
            {"token_id": stable_id("token", "symbol"), "created_at": instant(as_of)}
        )
        .select(*TOKENS.columns)
    )


def _drop_conflicting_listings(listings: DataFrame, existing: DataFrame) -> DataFrame:
    for key in ("symbol", "feed_id"):
        listings = listings.join(existing.select(key), key, "left_anti")
    return listings


def _get_first_per_symbol_and_feed(listings: DataFrame) -> DataFrame:
    first_per_symbol = first_per_key(listings, ["symbol"], ["listing_no"])
    first_per_feed = listings.groupBy("feed_id").agg(
        F.min("listing_no").alias("listing_no")
    )
    return union_by_name(
        first_per_symbol.filter("feed_id is null"),
        first_per_symbol.join(first_per_feed, ["feed_id", "listing_no"], "left_semi"),
    )


def _resolve_conflict_groups(listings: DataFrame) -> DataFrame:
    """Greedily accept listings in order within each ``group``. Groups share no keys, so they can run in parallel."""

    def resolve_partition(batches):
        current_group = None
        used_symbols = set()
        used_feed_ids = set()
        for batch in batches:
            keep_mask = []
            for group, symbol, feed_id in zip(
                *(batch[name].to_pylist() for name in ("group", "symbol", "feed_id"))
            ):
                if group != current_group:
                    current_group = group
                    used_symbols = set()
                    used_feed_ids = set()
                keep_mask.append(
                    symbol not in used_symbols
                    and (feed_id is None or feed_id not in used_feed_ids)
                )
                if keep_mask[-1]:
                    used_symbols.add(symbol)
                    used_feed_ids.add(feed_id)
            yield batch.filter(keep_mask)

    return (
        listings.repartition("group")
        .sortWithinPartitions("group", "listing_no")
        .mapInArrow(resolve_partition, listings.schema)
    )
