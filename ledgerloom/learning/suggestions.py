"""Recommend tokens by collaborative filtering on trading history.

Tokens are ranked by the probability of reaching them in a three-step random walk: user -> traded token ->
another trader -> that trader's token (Cooper et al., "Random walks in recommender systems", WWW 2014).
The model is a sparse transition table with one row per pair of tokens that share a trader. It stays in
Spark, and untraded tokens do not increase the size of the model or the scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.times import instant
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    materialize,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.timeline import Timeline, tally
from ledgerloom.session import parallelism, task_rows
from ledgerloom.tables import POSITION

# Pseudocount added to each token's trader count, to down-weight tokens with only a few traders.
SHRINKAGE = 10
# Broadcast threshold for the model, as a multiple of the rows per task: 2 million token pairs by default.
BROADCAST_TASKS = 8


def recommend_tokens(
    ledger: DataFrame, tokens: DataFrame, cutoff: datetime, count: int = 5
) -> DataFrame:
    """Return the top ``count`` active tokens that each user had not traded before ``cutoff``.

    Unreachable tokens score 0 and are ranked by popularity. Rows from ``cutoff`` onwards only determine ``is_hit``.
    """
    is_training = F.col("occurred_at") < instant(cutoff)
    catalogue_df = tokens.selectExpr("symbol as token_symbol", "is_active")
    interactions_df = materialize(
        ledger.dropna(subset=POSITION)
        .groupBy(*POSITION)
        .agg(
            F.bool_or(is_training).alias("earlier"),
            F.bool_or(~is_training).alias("is_hit"),
        )
        .join(catalogue_df, "token_symbol", "left_semi")
    )
    train_df = interactions_df.filter("earlier").select(*POSITION)
    token_counts_df = train_df.groupBy("user_id").agg(F.count("*").alias("breadth"))
    trader_counts_df = prepare_lookup_side(
        train_df.groupBy("token_symbol").agg(F.count("*").alias("traders"))
    )
    eligible_df = materialize(
        _rank_by_popularity(
            catalogue_df.filter("is_active")
            .join(trader_counts_df, "token_symbol", "left")
            .fillna(0)
        )
    )

    transitions_df = materialize(
        _compute_transition_probabilities(train_df, token_counts_df, trader_counts_df)
        .join(eligible_df, "token_symbol")
        .drop("token_symbol")
    )
    fallback_df = token_counts_df.select(
        "user_id",
        F.explode(F.sequence(F.lit(1), F.col("breadth") + count)).alias("place"),
    )
    seeds_df = union_by_name(
        train_df.withColumnRenamed("token_symbol", "via"),
        fallback_df.filter(F.col("place") <= eligible_df.count()).withColumn(
            "chance", F.lit(0.0)
        ),
        interactions_df.join(eligible_df, "token_symbol").drop("token_symbol"),
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    flag_aggs = [F.bool_or(name).alias(name) for name in ("earlier", "is_hit")]
    return (
        _advance_random_walk(seeds_df, transitions_df)
        .groupBy("user_id", "place")
        .agg(F.round(F.sum("chance"), 12).alias("score"), *flag_aggs)
        .filter("score is not null and not earlier <=> true")
        .withColumn("suggestion_no", F.row_number().over(rank_window))
        .filter(F.col("suggestion_no") <= count)
        .join(eligible_df, "place")
        .selectExpr(
            "user_id",
            "suggestion_no",
            "token_symbol",
            "score",
            "is_hit <=> true as is_hit",
        )
    )


def _advance_random_walk(seeds_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Expand each seed row to every ``place`` reachable from its ``via`` token, with probability ``chance``.

    Unmatched rows pass through. Walks far outnumber trades, so if the transition table is small enough it is
    broadcast and the seeds are repartitioned by user. Each partition is sized to aggregate its walks in memory,
    which avoids shuffling the join output.
    """
    spark = seeds_df.sparkSession
    transition_count, walk_count = transitions_df.agg(
        F.count("*"), coalesce_zero(F.sum("traders"))
    ).first()
    lookup_df = transitions_df.select("via", F.struct("place", "chance").alias("step"))
    row_limit = BROADCAST_TASKS * task_rows(spark)
    if transition_count <= row_limit:
        seeds_df = seeds_df.repartition(
            max(parallelism(spark), walk_count // row_limit), "user_id"
        )
        lookup_df = F.broadcast(lookup_df)
    updated_cols = {
        name: F.coalesce(f"step.{name}", name) for name in ("place", "chance")
    }
    return seeds_df.join(lookup_df, "via", "left").withColumns(updated_cols)


def _compute_transition_probabilities(
    train_df: DataFrame, token_counts_df: DataFrame, trader_counts_df: DataFrame
) -> DataFrame:
    """Compute the probability (``chance``) of moving from token ``via`` to each other token through a shared trader."""
    source_df = (
        repartition_for_parallelism(train_df, "user_id")
        .join(token_counts_df, "user_id")
        .withColumnRenamed("token_symbol", "via")
    )
    return (
        source_df.join(train_df, "user_id")
        .filter("via != token_symbol")
        .groupBy("via", "token_symbol")
        .agg(F.sum(1 / F.col("breadth")).alias("shared"))
        .join(trader_counts_df.withColumnRenamed("token_symbol", "via"), "via")
        .select(
            "via",
            "traders",
            "token_symbol",
            (F.col("shared") / (F.col("traders") + SHRINKAGE)).alias("chance"),
        )
    )


def _rank_by_popularity(trader_counts_df: DataFrame) -> DataFrame:
    """Assign each token a 1-based rank (``place``) by descending trader count, breaking ties by symbol."""
    timeline = Timeline(
        materialize(trader_counts_df.withColumn("fewer", -F.col("traders"))),
        [],
        ["fewer", "token_symbol"],
    )
    return timeline.running(place=tally()).rows.select("token_symbol", "place")
