"""Leaderboard trends and portfolio value distributions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.decimals import USD_SCALE, subtract
from ledgerloom.operators.frames import prepare_lookup_side, materialize
from ledgerloom.operators.leaderboard import rank_portfolios
from ledgerloom.operators.timeline import Timeline, last_seen, tally, with_dense_rank
from ledgerloom.operators.valuation import get_values_as_of
from ledgerloom.session import parallelism


def rank_movers(
    latest: DataFrame, history: DataFrame, compared_to: datetime
) -> DataFrame:
    """Return each user's change in rank since ``compared_to``."""
    current_ranks = rank_portfolios(latest).selectExpr("user_id", "rank as rank_now")
    previous_ranks = rank_portfolios(
        materialize(get_values_as_of(history, compared_to))
    ).selectExpr("user_id", "rank as rank_before")
    places_gained = F.col("rank_before") - F.col("rank_now")
    movement = (
        F.when(F.col("rank_before").isNull(), "NEW")
        .when(F.col("rank_now").isNull(), "GONE")
        .when(places_gained > 0, "UP")
        .when(places_gained < 0, "DOWN")
        .otherwise("SAME")
    )
    return current_ranks.join(previous_ranks, "user_id", "full").withColumns(
        {"places_gained": places_gained, "movement": movement}
    )


def rank_gaps(latest: DataFrame) -> DataFrame:
    """Return each user's rank, the number of users ahead, and the USD gap to the next higher rank."""
    value = F.col("total_value_usd")
    ranked_timeline = (
        Timeline(
            latest.select("user_id", "total_value_usd"),
            [],
            ["total_value_usd", "user_id"],
        )
        .running(
            above=last_seen(value), users_above=tally(), before=True, backwards=True
        )
        .derive(step=F.when(value < F.col("above"), F.struct("above", "users_above")))
        .running(
            steps=tally(F.col("step").isNotNull()),
            last_step=last_seen("step"),
            backwards=True,
        )
    )
    return ranked_timeline.rows.select(
        "user_id",
        (F.col("steps") + 1).cast("int").alias("rank"),
        "total_value_usd",
        coalesce_zero("last_step.users_above").alias("users_ahead"),
        subtract("last_step.above", value, USD_SCALE).alias("gap_usd"),
    )


def top_gainers(latest: DataFrame, places: int = 100) -> DataFrame:
    """Return users in the top ``places`` ranks by 24-hour gain, including ties, with their rank by value."""
    gain_ranks = get_top_ranked_users(
        latest.filter("pct_gain_24h is not null"), "pct_gain_24h", places
    )
    value_ranks = rank_portfolios(latest, name="value_rank").select(
        "user_id", "value_rank"
    )
    return gain_ranks.join(value_ranks, "user_id").selectExpr(
        "user_id", "rank as gain_rank", "value_rank", "pct_gain_24h", "total_value_usd"
    )


def top_rank_streaks(history: DataFrame, places: int = 10) -> DataFrame:
    """Return the streaks of consecutive valuation runs in which a user ranked in the top ``places``.

    A user missing from a run is ranked on their last known value. Full leaderboards are never built,
    as forward-filling would repeat every inactive user for every run. Instead, each value's validity
    range is split into a few aligned blocks of 1, 2, 4, ... runs. A value outranked within a block is
    outranked in all of its runs, so only each block's top values are exploded into individual runs.
    """
    run_times = materialize(history.select("calculated_at").distinct())
    runs = materialize(
        Timeline(run_times, [], ["calculated_at"]).running(run_no=tally()).rows
    )
    last_run = runs.count()
    value_timeline = Timeline(
        history.join(runs, "calculated_at"),
        ["user_id"],
        ["calculated_at"],
        like=history,
    ).running(stands_until=last_seen(F.col("run_no") - 1), before=True, backwards=True)
    validity_ranges = value_timeline.rows.selectExpr(
        "user_id",
        "total_value_usd",
        "run_no as first",
        f"coalesce(stands_until, {last_run}) as last",
    )
    blocks = _split_into_dyadic_ranges(validity_ranges)
    candidates = get_top_ranked_users(
        blocks, "total_value_usd", places, within=["first", "last"]
    ).selectExpr(
        "user_id", "total_value_usd", "explode(sequence(first, last)) as run_no"
    )
    ranked = rank_portfolios(materialize(candidates), per="run_no")
    top_ranked = materialize(
        ranked.filter(F.col("rank") <= places).join(runs, "run_no")
    )
    return (
        Timeline(top_ranked, ["user_id"], ["run_no"])
        .running(appearances=tally())
        .rows.groupBy(
            "user_id", (F.col("run_no") - F.col("appearances")).alias("absences")
        )
        .agg(
            F.min("calculated_at").alias("first_run_at"),
            F.max("calculated_at").alias("last_run_at"),
            F.count("*").alias("run_count"),
            F.min("rank").alias("best_rank"),
            (F.max("run_no") == last_run).alias("is_current"),
        )
        .drop("absences")
    )


def get_top_ranked_users(
    df: DataFrame, value_col: str, places: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return users with a dense ``rank`` of ``places`` or better, without ranking all users globally.

    A user in the overall top N is also in the top N of any subset, so prefiltering by hash bucket is safe.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(parallelism(df.sparkSession)))
    bucket_rank = F.dense_rank().over(
        Window.partitionBy(*within, bucket).orderBy(F.desc(value_col))
    )
    candidates = materialize(
        df.withColumn("_in_heat", bucket_rank)
        .filter(F.col("_in_heat") <= places)
        .drop("_in_heat")
    )
    return with_dense_rank(candidates, value_col, "user_id", within=within).filter(
        F.col("rank") <= places
    )


def approx_value_percentiles(
    history: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return approximate portfolio value percentiles per run, with a relative rank error of at most 1/10,000.

    Spark's sketch uses doubles, so a second pass recovers the stored decimal value for each estimate.
    """
    value = F.col("total_value_usd")
    approx_percentiles = F.percentile_approx(
        value.cast("double"), [percent / 100 for percent in percents], 10_000
    )
    estimates = history.groupBy("calculated_at").agg(
        approx_percentiles.alias("estimates")
    )
    percentile_cols = [
        F.min(F.when(value.cast("double") >= F.col("estimates")[i], value)).alias(
            f"p{percent}_usd"
        )
        for i, percent in enumerate(percents)
    ]
    return (
        history.join(prepare_lookup_side(estimates), "calculated_at")
        .groupBy("calculated_at")
        .agg(F.count("*").alias("user_count"), *percentile_cols)
    )


def _split_into_dyadic_ranges(ranges: DataFrame) -> DataFrame:
    """Split each range from ``first`` to ``last`` into blocks that start at a multiple of their length.

    Lengths are powers of 2, and each occurs at most once at either end of a range that starts above 0.
    """
    passthrough_cols = [
        name for name in ranges.columns if name not in ("first", "last")
    ]
    return (
        ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(last - first + 1)) - 1)) as level"
        )
        .selectExpr("*", "shiftleft(1L, level) as width")
        .selectExpr(
            *passthrough_cols,
            "width",
            "(first + width - 1) div width as low",
            "(last + 1) div width as high",
        )
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))) as block",
        )
        .filter("low < high and block is not null")
        .selectExpr(
            *passthrough_cols,
            "block * width as first",
            "(block + 1) * width - 1 as last",
        )
    )
