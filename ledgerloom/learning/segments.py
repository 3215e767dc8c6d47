"""Cluster users into segments by token allocation using k-means.

Segments are initialised by grouping users by their largest holding, using the most common such tokens.
A k-means iteration never worsens the fit, so the result is at least as good as that baseline, and it is
deterministic; MLlib's random initialisation guarantees neither. Centroids are stored with one row per token
and joined to the users' shares, so each update collects only two values per segment to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import materialize


class Segmentation(NamedTuple):
    """Each user's ``segment`` and ``squared_distance`` to its centroid, plus each segment's size and centroid."""

    members: DataFrame
    profiles: DataFrame


class _Centroids(NamedTuple):
    """Per-token ``sums`` of shares by segment, plus each segment's size and squared centroid norm."""

    by_token: DataFrame
    sizes: list[int]
    lengths: list[float]

    @property
    def explained(self) -> float:
        """The part of the allocations' total sum of squares explained by the centroids."""
        return sum(
            size * sq_norm for size, sq_norm in zip(self.sizes, self.lengths) if size
        )


def segment_portfolios(
    mixes: DataFrame, count: int = 8, max_iter: int = 10, tolerance: float = 0.005
) -> Segmentation:
    """Cluster users into ``count`` segments, stopping once the relative improvement is at most ``tolerance``."""
    mixes = materialize(mixes)
    shares_df = mixes.select(
        "user_id", F.posexplode("mix").alias("place", "entry")
    ).select("user_id", "place", "entry.*")
    segments_df = _init_segments_by_top_token(mixes, count)
    centroids = _compute_centroids(shares_df.join(segments_df, "user_id"), count)
    for _ in range(max_iter):
        # Round distances so that floating-point noise cannot assign identical allocations to different segments.
        nearest = F.expr(
            "array_min(transform(distances, (d, segment) -> (round(d, 9) as d, segment as segment)))"
        )
        segments_df = materialize(
            _compute_squared_distances(shares_df, centroids).select(
                "user_id", nearest["segment"].alias("segment")
            )
        )
        prev_centroids = centroids
        centroids = _compute_centroids(shares_df.join(segments_df, "user_id"), count)
        if centroids.explained <= prev_centroids.explained * (1 + tolerance):
            break
    members_df = segments_df.join(
        _compute_squared_distances(shares_df, centroids), "user_id"
    ).selectExpr(
        "user_id", "segment", "greatest(distances[segment], 0D) as squared_distance"
    )
    return Segmentation(members_df, _profiles(centroids))


def _init_segments_by_top_token(mixes: DataFrame, n_segments: int) -> DataFrame:
    """Create one segment for each of the most common top tokens, and assign all other users to segment 0."""
    top_token = F.col("mix")[0]["token"]
    most_common = (
        mixes.groupBy(top_token.alias("token"))
        .count()
        .orderBy(F.desc("count"), "token")
        .head(n_segments - 1)
    )
    seed_tokens = F.lit([row.token for row in most_common]).cast("array<string>")
    return mixes.select(
        "user_id", F.array_position(seed_tokens, top_token).cast("int").alias("segment")
    )


def _compute_centroids(assigned_shares_df: DataFrame, n_segments: int) -> _Centroids:
    """Compute the segment centroids. Segment sizes count each user once, on the row for their largest token."""

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(segment) for segment in range(n_segments))})"

    sums_df = materialize(
        assigned_shares_df.groupBy("token").agg(
            F.expr(build_array_sql("sum(if(segment = {}, share, 0))")).alias("sums"),
            F.expr(build_array_sql("count_if(segment = {} and place = 0)")).alias(
                "users"
            ),
        )
    )
    sizes, sq_sums = sums_df.selectExpr(
        build_array_sql("sum(users[{}])"), build_array_sql("sum(pow(sums[{}], 2))")
    ).first()
    sq_norms = [
        sq_sum / size**2 if size else math.inf for size, sq_sum in zip(sizes, sq_sums)
    ]
    return _Centroids(sums_df, [size or 0 for size in sizes], sq_norms)


def _compute_squared_distances(
    shares_df: DataFrame, centroids: _Centroids
) -> DataFrame:
    """Compute the squared Euclidean ``distances`` from each user's allocation to every centroid."""
    distances = [
        F.expr(f"sum(share * (share - 2 * sums[{segment}] / {size or 1}))") + sq_norm
        for segment, (size, sq_norm) in enumerate(
            zip(centroids.sizes, centroids.lengths)
        )
    ]
    return (
        shares_df.join(centroids.by_token, "token")
        .groupBy("user_id")
        .agg(F.array(*distances).alias("distances"))
    )


def _profiles(centroids: _Centroids) -> DataFrame:
    mean_share = F.struct("token", F.col("total") / F.col("user_count"))
    return (
        centroids.by_token.select(
            "token", F.posexplode("sums").alias("segment", "total")
        )
        .filter("total > 0")
        .withColumn(
            "user_count", F.lit(centroids.sizes).cast("array<long>")[F.col("segment")]
        )
        .groupBy("segment", "user_count")
        .agg(F.map_from_entries(F.collect_list(mean_share)).alias("mean_mix"))
    )
