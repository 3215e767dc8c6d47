"""Find each user's nearest neighbours by the cosine similarity of their portfolio allocations.

Uses the sorted-neighbourhood method. Users are indexed under every token they hold, and each token's entries are
sorted so that similar portfolios end up close together. There are two passes: one sorts by the token's weight,
the other by the user's other leading tokens first. Each user is compared with nearby entries under their leading
tokens. Total cost is linear in the number of holdings, and the cost per user does not depend on dataset size.

Candidate pairs are scored by matrix multiplication within each task. Only each user's top matches are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.learning.mixes import squared_norm
from ledgerloom.operators.frames import materialize, repartition_for_parallelism
from ledgerloom.operators.timeline import Timeline, tally

# Neighbours are searched under a user's leading tokens: their largest, plus any with at least this weight.
LEADING_WEIGHT = 0.25


def similar_portfolios(mixes: DataFrame, count: int = 5, reach: int = 128) -> DataFrame:
    """Return up to ``count`` neighbours per user, ranked by exact cosine ``similarity`` in descending order.

    Each user is compared with at least ``reach`` index entries on either side; larger values improve recall.
    """
    sort_cols = ["pass_no", "token", "is_minor", "others", "lightness", "user_id"]
    index_df = (
        Timeline(materialize(_build_index_entries(mixes)), [], sort_cols)
        .running(entry_no=tally())
        .rows
    )
    block_size = 4 * reach
    entry_no = F.col("entry_no")
    block_ids = F.sequence(
        F.floor((entry_no - reach) / block_size),
        F.floor((entry_no + reach) / block_size),
    )
    blocks_df = index_df.withColumn("block", F.explode(block_ids)).select(
        "block",
        "user_id",
        "tokens",
        "weights",
        (~F.col("is_minor") & (F.floor(entry_no / block_size) == F.col("block"))).alias(
            "asks"
        ),
    )

    def find_block_neighbours(block):
        users = block.take(np.unique(block["user_id"].to_numpy(), return_index=True)[1])
        tokens = users["tokens"].combine_chunks()
        encoded = tokens.flatten().dictionary_encode()
        vectors = np.zeros((len(users), len(encoded.dictionary)))
        vectors[tokens.value_parent_indices(), encoded.indices] = (
            users["weights"].combine_chunks().flatten()
        )
        user_ids = users["user_id"].to_numpy()
        query_indices = np.unique(
            np.searchsorted(user_ids, block.filter(block["asks"])["user_id"].to_numpy())
        )
        similarities = vectors[query_indices] @ vectors.T
        top_k = np.argpartition(-similarities, min(count, len(users) - 1), axis=1)[
            :, : count + 1
        ]
        pair_indices = np.repeat(query_indices, top_k.shape[1]), top_k.ravel()
        pairs = [
            *map(users["user_id"].take, pair_indices),
            np.take_along_axis(similarities, top_k, axis=1).ravel(),
        ]
        return pa.table(pairs, ["user_id", "neighbour_id", "similarity"])

    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("similarity"), "neighbour_id"
    )
    return (
        repartition_for_parallelism(blocks_df, "block")
        .groupBy("block")
        .applyInArrow(
            find_block_neighbours,
            "user_id string, neighbour_id string, similarity double",
        )
        .filter("user_id != neighbour_id and similarity > 0")
        .groupBy("user_id", "neighbour_id")
        .agg(F.least(F.max("similarity"), F.lit(1.0)).alias("similarity"))
        .select(
            "user_id",
            "neighbour_id",
            F.row_number().over(rank_window).alias("neighbour_no"),
            "similarity",
        )
        .filter(F.col("neighbour_no") <= count)
    )


def _build_index_entries(mixes: DataFrame) -> DataFrame:
    """Build index entries holding each user's unit vector and the sort keys for both passes.

    Pass 0 indexes every token by its weight. Pass 1 indexes leading tokens by the user's other leading tokens.
    """
    weights = F.transform("mix.share", lambda share: share / F.col("length"))
    leading_tokens = F.filter(
        "tokens", lambda _, i: (i == 0) | (F.col("weights")[i] >= LEADING_WEIGHT)
    )
    return (
        mixes.withColumn("length", F.sqrt(squared_norm()))
        .select("user_id", F.col("mix.token").alias("tokens"), weights.alias("weights"))
        .withColumn("leading", leading_tokens)
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .withColumn("is_minor", F.col("place") >= F.size("leading"))
        .withColumn("pass_no", F.explode(F.expr("if(is_minor, array(0), array(0, 1))")))
        .withColumn(
            "others",
            F.when(F.col("pass_no") == 1, F.array_remove("leading", F.col("token"))),
        )
        .withColumn("lightness", -F.col("weights")[F.col("place")])
    )
