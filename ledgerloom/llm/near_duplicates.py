"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Nodes whose signatures match in a band share a bucket, and
clusters are the connected components of the verified edges. Candidate pairs are never materialized. Instead:

1. Each node is compared with the hub (best-connected node) of each of its buckets. This merges a group of near
   duplicates of any size with work proportional to its size.
2. Buckets that still span several clusters are split into blocks, and each pair of blocks is assigned to a tile.
   Within a tile, only nodes from different clusters that pass two cheap bounds are compared, so no edge is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import bounded_slices, lengths_to_offsets, find_runs
from ledgerloom.llm.corpus import (
    BATCH_BYTES,
    batch_udf,
    document_order,
    prepare_for_udf,
    join_lookup,
    map_batches,
    store,
    text_bytes,
    unique_column_name,
)
from ledgerloom.llm.probminhash import Shingles
from ledgerloom.llm.strings import Strings
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import temporary_pins

# Maximum false negative rate of each signature filter for a pair exactly at the threshold.
_MISS_PROBABILITY = 2e-5
# Similarities are floating-point sums, so a value exactly at the threshold may round to slightly below it.
_ROUNDING_TOLERANCE = 1e-9
_LEFT, _RIGHT, _BOTH = 1, 2, 3
_SIGNATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection. A signature has ``bands * rows`` slots.

    Buckets are split into blocks of about ``block_texts`` texts or ``block_bytes`` bytes, whichever is smaller.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    block_texts: int = 256
    block_bytes: int = 2 << 20

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    @property
    def least_slots(self) -> int:
        """Minimum number of signature slots in which two near duplicates match, with high probability."""
        return _binomial_lower_bound(self.slots, self.threshold)

    @property
    def least_bands(self) -> int:
        return max(1, _binomial_lower_bound(self.bands, self.threshold**self.rows))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    output: str = "duplicates",
) -> DataFrame:
    """Add a struct column with the ``class_id`` (minimum ``doc_id``) and ``class_size`` of each document's cluster.

    Two texts are linked if they are identical or the probability Jaccard similarity of their frequency-weighted
    shingles reaches the threshold. Null text is treated as empty, and a text without words is linked only to
    identical texts. Rows are clustered by text alone, regardless of duplicate or null ids; a cluster whose ids
    are all null gets a null ``class_id``.
    """
    tmp_col = unique_column_name(docs, f"{output}_class")
    joined = join_lookup(
        docs, _build_clusters(docs, similarity), {"digest": _text_digest()}, tmp_col
    )
    result = F.struct(
        F.col(tmp_col)["class_id"].alias("class_id"),
        F.col(tmp_col)["class_size"].alias("class_size"),
    )
    return joined.withColumn(output, result).drop(tmp_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the lowest id in each cluster, unchanged. Ties are broken arbitrarily."""
    representatives = (
        _build_clusters(docs, similarity)
        .filter("digest = keeper.digest")
        .select("keeper.*")
    )
    tmp_col = unique_column_name(docs, "keeper")
    matched = join_lookup(
        docs,
        representatives,
        {"doc": document_order(), "digest": _text_digest()},
        tmp_col,
        "inner",
    )
    dedup_window = Window.partitionBy(
        F.col(tmp_col)["doc"], F.col(tmp_col)["digest"]
    ).orderBy(F.lit(0))
    return (
        matched.withColumn(tmp_col, F.row_number().over(dedup_window))
        .filter(F.col(tmp_col) == 1)
        .drop(tmp_col)
    )


def _binomial_lower_bound(trials: int, p: float) -> int:
    """Return the largest k such that P(X < k) <= ``_MISS_PROBABILITY``, where X ~ Binomial(trials, p)."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * p**successes
            * (1 - p) ** (trials - successes)
        )
        if cdf > _MISS_PROBABILITY:
            return successes
    return trials


def _text_digest() -> Column:
    return F.unhex(F.md5(text_bytes()))


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest, class_id, class_size`` and the cluster representative (``keeper``) for each distinct text."""
    with temporary_pins(docs.sparkSession, keep_last=True):
        nodes = _build_nodes(docs, similarity)
        members = _bucket_members(nodes, similarity)
        texts = store(
            docs.select(
                document_order().alias("doc"),
                _text_digest().alias("digest"),
                text_bytes().alias("text"),
            )
            .join(nodes.join(members, "node", "left_semi"), ["doc", "digest"])
            .dropDuplicates(["doc", "digest"])
            .select("node", "signature", "text")
        )
        hub_merges = _find_label_merges(
            _assign_star_tiles(members, similarity), texts, similarity
        )
        pair_merges = _find_label_merges(
            _assign_pairwise_tiles(_relabel(members, hub_merges), similarity),
            texts,
            similarity,
        )

        labelled = _relabel(
            _relabel(nodes.withColumn("label", F.col("node")), hub_merges), pair_merges
        )
        summaries = labelled.groupBy("label").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min(F.struct("doc", "digest")).alias("keeper"),
        )
        return store(labelled.select("digest", "label").join(summaries, "label"))


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature_udf = batch_udf(partial(_compute_signatures, similarity), "binary")
    signatures = prepare_for_udf(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        F.octet_length(text_bytes()).alias("n_bytes"),
        signature_udf(text_bytes()).alias("signature"),
    )
    nodes = signatures.groupBy("digest", "n_bytes", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return store(
        nodes.withColumns(
            {"doc": document_order(), "node": F.monotonically_increasing_id()}
        )
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-node LSH bucket. ``company`` is the total size of a node's shared buckets.

    Near duplicates share at least ``least_bands`` buckets with high probability, so each node can skip its
    ``least_bands - 1`` largest buckets and still match them in the smallest one they share. This avoids the
    oversized buckets caused by boilerplate.
    """
    band_bytes = 2 * similarity.rows
    bands = [
        F.substring("signature", band_idx * band_bytes + 1, band_bytes)
        for band_idx in range(similarity.bands)
    ]
    buckets = F.array(
        *(F.xxhash64(F.lit(band_idx), band) for band_idx, band in enumerate(bands))
    )
    banded = nodes.filter(F.length("signature") > 0).select(
        "node", "n_bytes", F.explode(buckets).alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )

    node_window = Window.partitionBy("node")
    size_rank = F.row_number().over(node_window.orderBy(F.desc("size"), "bucket"))
    return store(
        banded.join(shared_buckets, "bucket")
        .withColumns(
            {"crowding": size_rank, "company": F.sum("size").over(node_window)}
        )
        .filter(F.col("crowding") >= similarity.least_bands)
        .select("bucket", "node", "n_bytes", "company", F.col("node").alias("label"))
    )


def _fractional_block_count(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group of nodes fills."""
    return F.greatest(
        F.count("*") / similarity.block_texts, F.sum("n_bytes") / similarity.block_bytes
    )


def _assign_star_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign tiles that pair each hub with every block of the nodes in its buckets."""
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    spokes = store(
        members.join(hubs, "bucket")
        .filter("node != hub")
        .select("hub", "node", "n_bytes")
        .distinct()
    )
    stars = spokes.groupBy("hub").agg(
        F.ceil(_fractional_block_count(similarity)).alias("blocks")
    )
    node_block = F.pmod(F.xxhash64("node"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    assignments = stars.select(
        "hub",
        F.col("hub").alias("node"),
        all_blocks.alias("block"),
        F.lit(_LEFT).alias("side"),
    )
    assignments = assignments.union(
        spokes.join(stars, "hub").select("hub", "node", node_block, F.lit(_RIGHT))
    )
    return assignments.select(
        F.xxhash64("hub", "block").alias("tile"),
        "side",
        "node",
        F.col("node").alias("label"),
    )


def _assign_pairwise_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a tile to each pair of blocks in every bucket that spans several clusters.

    A bucket's largest cluster gets dedicated blocks, numbered last, which need no comparison with each other.
    """
    cluster_loads = members.groupBy("bucket", "label").agg(
        _fractional_block_count(similarity).alias("load")
    )
    buckets = (
        cluster_loads.groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.sum("load").alias("load"),
            F.max(F.struct("load", "label")).alias("main"),
        )
        .filter("classes > 1")
        .select(
            "bucket",
            "main",
            F.ceil(F.col("load") - F.col("main.load")).alias("mixed_blocks"),
        )
    )
    mixed_blocks = F.col("mixed_blocks")
    main_blocks = F.ceil("main.load")
    node_hash = F.xxhash64("node")
    is_main = F.col("label") == F.col("main.label")
    block_id = F.when(is_main, mixed_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, mixed_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, mixed_blocks).otherwise(mixed_blocks + main_blocks) - 1,
    )
    assignments = members.join(buckets, "bucket").withColumns(
        {"own": block_id, "other": F.explode(paired_blocks)}
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    side = (
        F.when(F.col("own") < F.col("other"), _LEFT)
        .when(F.col("own") > F.col("other"), _RIGHT)
        .otherwise(_BOTH)
    )
    return assignments.select(tile.alias("tile"), side.alias("side"), "node", "label")


def _find_label_merges(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidates and map every ``label`` with a verified edge to its new label, ``merged_into``."""
    tiles = (
        assignments.join(texts, "node").repartition("tile").sortWithinPartitions("tile")
    )
    edges = store(
        map_batches(
            tiles, partial(_verify_tiles, similarity), "node long, neighbour long"
        )
    )
    return connected_components(edges).toDF("label", "merged_into")


def _relabel(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, "label", "left")
    return joined.withColumn("label", F.coalesce("merged_into", "label")).drop(
        "merged_into"
    )


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute the ProbMinHash signature of each text. A text without words gets an empty signature."""
    shingles = Shingles.of(Strings.of(texts), similarity.shingle_words)
    signatures = []
    counts = np.diff(shingles.offsets)
    for chunk in bounded_slices(
        counts + similarity.slots, _SIGNATURE_BATCH_SIZE * similarity.slots
    ):
        signatures.append(shingles[chunk].signatures(similarity.slots))
    data = np.concatenate(signatures)[counts > 0].view(np.uint8).ravel()
    return Strings(
        data, lengths_to_offsets(2 * similarity.slots * (counts > 0))
    ).to_arrow()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(batch["tile"].to_numpy())
        tile_bytes = np.diff(Strings.of(batch["text"]).offsets[starts])
        for chunk in bounded_slices(tile_bytes, BATCH_BYTES):
            yield batch[starts[chunk.start] : starts[chunk.stop]]
        pending = [batch[starts[-1] :]]
    yield from pending


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    min_matching_slots = similarity.least_slots
    for batch in _rebatch_by_tile(batches):
        shingles = Shingles.of(Strings.of(batch["text"]), similarity.shingle_words)
        signatures = (
            Strings.of(batch["signature"]).data.view(np.uint16).reshape(len(batch), -1)
        )
        sides = batch["side"].to_numpy()
        labels = batch["label"].to_numpy()
        edges = []
        for start, count in zip(*find_runs(batch["tile"].to_numpy())):
            tile = slice(start, start + count)
            tile_data = (
                shingles[tile],
                signatures[tile],
                sides[tile],
                labels[tile].copy(),
            )
            edges.extend(
                _links_in_tile(
                    *tile_data,
                    similarity.threshold - _ROUNDING_TOLERANCE,
                    min_matching_slots,
                )
            )
        yield dict(
            zip(("node", "neighbour"), np.array(edges, np.int64).reshape(-1, 2).T)
        )


def _links_in_tile(
    shingles: Shingles,
    signatures: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
    threshold: float,
    min_matching_slots: int,
) -> Iterator[tuple[int, int]]:
    """Yield the label pair of each verified edge. ``labels`` is merged in place, so no edge is redundant."""
    shared_mass = shingles.shared_mass()
    is_eligible = shared_mass >= threshold
    right_nodes = np.flatnonzero(is_eligible & (sides != _LEFT))
    for left in np.flatnonzero(is_eligible & (sides != _RIGHT)):
        candidates = right_nodes[
            (labels[right_nodes] != labels[left])
            & ((sides[left] == _LEFT) | (right_nodes > left))
        ]
        candidates = candidates[
            1 / (1 / shared_mass[left] + 1 / shared_mass[candidates] - 1) >= threshold
        ]
        for right in candidates[
            (signatures[candidates] == signatures[left]).sum(axis=1)
            >= min_matching_slots
        ]:
            if (
                labels[left] != labels[right]
                and shingles.similarity(left, right) >= threshold
            ):
                yield labels[left], labels[right]
                labels[labels == labels[right]] = labels[left]
