"""Connected components of an undirected graph, by randomised contraction.

Each iteration computes local components for every task-sized batch of edges, then merges each node into the
lowest-hash node of any local component it belongs to. The graph shrinks by at least a constant fraction per
iteration regardless of its shape, so long chains need a logarithmic number of iterations, and the neighbours
of a high-degree node are never gathered in one partition.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import materialize
from ledgerloom.session import task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, identified by one of its member nodes.

    ``edges`` must be materialized and have the columns ``node`` and ``neighbour``, in one or both directions.
    """
    mappings: list[DataFrame] = []
    rows_per_task = task_rows(edges.sparkSession)
    while edge_count := edges.count():
        mappings.append(
            materialize(
                _assign_component_leaders(
                    edges.coalesce(math.ceil(edge_count / rows_per_task)),
                    rows_per_task,
                    seed=len(mappings),
                )
            )
        )
        edges = materialize(
            edges.join(mappings[-1], "node")
            .join(mappings[-1].toDF("neighbour", "neighbour_component"), "neighbour")
            .filter("component != neighbour_component")
            .selectExpr("component as node", "neighbour_component as neighbour")
            .distinct()
        )

    components = (
        mappings.pop() if mappings else edges.selectExpr("node", "node as component")
    )
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) as component")
    return components


def find_conflict_groups(claims: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by a shared ``claim``, directly or transitively."""
    min_node_per_claim = claims.groupBy("claim").agg(F.min("node").alias("neighbour"))
    edges = (
        claims.join(min_node_per_claim, "claim")
        .filter("node != neighbour")
        .select("node", "neighbour")
    )
    return connected_components(materialize(edges))


def _assign_component_leaders(
    edges: DataFrame, batch_size: int, seed: int
) -> DataFrame:
    def contract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Index nodes in hash order, then merge each root into its lowest adjacent root until convergence."""
        endpoints = pa.concat_arrays(
            [batch["node"], batch["neighbour"]]
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [batch["node_hash"], batch["neighbour_hash"]]
        )
        hash_order = np.argsort(hashes)
        pairs = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)
        root = np.arange(len(hashes))
        while (root[pairs[0]] != root[pairs[1]]).any():
            np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(root),
                "hash": hashes[hash_order][root],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield contract_batch(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield contract_batch(pa.concat_batches(buffer))

    hashed_edges = edges.select(
        "node",
        "neighbour",
        *(
            F.xxhash64(F.lit(seed), name).alias(f"{name}_hash")
            for name in ("node", "neighbour")
        ),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    local_leaders = hashed_edges.mapInArrow(
        contract_partition, f"node {node_type}, leader {node_type}, hash bigint"
    )
    return local_leaders.groupBy("node").agg(
        F.min(F.struct("hash", "leader"))["leader"].alias("component")
    )
