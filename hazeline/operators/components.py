"""Connected components by iterative, partition-local graph contraction."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.skew import join_lookup

# Approximate limit on the number of edges a task buffers in memory.
MAX_PARTITION_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_PARTITION_EDGES
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative of its ``component``.

    In each iteration, tasks contract every component of their local subgraph to a single root.
    Nodes shared between subgraphs link their roots, and these links form the next, smaller graph.
    Roots are chosen by a new hash in each iteration, so the iteration count is logarithmic in
    the graph size, regardless of graph diameter or component size.
    """
    mappings = []
    edges = checkpoint(edges)
    for seed in itertools.count():
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
            "a"
        )
        roots = checkpoint(
            partitioned.mapInArrow(
                _make_contraction_task(seed, max_edges), "node LONG, root LONG"
            )
        )
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        mappings.append(min_roots)
        root_links = roots.join(min_roots, "node").filter("root <> component")
        edges = checkpoint(
            root_links.selectExpr("root AS a", "component AS b").distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = join_lookup(
            mapping, final_labels, ["component"], "node", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _make_contraction_task(seed: int, max_edges: int) -> Callable[[Iterator], Iterator]:
    multiplier = np.random.default_rng(seed).integers(2**63, dtype=np.uint64) * 2 + 1

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [col.to_numpy() for col in pa.Table.from_batches(batches).columns]
        )
        # An odd multiplier permutes the 64-bit IDs without collisions.
        hashed_ids = endpoints.astype(np.uint64).ravel() * multiplier
        _, first_idx, inverse = np.unique(
            hashed_ids, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_idx]
        pairs = inverse.reshape(2, -1)
        parent = np.arange(len(first_idx))
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield find_roots(buffer)
                buffer = []
        if buffer:
            yield find_roots(buffer)

    return contract_partition
