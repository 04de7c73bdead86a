"""Connected components of a graph."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import (
    drop_staged,
    leaving_one_table,
    stage,
    stage_with_metrics,
)

# Number of Arrow batches (10,000 edges each by default) that a task processes at once.
_BATCHES_PER_CHUNK = 200


@leaving_one_table
def components(edges: DataFrame) -> DataFrame:
    """Label each node with `component`, an arbitrary representative of its connected component.

    Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked
    node that any task can connect it to. This contracts even a long chain by a constant factor,
    so the number of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). `edges` is scanned twice.
    """
    mappings = []
    for iteration in count():
        root = min_by("component", "rank").alias("component")
        mapping = stage(
            _find_local_components(edges, iteration).groupBy("node").agg(root), "merge"
        )
        mappings.append(mapping)
        contracted, metrics = stage_with_metrics(
            _contract_graph(edges, mapping), "links", links=F.count("*")
        )
        if iteration:
            drop_staged(edges)
        edges = contracted
        if metrics["links"] == 0:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each of `nodes` with the `lowest` node ID and `size` of its connected component."""
    labels = components(edges)
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return nodes.join(
        lookup(labels, component_stats, "component"), "node", "left"
    ).selectExpr(
        "node", "coalesce(lowest, node) AS lowest", "coalesce(size, 1) AS size"
    )


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `component` of lowest `rank` reachable within a partition's chunk."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            # The hash is injective on integers, so ranks uniquely identify nodes.
            ranks, first_indices, endpoints = np.unique(
                np.append(table["rank_a"], table["rank_b"]),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.append(table["a"], table["b"])[first_indices]
            root = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch(
                {"node": nodes, "component": nodes[root], "rank": ranks[root]}
            )

    ranked = edges.select(
        "a",
        "b",
        *[xxhash64(lit(seed), name).alias(f"rank_{name}") for name in ("a", "b")],
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        union_find, f"node {node_type}, component {node_type}, rank bigint"
    )


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, dropping self-loops and duplicate edges."""
    joined = lookup(
        lookup(edges, mapping.toDF("a", "new_a"), "a"), mapping.toDF("b", "new_b"), "b"
    )
    return (
        joined.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
