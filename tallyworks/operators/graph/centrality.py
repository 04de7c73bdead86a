"""Graph centrality algorithms: k-core and PageRank."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, when

from tallyworks.operators.graph.links import (
    EdgeIndex,
    degrees,
    build_adjacency_lists,
    neighbours,
    remove_nodes,
)
from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import (
    drop_staged,
    leaving_one_table,
    stage,
    stage_with_metrics,
)

# Rewrite the edge list once pruned nodes account for this fraction of the total degree.
_SHARE_PER_SWEEP = 0.25

# Maximum number of PageRank iterations run as one job between convergence checks.
_MAX_STEPS_PER_PASS = 6


@leaving_one_table
def core(edges: DataFrame, k: int) -> DataFrame:
    """Compute the k-core: the maximal subgraph in which every node has degree at least `k`.

    Returns each core node with its original `degree` and its `core_degree`. Nodes below `k` are
    pruned in rounds. Every round but the last removes a fixed fraction of the edges, so the total
    number of edges rewritten is a small multiple of the input size.
    """
    is_below_k = col("degree") < k
    original_degrees = None
    while True:
        nodes, degree_sums = stage_with_metrics(
            degrees(edges),
            "degrees",
            all=F.sum("degree"),
            short=F.sum(when(is_below_k, col("degree"))),
        )
        original_degrees = nodes if original_degrees is None else original_degrees
        if not degree_sums["short"]:
            return original_degrees.join(nodes.toDF("node", "core_degree"), "node")
        threshold = _SHARE_PER_SWEEP * degree_sums["all"]
        pruned_nodes = nodes.filter(is_below_k)
        if degree_sums["short"] < threshold:
            pruned_nodes = _follow_losses(edges, nodes, k, threshold)
        remaining_edges = stage(remove_nodes(edges, pruned_nodes, "a", "b"), "links")
        if nodes is not original_degrees:
            drop_staged(edges, nodes)
        edges = remaining_edges


@leaving_one_table
def _follow_losses(
    edges: DataFrame, nodes: DataFrame, k: int, threshold: float
) -> DataFrame:
    """Iteratively prune nodes whose remaining degree is below `k`, and return the pruned nodes.

    Stops when no more nodes qualify or the pruned nodes' total degree reaches `threshold`. Each
    iteration reads only the buckets of newly pruned nodes and writes only the affected nodes.
    """
    index = EdgeIndex(
        lookup(neighbours(edges), nodes.toDF("neighbour", "degree"), "neighbour")
    )
    nodes_below_k = nodes.filter(col("degree") < k)
    affected = nodes_below_k.selectExpr("*", "0L AS lost", "true AS falls")
    stale_tables = []
    remaining_degree = col("degree") - col("lost")
    while True:
        affected, metrics = stage_with_metrics(
            affected,
            "losses",
            buckets=collect_set(when(col("falls"), index.bucket)),
            fallen=F.sum(when(remaining_degree < k, col("degree"))),
        )
        drop_staged(*stale_tables)
        stale_tables = [affected]
        if not metrics["buckets"] or metrics["fallen"] >= threshold:
            return affected.filter(remaining_degree < k)
        removed_edges = index.leaving(
            affected.filter("falls").select("node"), metrics["buckets"]
        )
        affected = (
            removed_edges.selectExpr(
                "neighbour AS node", "degree", "1L AS lost", "1 AS newly"
            )
            .unionByName(affected.selectExpr("node", "degree", "lost", "0 AS newly"))
            .groupBy("node", "degree")
            .agg(F.sum("lost").alias("lost"), F.sum("newly").alias("newly"))
            .withColumn(
                "falls", (remaining_degree < k) & (remaining_degree + col("newly") >= k)
            )
        )


@leaving_one_table
def influence(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's PageRank as `influence`, with relative error below `tolerance`.

    Solves influence = (1 - damping) + damping * sum(neighbour scores), where a node's score is
    its influence divided by its degree. The graph is undirected, so Chebyshev acceleration
    applies and takes less than a third as many steps as power iteration.

    An unaccelerated step contracts the error by a factor of `damping`, so its largest delta
    bounds the error of every score. That bound is the convergence criterion.
    """
    adjacency = stage(build_adjacency_lists(edges), "neighbours")
    scores = adjacency.selectExpr(
        "node", "1 / degree AS share", "1 / degree AS earlier"
    ).distinct()
    weights = _iter_chebyshev_weights(damping)
    num_steps = _MAX_STEPS_PER_PASS
    decay = damping / (1 + math.sqrt(1 - damping**2))
    stale_tables = []
    while True:
        for weight in islice(weights, num_steps):
            scores = _propagate_scores(adjacency, scores, damping, weight)
        scores, metrics = stage_with_metrics(
            scores,
            "influence",
            move=F.max(F.abs(col("plain") - col("earlier"))),
            smallest=F.min("plain"),
        )
        drop_staged(*stale_tables)
        stale_tables = [scores]
        error = (metrics["move"] or 0) * damping / (1 - damping)
        max_error = (metrics["smallest"] or 0) * tolerance / (1 + tolerance)
        if error <= max_error:
            return scores.select(
                "node", (col("plain") * col("degree")).alias("influence")
            )
        step_counts = (
            n for n in range(1, _MAX_STEPS_PER_PASS) if error * decay**n <= max_error
        )
        num_steps = next(step_counts, _MAX_STEPS_PER_PASS)


def _iter_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev extrapolation weight for each iteration."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _propagate_scores(
    adjacency: DataFrame, scores: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one PageRank step; `plain` is the standard update and `share` the accelerated one."""
    # Each node also sends its state to itself, so the input is scanned only once per step.
    state_columns = ("degree", "share", "earlier")
    state_exprs = [
        f"max(if(node = receiver, {name}, NULL)) AS {name}" for name in state_columns
    ]
    aggregated_messages = (
        lookup(adjacency, scores.select("node", "share", "earlier"), "node")
        .selectExpr("*", "explode(array_append(neighbours, node)) AS receiver")
        .groupBy("receiver")
        .agg(
            expr("sum(if(node = receiver, 0, share)) AS inflow"),
            *map(expr, state_exprs),
        )
    )
    standard_update = (1 - damping + damping * col("inflow")) / col("degree")
    return aggregated_messages.select(
        col("receiver").alias("node"),
        "degree",
        standard_update.alias("plain"),
        (weight * standard_update + (1 - weight) * col("earlier")).alias("share"),
        col("share").alias("earlier"),
    )
