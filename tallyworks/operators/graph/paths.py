"""Shortest-path distances in a graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct, when

from tallyworks.operators.graph.links import EdgeIndex, neighbours, remove_nodes
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import union_all
from tallyworks.sources.workspace import (
    drop_staged,
    leaving_one_table,
    stage,
    stage_with_metrics,
)

# By this iteration, the search has usually traversed the dense core of the graph.
_FIRST_CONTRACTION_PASS = 8


@leaving_one_table
def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each reachable node's `distance` in hops from the nearest `node` in `sources`.

    The search needs one iteration per hop of the longest path, so chains of degree-2 nodes are
    first contracted into single edges weighted by their length. The search runs on the remaining
    junction nodes, and each interior node takes the shorter distance via its chain's two ends.
    """
    sources = stage(sources.select("node").distinct(), "sources")
    chain_ends = _find_chain_ends(edges, sources)
    unit_edges = neighbours(edges).withColumn("length", lit(1))
    shortcuts = chain_ends.selectExpr(
        "came_from AS node", "end AS neighbour", "length + 1 AS length"
    )
    contracted = remove_nodes(
        unit_edges.unionByName(shortcuts), chain_ends, "node", "neighbour"
    )
    junction_distances = _compute_shortest_distances(contracted, sources)
    interior_distances = (
        lookup(chain_ends, junction_distances.withColumnRenamed("node", "end"), "end")
        .groupBy("node")
        .agg(F.min(col("distance") + col("length")).alias("distance"))
    )
    return junction_distances.unionByName(interior_distances)


def _find_chain_ends(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the chain `end` and the `length` to it for each interior `node`, away from `came_from`.

    Uses pointer jumping, so a chain of n nodes takes log n iterations. A cycle with no junction
    is detected when its lowest node is visited twice.
    """
    bounds = [F.min("neighbour").alias("low"), F.max("neighbour").alias("high")]
    interior = (
        neighbours(edges).groupBy("node").agg(F.count("*").alias("degree"), *bounds)
    )
    interior = interior.filter("degree = 2 AND low < high").join(
        sources, "node", "anti"
    )
    directions = "stack(2, low, high, high, low) AS (came_from, end)"
    initial = interior.selectExpr(
        "node", directions, "node AS last", "node AS lowest", "1 AS length"
    )
    active = pointers = stage(initial, "pointers")
    resolved = []
    while True:
        jump = struct("end", "last", "lowest", "length").alias("rest")
        successors = pointers.select(
            col("came_from").alias("last"), col("node").alias("end"), jump
        )
        # A pointer shorter than the active pointers has already reached the end of its chain.
        is_active = "rest.length <=> length AND rest.lowest != lowest AS moves"
        updated = active.join(successors, ["last", "end"], "left").selectExpr(
            "node",
            "came_from",
            "coalesce(rest.end, end) AS end",
            "coalesce(rest.last, last) AS last",
            "least(rest.lowest, lowest) AS lowest",
            "length + zeroifnull(rest.length) AS length",
            is_active,
        )
        updated, metrics = stage_with_metrics(
            updated, "pointers", moving=count_if("moves")
        )
        pointers = union_all([*resolved, updated])
        if not metrics["moving"]:
            return pointers
        active = updated.filter("moves")
        resolved.append(updated.filter("NOT moves"))


def _compute_shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute shortest distances from `sources` over edges weighted by `length`.

    Each iteration relaxes the edges of the frontier, the nodes whose distance just improved. A
    node no farther away than the nearest frontier node is settled and cannot improve. Settled
    nodes and their edges are pruned whenever the iteration count doubles to keep the tables small.
    """
    index = EdgeIndex(edges)
    is_frontier = col("fresh")
    settled = []
    visited = sources.selectExpr("node", "0 AS distance", "true AS fresh")
    stale_tables = []
    for iteration in count(1):
        visited, metrics = stage_with_metrics(
            visited,
            "reached",
            buckets=collect_set(when(is_frontier, index.bucket)),
            nearest=F.min(when(is_frontier, col("distance"))),
        )
        drop_staged(*stale_tables)
        stale_tables = [visited]
        if not metrics["buckets"]:
            return union_all([*settled, visited]).drop("fresh")
        if iteration >= _FIRST_CONTRACTION_PASS and iteration.bit_count() == 1:
            is_settled = ~is_frontier & (col("distance") <= metrics["nearest"])
            settled.append(stage(visited.filter(is_settled), "finished"))
            stale_tables.append(index.edges)
            index = EdgeIndex(
                remove_nodes(index.edges, settled[-1], "node", "neighbour")
            )
            visited = visited.filter(~is_settled)
        candidates = index.leaving(
            visited.filter(is_frontier), metrics["buckets"]
        ).selectExpr("neighbour AS node", "distance + length AS offer")
        by_node = visited.unionByName(candidates, allowMissingColumns=True).groupBy(
            "node"
        )
        min_distances = by_node.agg(
            F.min("distance").alias("known"), F.min("offer").alias("offer")
        )
        visited = min_distances.selectExpr(
            "node",
            "least(known, offer) AS distance",
            "NOT known <=> least(known, offer) AS fresh",
        )
