"""Edge list utilities shared by the graph algorithms."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, count, lit, pmod, xxhash64

from tallyworks.operators.joins import lookup
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage


def neighbours(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as `node` and `neighbour`."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def degrees(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each node."""
    return neighbours(edges).groupBy("node").agg(count("*").alias("degree"))


def build_adjacency_lists(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return each node's `degree` and `neighbours`, splitting hubs into rows of about `chunk_size`.

    Joining with the result shuffles and sorts about one row per node instead of two per edge.
    """
    chunk_id = pmod(xxhash64("neighbour"), ceil(col("degree") / chunk_size))
    return (
        lookup(neighbours(edges), degrees(edges), "node")
        .groupBy("node", "degree", chunk_id.alias("part"))
        .agg(collect_list("neighbour").alias("neighbours"))
        .drop("part")
    )


def remove_nodes(
    edges: DataFrame, nodes: DataFrame, *endpoint_columns: str
) -> DataFrame:
    """Drop the edges where any of `endpoint_columns` matches a `node` in `nodes`."""
    for column in endpoint_columns:
        edges = lookup(edges, nodes.select(col("node").alias(column)), column, "anti")
    return edges


class EdgeIndex:
    """Edges partitioned into hash buckets by `node`, so small lookups scan only a few buckets."""

    def __init__(self, edges: DataFrame):
        self.bucket = pmod(
            xxhash64("node"), lit(get_shuffle_partitions(edges.sparkSession))
        )
        bucketed = edges.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        self.edges = stage(bucketed, "edges", partition_by="bucket")

    def leaving(self, nodes: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Join `nodes` with their outgoing edges. `buckets` must include every node's bucket."""
        return lookup(
            self.edges.filter(col("bucket").isin(list(buckets))), nodes, "node"
        )
