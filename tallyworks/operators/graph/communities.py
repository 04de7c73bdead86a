"""Community detection: finding groups of nodes whose edges are mostly internal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, collect_list, desc, explode

from tallyworks.operators.graph.links import degrees
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import deduplicate_by_key
from tallyworks.sources.workspace import leaving_one_table, stage


def count_common_neighbours(edges: DataFrame) -> DataFrame:
    """Return each edge (`a`, `b`) with the number of neighbours its endpoints share as `common`.

    Edges are oriented towards their higher-degree endpoint, and each triangle is enumerated from
    its lowest-ranked node. This avoids pairing a hub's neighbours and bounds the length of each
    adjacency list by sqrt(2 * edge count).
    """
    degree_df = stage(degrees(edges), "degrees")
    joined = lookup(
        lookup(edges, degree_df.toDF("a", "of_a"), "a"),
        degree_df.toDF("b", "of_b"),
        "b",
    )
    is_forward = "of_a < of_b OR (of_a = of_b AND a < b)"
    oriented = joined.selectExpr(
        f"if({is_forward}, a, b) AS a", f"if({is_forward}, b, a) AS b"
    )
    adjacency = stage(
        oriented.groupBy("a").agg(collect_list("b").alias("above_a")), "lists"
    )
    pairs = lookup(
        adjacency.withColumn("b", explode("above_a")),
        adjacency.toDF("b", "above_b"),
        "b",
    )
    triangle_edges = pairs.withColumn(
        "c", explode(array_intersect("above_a", "above_b"))
    ).selectExpr("stack(3, a, b, a, c, b, c) AS (a, b)", "1 AS common")
    all_edges = adjacency.selectExpr("a", "explode(above_a) AS b", "0 AS common")
    return (
        triangle_edges.union(all_edges)
        .groupBy("a", "b")
        .agg(F.sum("common").alias("common"))
    )


@leaving_one_table
def closest_ties(edges: DataFrame) -> DataFrame:
    """Return each node's edge to the neighbour with which it has the most common neighbours.

    Ties are broken by lowest node ID. The connected components of these edges are the graph's
    communities.
    """
    counts = count_common_neighbours(edges).selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "common"
    )
    return deduplicate_by_key(counts, ["a"], [desc("common"), "b"]).drop("common")
