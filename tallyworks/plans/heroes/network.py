"""Co-appearance graph metrics: shortest paths, components, communities, PageRank and k-core."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from tallyworks.operators import graph
from tallyworks.operators.joins import lookup
from tallyworks.plans.heroes import adjacency
from tallyworks.sources.workspace import stage

# Each hero's baseline PageRank score; the rest is contributed by neighbours.
RESET_PROBABILITY = 0.15


@dataclass(frozen=True)
class Network:
    """A graph with nodes in `heroes` (`node`), isolated ones included, and edges in `links` (`a`, `b`)."""

    heroes: DataFrame
    links: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Network":
        """Parse adjacency lines, materializing the edges since every metric reads them repeatedly."""
        heroes_df = (
            adjacency.parse_adjacency_lines(lines_df)
            .select(col("listed").alias("node"))
            .distinct()
        )
        return cls(
            heroes_df, stage(adjacency.links(lines_df).select("a", "b"), "links")
        )

    def separation(self, start: int | None = None) -> DataFrame:
        """Return each hero's shortest-path `distance` from `start`, or null if unreachable.

        `start` defaults to the hero with the highest degree, breaking ties by lowest ID.
        """
        if start is None:
            degrees_df = self.heroes.join(graph.degrees(self.links), "node", "left")
            source_df = degrees_df.orderBy(desc("degree"), "node").limit(1)
        else:
            source_df = self.heroes.filter(col("node") == start)
        return self._for_every_hero(graph.distances(self.links, source_df))

    def components(self) -> DataFrame:
        """Return each hero's connected component ID (its lowest hero ID) and component size."""
        components_df = graph.groups(self.heroes, self.links)
        return components_df.toDF("hero_id", "component_id", "component_size")

    def communities(self) -> DataFrame:
        """Return each hero's community ID (its lowest hero ID) and size, and total and internal degree."""
        communities_df = stage(
            graph.groups(self.heroes, graph.closest_ties(self.links)), "casts"
        )
        edges_df = self.links
        for endpoint in ("a", "b"):
            edges_df = lookup(
                edges_df,
                communities_df.selectExpr(
                    f"node AS {endpoint}", f"lowest AS cast_{endpoint}"
                ),
                endpoint,
            )
        degrees_df = (
            edges_df.selectExpr(
                "explode(array(a, b)) AS node", "cast_a = cast_b AS is_inner"
            )
            .groupBy("node")
            .agg(count("*").alias("degree"), count_if("is_inner").alias("inner_degree"))
        )
        with_degrees_df = communities_df.join(degrees_df, "node", "left").fillna(0)
        return with_degrees_df.toDF(
            "hero_id", "community_id", "community_size", "degree", "inner_degree"
        )

    def influence(self, tolerance: float = 0.01) -> DataFrame:
        """Return each hero's PageRank as `influence`, which averages 1 in each component with edges."""
        ranks_df = graph.influence(self.links, 1 - RESET_PROBABILITY, tolerance)
        return self._for_every_hero(ranks_df).fillna({"influence": RESET_PROBABILITY})

    def core(self, k: int = 5) -> DataFrame:
        """Return the k-core: the largest subgraph in which every hero has at least `k` neighbours."""
        return graph.core(self.links, k).withColumnRenamed("node", "hero_id")

    def _for_every_hero(self, metrics_df: DataFrame) -> DataFrame:
        return self.heroes.join(metrics_df, "node", "left").withColumnRenamed(
            "node", "hero_id"
        )
