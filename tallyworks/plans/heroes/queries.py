"""Graph jobs that read adjacency lists and hero names from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.heroes import adjacency
from tallyworks.plans.heroes.names import parse_names
from tallyworks.plans.heroes.network import Network
from tallyworks.sources.tables import read_table


def _read_hero_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_lines")


def hero_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated undirected edges, flagging whether both heroes list each other."""
    return adjacency.links(_read_hero_lines(spark, data_dir)).toDF(
        "hero_a", "hero_b", "mutual"
    )


def hero_most_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 heroes by degree, including ties, with their names."""
    names_df = parse_names(read_table(spark, data_dir, "hero_names"))
    return adjacency.find_most_connected(_read_hero_lines(spark, data_dir), names_df)


def hero_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's degrees of separation from the most connected hero."""
    return Network.from_lines(_read_hero_lines(spark, data_dir)).separation()


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, showing which heroes are disconnected from the main one."""
    return Network.from_lines(_read_hero_lines(spark, data_dir)).components()


def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of heroes who appear mostly with each other."""
    return Network.from_lines(_read_hero_lines(spark, data_dir)).communities()


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's PageRank score in the co-appearance graph."""
    return Network.from_lines(_read_hero_lines(spark, data_dir)).influence()


def hero_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core, the largest subgraph in which every hero has at least five neighbours."""
    return Network.from_lines(_read_hero_lines(spark, data_dir)).core()
