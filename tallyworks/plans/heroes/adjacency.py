"""Space-delimited adjacency lists: each line is a hero ID followed by co-appearing hero IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    substring_index,
)

from tallyworks.functions.text import pieces
from tallyworks.operators import graph
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import filter_to_minimum, get_top_n_with_ties
from tallyworks.plans.heroes.names import read_names
from tallyworks.sources.files import read_lines

# Matches a space-delimited token that contains only digits.
_ID_PATTERN = r"(?<![^ ])\d++(?![^ ])"


def parse_adjacency_lines(lines_df: DataFrame) -> DataFrame:
    """Explode each line into one (`hero`, `listed`) row per ID, including the hero's own.

    Tokens that aren't 64-bit IDs are dropped, as are lines that don't start with a valid ID.
    """
    return (
        lines_df.withColumn(
            "hero", regexp_extract("line", rf"\A{_ID_PATTERN}", 0).try_cast("bigint")
        )
        .select(
            "hero",
            explode(regexp_extract_all("line", lit(_ID_PATTERN), 0)).alias("listed"),
        )
        .withColumn("listed", col("listed").try_cast("bigint"))
        .dropna()
    )


def links(lines_df: DataFrame) -> DataFrame:
    """Return distinct undirected edges (`a` < `b`), flagged `mutual` if each lists the other."""
    hero, neighbour = col("hero"), col("listed")
    return (
        parse_adjacency_lines(lines_df)
        .filter(hero != neighbour)
        .groupBy(
            least(hero, neighbour).alias("a"), greatest(hero, neighbour).alias("b")
        )
        .agg((F.min(hero) != F.max(hero)).alias("mutual"))
    )


def find_most_connected(
    lines_df: DataFrame, names_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` heroes by degree, including ties, each with the name that sorts first."""
    degrees_df = graph.degrees(links(lines_df)).withColumnRenamed("node", "hero_id")
    deduplicated_names_df = names_df.groupBy("hero_id").agg(F.min("name").alias("name"))
    return (
        get_top_n_with_ties(degrees_df, [], "degree", n)
        .join(deduplicated_names_df, "hero_id", "left")
        .select("hero_id", "name", "degree", "place")
    )


def find_least_connected(lines_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return the named heroes with the fewest `connections`, including ties, one row per name.

    This is a fast count on raw text: every token after the first counts as a connection, even
    invalid or duplicate ones. The minimum is taken over all leading tokens, named or not.
    """
    counts_df = lines_df.groupBy(substring_index("line", " ", 1).alias("id_text")).agg(
        F.sum(size(pieces(col("line"))) - 1).alias("connections")
    )
    keyed_names_df = names_df.withColumn("id_text", col("hero_id").cast("string"))
    least_connected_df = filter_to_minimum(counts_df, "connections")
    return lookup(keyed_names_df, least_connected_df, "id_text").select(
        "hero_id", "name", "connections"
    )


def find_least_connected_in_files(
    spark: SparkSession, graph_path: str, names_path: str
) -> DataFrame:
    """Run `find_least_connected` on an adjacency list file and a names file."""
    return find_least_connected(
        read_lines(spark, graph_path), read_names(spark, names_path)
    )
