"""Parsing of hero names files, which contain lines such as `17 "SOME NAME"`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, when

from tallyworks.sources.files import read_lines


def parse_names(lines_df: DataFrame) -> DataFrame:
    """Parse `hero_id` and `name` from non-blank lines, setting only malformed fields to null.

    Fields are delimited by single spaces, so names containing spaces must be quoted.
    """
    fields = from_csv(
        "line", "hero_id bigint, name string", {"sep": " ", "escape": '"'}
    )
    # The CSV parser would also accept non-ASCII digits in a bigint.
    has_ascii_id = col("line").rlike(r'\A"?[+-]?\d++"?(?: |\z)')
    return (
        lines_df.filter(col("line").rlike(r"\S"))
        .withColumn("fields", fields)
        .select(
            when(has_ascii_id, col("fields.hero_id")).alias("hero_id"), "fields.name"
        )
    )


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """Read `hero_id` and `name` from names files."""
    return parse_names(read_lines(spark, path))
