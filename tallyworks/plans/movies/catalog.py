"""Readers for ratings and titles, title lookups and rating summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    split,
    transform,
    trim,
)

from tallyworks.operators.joins import lookup
from tallyworks.sources.files import read_csv
from tallyworks.sources.tables import SCHEMAS

# CSV reader options for the two headerless input files.
RATINGS_CSV_OPTIONS = {"sep": "\t"}
TITLES_CSV_OPTIONS = {"sep": "|", "encoding": "ISO-8859-1", "multiline": True}


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read user, movie, rating and timestamp from tab-separated files; malformed fields are null."""
    return read_csv(spark, path, SCHEMAS["movie_ratings"], **RATINGS_CSV_OPTIONS)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read movie ID and title, the first two fields of a pipe-separated Latin-1 catalog."""
    return read_csv(spark, path, "movie_id bigint, title string", **TITLES_CSV_OPTIONS)


def add_title(
    df: DataFrame, titles_df: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the title of the movie in `id_col` as `output_col`, falling back to `Movie ID <id>`."""
    lookup_df = titles_df.select("movie_id", "title").toDF(id_col, output_col)
    fallback_title = concat(lit("Movie ID "), col(id_col).cast("string"))
    return lookup(df, lookup_df, id_col, "left").withColumn(
        output_col, coalesce(output_col, fallback_title)
    )


def find_most_rated_movie(ratings_df: DataFrame) -> int | None:
    """Return the non-null movie ID with the most rows (lowest ID on ties), or None if there is none."""
    counts_df = ratings_df.dropna(subset="movie_id").groupBy("movie_id").count()
    top_row = counts_df.orderBy(desc("count"), "movie_id").first()
    return top_row.movie_id if top_row else None


def summarize_ratings(ratings_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Return each rated movie's title, rating count, distinct rater count and mean rating."""
    metrics = {
        "rating_count": count("rating"),
        "rater_count": count_distinct("user_id"),
        "mean_rating": avg("rating"),
    }
    summary_df = (
        ratings_df.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return add_title(summary_df, titles_df, "movie_id", "title").select(
        "movie_id", "title", *metrics
    )


def summarize_genres(ratings_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Return rated movie count, rating count and mean rating per genre; a movie counts in all its genres."""
    per_movie_df = (
        ratings_df.dropna(subset="rating")
        .groupBy("movie_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("total"))
    )
    genres = array_distinct(transform(split("genres", ","), lambda genre: trim(genre)))
    return (
        per_movie_df.join(titles_df, "movie_id")
        .withColumn("genre", explode(array_remove(genres, "")))
        .groupBy("genre")
        .agg(
            count("*").alias("movie_count"),
            F.sum("ratings").alias("rating_count"),
            (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
        )
    )
