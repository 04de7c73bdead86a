"""Jobs that write movie similarities to an output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.plans.movies import similarity
from tallyworks.plans.movies.catalog import read_ratings, read_titles, add_title
from tallyworks.plans.movies.similarity import SimilarityThresholds
from tallyworks.sources.files import write_parquet


def store_all_pairs(ratings: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the `pairs` folder with the score of every movie pair."""
    return write_parquet(similarity.score_all_pairs(ratings), f"{output_folder}/pairs")


def write_similar_movies(
    pairs: DataFrame,
    titles: DataFrame,
    movie_id: int | None,
    output_folder: str,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
) -> DataFrame:
    """Overwrite `similar-to-<id>` with a movie's strong pairs and return the top ten."""
    target_id = lit(movie_id)
    strong_pairs = pairs.filter(
        target_id.isin(col("movie1"), col("movie2")) & thresholds.exceeded()
    )
    stored_pairs = write_parquet(strong_pairs, f"{output_folder}/similar-to-{movie_id}")
    neighbours = similarity.find_nearest_neighbours(stored_pairs).filter(
        col("movie_id") == target_id
    )
    with_title = add_title(neighbours, titles, "movie_id", "title")
    return (
        add_title(with_title, titles, "similar_id", "similar_title")
        .select(
            "place",
            "movie_id",
            "title",
            "similar_id",
            "similar_title",
            "score",
            "strength",
        )
        .orderBy("place")
    )


def write_neighbours(
    ratings: DataFrame,
    titles: DataFrame,
    output_folder: str,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
) -> DataFrame:
    """Overwrite the `neighbours` folder with each movie's ten nearest neighbours."""
    neighbours = similarity.find_nearest_neighbours(
        similarity.find_strong_pairs(ratings, thresholds)
    )
    lookup_table = add_title(neighbours, titles, "similar_id", "similar_title").select(
        "movie_id", "place", "similar_id", "similar_title", "score", "strength"
    )
    return write_parquet(lookup_table, f"{output_folder}/neighbours")


def run_similarity(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    output_folder: str,
    movie_id: int | None = None,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
    *,
    only_movie: bool = False,
) -> DataFrame:
    """Write all pair scores from the rating files, plus the strong pairs of `movie_id` if given.

    Returns the movie's ten nearest neighbours, or all pairs if no movie is given. `only_movie`
    skips pairs that do not include the movie, which account for nearly all of the computation.
    """
    ratings = read_ratings(spark, ratings_path)
    if only_movie:
        pairs = similarity.score_pairs_for_movie(ratings, movie_id)
    else:
        pairs = store_all_pairs(ratings, output_folder)
        if movie_id is None:
            return pairs
    titles = read_titles(spark, titles_path)
    return write_similar_movies(pairs, titles, movie_id, output_folder, thresholds)
