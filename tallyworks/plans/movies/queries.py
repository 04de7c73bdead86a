"""Entry points that run the movie jobs on a data directory's rating and title tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tallyworks.plans.movies import (
    backtest,
    catalog,
    jobs,
    rating_model,
    recommend,
    sampling,
    similarity,
)
from tallyworks.plans.movies.incremental import SimilarityStore
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path

# Start of each month (UTC), in Unix epoch seconds.
JULY_2024 = 1719792000
DECEMBER_2024 = 1733011200


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, audience size and mean rating of each rated movie."""
    titles = read_table(spark, data_dir, "movie_titles")
    return catalog.summarize_ratings(_read_ratings(spark, data_dir), titles)


def movie_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movie count, rating count and mean rating per genre."""
    titles = read_table(spark, data_dir, "movie_titles")
    return catalog.summarize_genres(_read_ratings(spark, data_dir), titles)


def movie_neighbors_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of each movie's ten nearest neighbours."""
    titles = read_table(spark, data_dir, "movie_titles")
    return jobs.write_neighbours(
        _read_ratings(spark, data_dir), titles, new_temp_path(spark, "movies")
    )


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies per user, based on similarity to movies they rated."""
    ratings = _read_ratings(spark, data_dir)
    return recommend.recommend_from_neighbours(
        ratings,
        similarity.find_nearest_neighbours(similarity.find_strong_pairs(ratings)),
    )


def movie_recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest pre-July 2024 recommendations on later favourites for six threshold settings."""
    threshold_grid = [
        similarity.SimilarityThresholds(score, num_pairs)
        for score in (0.95, 0.97, 0.98)
        for num_pairs in (25, 50)
    ]
    return backtest.compare_thresholds(
        _read_ratings(spark, data_dir), JULY_2024, threshold_grid
    )


def movie_similarity_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update historical similarities with ratings from December 2024 onwards."""
    ratings = _read_ratings(spark, data_dir)
    is_new = col("rated_at") >= DECEMBER_2024
    store = SimilarityStore(spark, new_temp_path(spark, "similarities"))
    store.add("history", ratings.filter(~is_new | isnull("rated_at")))
    store.add("2024-12", ratings.filter(is_new))
    return store.changes("2024-12")


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly similar movie pairs, sampling users to estimate scores for popular movies."""
    return sampling.approximate_strong_pairs(_read_ratings(spark, data_dir))


def movie_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before July 2024 and return actual and predicted ratings for the rest."""
    return rating_model.backtest(_read_ratings(spark, data_dir), JULY_2024)


def movie_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user from implicit feedback before July 2024."""
    train_ratings, _ = rating_model.split_by_time(
        _read_ratings(spark, data_dir), JULY_2024
    )
    return recommend.recommend_from_implicit_feedback(train_ratings)
