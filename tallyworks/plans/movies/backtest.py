"""Backtesting of the item-based recommender across similarity thresholds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, zeroifnull

from tallyworks.operators.joins import semi_join
from tallyworks.operators.rows import union_all
from tallyworks.plans.movies.rating_model import split_by_time
from tallyworks.plans.movies.recommend import recommend_from_neighbours
from tallyworks.plans.movies.similarity import (
    SimilarityThresholds,
    find_nearest_neighbours,
    find_strong_pairs,
)
from tallyworks.session import run_together
from tallyworks.sources.workspace import stage

MIN_LIKED_RATING = 4
_NUM_RECOMMENDATIONS = 10
_USER_MOVIE_KEY = ["user_id", "movie_id"]


def compare_thresholds(
    ratings_df: DataFrame, cutoff: int, threshold_grid: Sequence[SimilarityThresholds]
) -> DataFrame:
    """Train before `cutoff`, test after it, and return one row of metrics per set of thresholds.

    A user is evaluated if they have ratings before the cutoff and later gave 4 or 5 to a movie they
    had not rated. Movie pairs are computed once with the lowest thresholds and reused across the grid.
    """
    train_df, test_df = split_by_time(ratings_df, cutoff)
    min_thresholds = SimilarityThresholds(
        min(t.score for t in threshold_grid), min(t.num_pairs for t in threshold_grid)
    )
    liked_df = (
        test_df.filter(col("rating") >= MIN_LIKED_RATING)
        .select(_USER_MOVIE_KEY)
        .distinct()
    )
    unseen_liked_df = semi_join(
        liked_df.join(train_df, _USER_MOVIE_KEY, "anti"), train_df, "user_id"
    )
    pairs_df, ground_truth_df = run_together(
        ratings_df.sparkSession,
        lambda: stage(find_strong_pairs(train_df, min_thresholds), "pairs"),
        lambda: stage(unseen_liked_df, "liked"),
    )
    history_df = stage(semi_join(train_df, ground_truth_df, "user_id"), "history")

    def evaluate_thresholds(thresholds: SimilarityThresholds) -> DataFrame:
        recommendations_df = recommend_from_neighbours(
            history_df,
            find_nearest_neighbours(pairs_df.filter(thresholds.exceeded())),
            _NUM_RECOMMENDATIONS,
        )
        return _evaluate_recommendations(recommendations_df, ground_truth_df).select(
            lit(thresholds.score).alias("min_score"),
            lit(thresholds.num_pairs).alias("min_pairs"),
            "*",
        )

    return union_all(
        run_together(
            ratings_df.sparkSession,
            *[partial(evaluate_thresholds, t) for t in threshold_grid]
        )
    )


def _evaluate_recommendations(
    recommendations_df: DataFrame, ground_truth_df: DataFrame
) -> DataFrame:
    hit_rank = when(col("is_liked"), col("place"))
    per_user_df = (
        ground_truth_df.withColumn("is_liked", lit(True))
        .join(recommendations_df, _USER_MOVIE_KEY, "full")
        .groupBy("user_id")
        .agg(
            count("is_liked").alias("liked"),
            count("place").alias("listed"),
            count(hit_rank).alias("hits"),
            F.min(hit_rank).alias("first_hit"),
        )
    )
    return per_user_df.agg(
        count("*").alias("judged_users"),
        count_if(col("listed") > 0).alias("served_users"),
        count("first_hit").alias("hit_users"),
        avg(col("hits") / _NUM_RECOMMENDATIONS).alias("precision_at_10"),
        avg(col("hits") / col("liked")).alias("recall_at_10"),
        avg(zeroifnull(1 / col("first_hit"))).alias("reciprocal_rank"),
    )
