"""Cosine similarity between movies, computed from the ratings of their common users.

Any two rows with the same user and different movies form a rating pair (x, y). A movie pair's
score is sum(x * y) / (sqrt(sum(x^2)) * sqrt(sum(y^2))). Repeated rows multiply the number of
pairs, but the sums can be derived from four aggregates per user and movie, so individual rating
rows are never paired.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.operators.cooccurrence import pair_totals
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import get_top_n_per_group
from tallyworks.sources.workspace import stage

PAIR_SUMS = ("sum_xy", "sum_xx", "sum_yy", "num_pairs")


@dataclass(frozen=True)
class SimilarityThresholds:
    """The score and rating pair count that a movie pair must exceed to be strongly similar."""

    score: float = 0.97
    num_pairs: int = 50

    def exceeded(self) -> Column:
        """Return a predicate for scored pairs that exceed both thresholds."""
        return (col("score") > self.score) & (col("num_pairs") > self.num_pairs)


def build_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Compute the row count, non-null rating count, sum and sum of squares per user and movie."""
    rating = zeroifnull(col("rating").cast("double"))
    return (
        ratings.filter(isnotnull("user_id") & isnotnull("movie_id"))
        .groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("rows"),
            count("rating").alias("rated"),
            F.sum(rating).alias("total"),
            F.sum(rating * rating).alias("squares"),
        )
    )


def pair_terms() -> dict[str, Column]:
    """Return the sum terms for a user's profiles `a` and `b`; x is the lower movie ID's rating."""
    a_has_lower_id = col("a.movie_id") < col("b.movie_id")
    a_squares = col("a.squares") * col("b.rows")
    b_squares = col("b.squares") * col("a.rows")
    return {
        "sum_xy": col("a.total") * col("b.total"),
        "sum_xx": when(a_has_lower_id, a_squares).otherwise(b_squares),
        "sum_yy": when(a_has_lower_id, b_squares).otherwise(a_squares),
        "num_pairs": col("a.rated") * col("b.rated"),
    }


def compute_pair_sums(
    profiles: DataFrame, involving: Column | None = None
) -> DataFrame:
    """Compute the sums per `movie1` and `movie2` over all profile pairs with the same user.

    If `involving` is given, include only pairs in which at least one profile satisfies it.
    """
    a_id = col("a.movie_id")
    b_id = col("b.movie_id")
    return pair_totals(
        profiles.withColumn("involved", lit(True) if involving is None else involving),
        "user_id",
        "movie_id",
        anchor=col("involved"),
        pairs_if=(a_id < b_id) | ((a_id > b_id) & ~col("b.involved")),
        by={"movie1": least(a_id, b_id), "movie2": greatest(a_id, b_id)},
        totals=pair_terms(),
    )


def cosine_similarity() -> Column:
    """Compute the score from pair sums: 0 if either norm is 0, else null if `num_pairs` is 0."""
    norm_product = sqrt("sum_xx") * sqrt("sum_yy")
    return when(norm_product == 0, 0.0).when(
        col("num_pairs") > 0, try_divide("sum_xy", norm_product)
    )


def score_pairs(pair_sums: DataFrame, *extra_cols: str) -> DataFrame:
    """Score pair sums, returning `movie1`, `movie2`, `score`, `num_pairs` and `extra_cols`."""
    return pair_sums.select(
        "movie1", "movie2", cosine_similarity().alias("score"), "num_pairs", *extra_cols
    )


def score_all_pairs(ratings: DataFrame) -> DataFrame:
    """Score every pair of movies that have a user in common."""
    return score_pairs(
        compute_pair_sums(stage(build_rating_profiles(ratings), "profiles"))
    )


def score_pairs_for_movie(ratings: DataFrame, movie_id: int | None) -> DataFrame:
    """Return the `score_all_pairs` rows that include `movie_id`, in time linear in the ratings."""
    profiles = stage(build_rating_profiles(ratings), "profiles")
    return score_pairs(
        compute_pair_sums(profiles, involving=col("movie_id") == lit(movie_id))
    )


def build_candidate_profiles(
    ratings: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Build rating profiles for the movies that could exceed the `num_pairs` threshold.

    `reach` is an upper bound on a profile's contribution to `num_pairs`: its rating count times
    the user's highest rating count for any movie. Long-tail movies whose total `reach` does not
    exceed the threshold cannot be in a strong pair and are pruned. `audience` is the movie's
    user count.
    """
    profiles = stage(build_rating_profiles(ratings), "profiles")
    repeat_profiles = profiles.filter(col("rated") > 1)
    max_rating_counts = repeat_profiles.groupBy("user_id").agg(
        F.max("rated").alias("most")
    )
    profiles_with_bounds = lookup(
        profiles, max_rating_counts, "user_id", "left"
    ).select(
        *profiles.columns, (col("rated") * coalesce("most", lit(1))).alias("reach")
    )
    candidate_movies = (
        profiles_with_bounds.groupBy("movie_id")
        .agg(count("*").alias("audience"), F.sum("reach").alias("most_pairs"))
        .filter(col("most_pairs") > thresholds.num_pairs)
    )
    return lookup(profiles_with_bounds, candidate_movies.drop("most_pairs"), "movie_id")


def find_strong_pairs(
    ratings: DataFrame, thresholds: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Return exactly the rows of `score_all_pairs` that exceed the thresholds."""
    profiles = stage(build_candidate_profiles(ratings, thresholds), "promising")
    return score_pairs(compute_pair_sums(profiles)).filter(thresholds.exceeded())


def desc_rounded(score_col: str) -> Column:
    """Sort descending, rounded to nine decimals so floating-point error doesn't break ties."""
    return rint(col(score_col) * 1e9).desc()


def find_nearest_neighbours(pairs: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's `n` most similar movies from scored pairs, with their rank (`place`)."""
    both_directions = array(
        struct(col("movie1").alias("movie_id"), col("movie2").alias("similar_id")),
        struct(col("movie2").alias("movie_id"), col("movie1").alias("similar_id")),
    )
    directed_pairs = pairs.select(
        inline(both_directions), "score", col("num_pairs").alias("strength")
    )
    sort_order = [desc_rounded("score"), desc("strength"), "similar_id"]
    return get_top_n_per_group(directed_pairs, ["movie_id"], sort_order, n)
