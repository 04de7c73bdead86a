"""Approximate movie similarity by sampling users when a full pairwise computation is too costly.

About a thousand common users give a good estimate of the score of two popular movies. The first
pass therefore samples at a rate that decreases with audience size, inspired by Zadeh and Goel,
"Dimension Independent Similarity Computation" (2013). For pairs with too few sampled common
users, or none, a second pass adds only the unsampled users, making those scores exact.

As a result, no pair is missed for lack of sampled users, at any audience size, and no rating
pair is computed twice. The savings come from the most expensive pairs: those with large overlaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tallyworks.operators.cooccurrence import pair_totals
from tallyworks.operators.joins import lookup
from tallyworks.plans.movies.similarity import (
    PAIR_SUMS,
    SimilarityThresholds,
    cosine_similarity,
    pair_terms,
    build_candidate_profiles,
)
from tallyworks.sources.workspace import stage, stage_with_metrics


def approximate_strong_pairs(
    ratings: DataFrame,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
    sample_users: int = 1000,
) -> DataFrame:
    """Return movie pairs whose estimated score and rating pair count exceed the thresholds.

    If audiences are independent, a pair's sample is expected to have at least `sample_users`
    common users. An estimate needs at least half that many to be accepted. Users who rate a
    movie repeatedly carry more weight and are sampled with higher probability.
    """
    profiles, metrics = stage_with_metrics(
        build_candidate_profiles(ratings, thresholds),
        "promising",
        users=approx_count_distinct("user_id"),
    )
    sampling_rate = float(sample_users * metrics["users"]) / F.pow("audience", 2)
    inclusion_prob = least(sampling_rate * greatest("reach", lit(1)), lit(1.0))
    in_sample = xxhash64("user_id", "movie_id") / 2.0**64 + 0.5 <= inclusion_prob
    profiles = profiles.withColumns(
        {"sampled": sampling_rate < 1, "chance": inclusion_prob, "drawn": in_sample}
    )

    weighted_terms = {
        f"estimated_{name}": term / col("a.chance")
        for name, term in pair_terms().items()
    }
    first_pass = _aggregate_pairs_with_more_popular(
        profiles, col("drawn"), **weighted_terms, users=lit(1)
    )
    first_pass = first_pass.withColumn("score", cosine_similarity()).filter(
        col("sampled") | thresholds.exceeded()
    )
    first_pass = stage(first_pass, "first-pass")

    # Only movies with an audience above sqrt(sample_users * users) are sampled, so this is small.
    popular_movies = (
        profiles.filter("sampled")
        .select("movie_id", _popularity_key().alias("other"))
        .distinct()
    )
    popularity_ranks = popular_movies.select(
        "other", row_number().over(Window.orderBy(desc("other"))).alias("place")
    )
    accepted_pairs = stage(
        _filter_contiguous_pairs(
            first_pass.filter(col("users") >= sample_users / 2), popularity_ranks
        ),
        "trusted",
    )
    popularity_cutoffs = accepted_pairs.groupBy("movie_id").agg(
        F.min("other").alias("trusted_from")
    )
    second_pass = _aggregate_pairs_with_more_popular(
        lookup(profiles.filter("sampled"), popularity_cutoffs, "movie_id", "left"),
        ~col("drawn"),
        isnull("a.trusted_from") | (_popularity_key("b.") < col("a.trusted_from")),
    )

    pair_key = ["movie_id", "other"]
    partial_sums = (
        first_pass.join(accepted_pairs, pair_key, "anti")
        .select(second_pass.columns)
        .union(second_pass)
    )
    exact_sums = partial_sums.groupBy(pair_key).agg(
        *[F.sum(name).alias(name) for name in PAIR_SUMS]
    )
    pairs = exact_sums.union(
        accepted_pairs.select(*pair_key, *weighted_terms)
    ).withColumn("score", cosine_similarity())
    return pairs.filter(thresholds.exceeded()).select(
        least("movie_id", "other.movie_id").alias("movie1"),
        greatest("movie_id", "other.movie_id").alias("movie2"),
        col("score").alias("approx_score"),
    )


def _popularity_key(prefix: str = "") -> Column:
    """Return a struct that uniquely identifies a movie and sorts by audience size."""
    return struct(f"{prefix}audience", f"{prefix}movie_id")


def _aggregate_pairs_with_more_popular(
    profiles: DataFrame,
    anchor: Column,
    pair_filter: Column | bool = True,
    **extra_totals: Column,
) -> DataFrame:
    """Sum pair terms over anchor profiles for each `movie_id` and every more popular `other`."""
    return pair_totals(
        profiles,
        "user_id",
        "movie_id",
        anchor=anchor,
        pairs_if=(_popularity_key("a.") < _popularity_key("b.")) & pair_filter,
        by={
            "movie_id": col("a.movie_id"),
            "sampled": col("a.sampled"),
            "other": _popularity_key("b."),
        },
        totals={**pair_terms(), **extra_totals},
    )


def _filter_contiguous_pairs(
    well_sampled_pairs: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """Keep each movie's pairs with the most popular movies, up to the first gap in rank."""
    pair_rank = row_number().over(Window.partitionBy("movie_id").orderBy("place"))
    ranked_pairs = well_sampled_pairs.filter("sampled").join(popularity_ranks, "other")
    return ranked_pairs.withColumn("run", pair_rank).filter(col("run") == col("place"))
