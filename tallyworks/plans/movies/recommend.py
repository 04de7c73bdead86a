"""Top-N recommendations of unseen movies for each user.

Candidates far outnumber ratings, so ratings are first reduced to one row per user and movie
(bounded per user by the catalog size) and repartitioned by user. Candidates then need no
shuffle, provided the movie lookup tables are small enough for Spark to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
)

from tallyworks.operators.cooccurrence import count_cooccurrences
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import get_top_n_per_group
from tallyworks.operators.windows import add_row_numbers
from tallyworks.plans.movies.similarity import desc_rounded
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage

# The implicit feedback model links two movies only if they have enough common viewers.
# Shrinkage discounts a movie's links as if it had that many extra viewers who saw nothing else.
_MIN_COMMON_VIEWERS = 3
_LINK_SHRINKAGE = 50


def recommend_from_neighbours(
    ratings: DataFrame, neighbours: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top `n` unseen movies among the `neighbours` of movies they rated.

    A candidate's `weight` is the sum of the user's mean rating times the similarity score over
    the rated movies that have it as a neighbour. `support` is the number of those movies.
    """
    user_ratings = (
        ratings.filter(isnotnull("user_id") & isnotnull("movie_id"))
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("rating"))
    )
    # Add a self-link with a null score for each candidate to flag movies the user has seen.
    links = neighbours.selectExpr(
        "stack(2, movie_id, score, similar_id, NULL) AS (movie_id, score)", "similar_id"
    )
    weighted_rating = col("rating") * col("score")
    candidates = (
        lookup(
            _repartition_by_user(user_ratings),
            stage(links.distinct(), "links"),
            "movie_id",
        )
        .groupBy("user_id", col("similar_id").alias("movie_id"))
        .agg(
            F.sum(weighted_rating).alias("weight"),
            count(weighted_rating).alias("support"),
            bool_or(isnull("score")).alias("is_seen"),
        )
        .filter(~col("is_seen") & (col("support") > 0))
    )
    recommendations = get_top_n_per_group(
        candidates, ["user_id"], [desc_rounded("weight"), "movie_id"], n
    )
    return recommendations.select("user_id", "place", "movie_id", "weight", "support")


def recommend_from_implicit_feedback(
    train_ratings: DataFrame, n: int = 10, links_per_movie: int = 20
) -> DataFrame:
    """Return each user's top `n` unseen movies from an item-to-item implicit feedback model.

    The model is each movie's `links_per_movie` nearest neighbours (Deshpande and Karypis,
    "Item-based top-N recommendation algorithms", 2004). A movie's `score` is the share of all
    users who rated it, plus a learned lift from each of the user's movies that links to it.
    Lifts are positive, so the top movies are either linked or among the most popular. This
    gives the model's exact top `n` without scoring the full catalog for any user.
    """
    interactions = stage(train_ratings.select("user_id", "movie_id").distinct(), "seen")
    ranked_movies = stage(_rank_by_popularity(interactions), "popularity")
    # Add a self-link with a null lift for each movie to flag movies the user has seen.
    self_links = ranked_movies.selectExpr(
        "movie_id", "movie_id AS linked_id", "popularity", "NULL AS lift"
    )
    links = stage(
        _compute_top_lifts(interactions, ranked_movies, links_per_movie).unionByName(
            self_links
        ),
        "links",
    )

    linked_candidates = lookup(
        _repartition_by_user(interactions), links, "movie_id"
    ).select("user_id", col("linked_id").alias("movie_id"), "popularity", "lift")
    popular_candidates = lookup(
        _get_top_unseen_movies(interactions, ranked_movies, n), ranked_movies, "row_no"
    ).select("user_id", "movie_id", "popularity", lit(0.0).alias("lift"))
    candidates = (
        linked_candidates.unionByName(popular_candidates)
        .groupBy("user_id", "movie_id")
        .agg(
            (F.max("popularity") + F.sum("lift")).alias("score"),
            bool_or(isnull("lift")).alias("is_seen"),
        )
        .filter(~col("is_seen"))
    )
    recommendations = get_top_n_per_group(
        candidates, ["user_id"], [desc("score"), "movie_id"], n
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def _repartition_by_user(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "user_id")


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each movie's user count (`audience`), user share (`popularity`) and rank (`row_no`)."""
    user_counts = interactions.groupBy("movie_id").agg(count("*").alias("audience"))
    ranked_movies = add_row_numbers(
        user_counts.withColumn("rarity", -col("audience")), ["rarity", "movie_id"]
    )
    total_users = interactions.agg(count_distinct("user_id")).scalar()
    return ranked_movies.withColumn("popularity", col("audience") / total_users)


def _get_top_unseen_movies(
    interactions: DataFrame, ranked_movies: DataFrame, n: int
) -> DataFrame:
    """Return the ranks (`row_no`) of each user's `n` most popular unseen movies."""
    ranks = lookup(
        _repartition_by_user(interactions),
        ranked_movies.select("movie_id", "row_no"),
        "movie_id",
    )
    seen_ranks = ranks.groupBy("user_id").agg(collect_list("row_no").alias("taken"))
    unseen_ranks = array_except(
        sequence(lit(1).cast("bigint"), size("taken") + n), "taken"
    )
    return seen_ranks.select(
        "user_id", explode(F.slice(unseen_ranks, 1, n)).alias("row_no")
    )


def _compute_top_lifts(
    interactions: DataFrame, ranked_movies: DataFrame, links_per_movie: int
) -> DataFrame:
    """Return each movie's top links by lift: its viewers' excess rate of watching `linked_id`."""
    links = count_cooccurrences(
        interactions, "user_id", "movie_id", _MIN_COMMON_VIEWERS
    ).selectExpr(
        "stack(2, item1, groups1, item2, item2, groups2, item1) AS (movie_id, audience, linked_id)",
        "common AS viewers",
    )
    links = lookup(
        links,
        ranked_movies.selectExpr("movie_id AS linked_id", "popularity"),
        "linked_id",
    )
    excess_viewers = col("viewers") - col("audience") * col("popularity")
    lifts = links.withColumn(
        "lift", excess_viewers / (col("audience") + _LINK_SHRINKAGE)
    )
    top_lifts = get_top_n_per_group(
        lifts.filter(col("lift") > 0),
        ["movie_id"],
        [desc("lift"), "linked_id"],
        links_per_movie,
    )
    return top_lifts.select("movie_id", "linked_id", "popularity", "lift")
