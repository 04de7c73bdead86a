"""Tests that movie similarities match a naive self-join and models predict held-out ratings."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tallyworks.operators import cooccurrence
from tallyworks.plans.movies import jobs, rating_model, recommend, sampling, similarity
from tallyworks.plans.movies.incremental import SimilarityStore
from tallyworks.plans.movies.queries import JULY_2024
from tallyworks.plans.movies.similarity import SimilarityThresholds
from tallyworks.sources.folders import Folder
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_multiset,
    data_dir,
    make_df,
    crash_at,
    to_tuples,
)


def make_edge_case_ratings():
    """Build ratings with nulls in every column, zeros, duplicates and a third of rows from one user."""
    rng = random.Random(1)
    users = [None, *range(14), *[0] * 7]
    movies = [None, *range(15)]
    stars = [None, *range(6)]
    rows = [(*map(rng.choice, (users, movies, stars)), None) for _ in range(250)]
    incomplete_pairs = [
        (20, 50, 3, 1),
        (20, 51, None, 1),
        (21, 50, None, 1),
        (21, 51, 2, 1),
    ]
    return rows + incomplete_pairs + [(22, 60, 0, 1), (22, 61, 4, 1)]


def reference_pair_scores(spark, ratings):
    co_ratings = defaultdict(list)
    for (user1, movie1, x, _), (user2, movie2, y, _) in permutations(ratings, 2):
        if None not in (user1, movie1, movie2) and user1 == user2 and movie1 < movie2:
            co_ratings[movie1, movie2].append((x, y))

    def score(pairs):
        products = [x * y for x, y in pairs if None not in (x, y)]
        norm_product = math.prod(
            math.hypot(*filter(None, vector)) for vector in zip(*pairs)
        )
        cosine = sum(products) / norm_product if norm_product and products else None
        return cosine if norm_product else 0.0, len(products)

    rows = [(*movies, *score(pairs)) for movies, pairs in co_ratings.items()]
    return make_df(
        spark, "movie1 bigint, movie2 bigint, score double, num_pairs bigint", rows
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return make_df(spark, "movie_ratings", make_edge_case_ratings())


@pytest.fixture(scope="module")
def expected(spark):
    return reference_pair_scores(spark, make_edge_case_ratings())


def test_all_pairs(ratings, expected, tmp_path):
    assert_same_rows(jobs.store_all_pairs(ratings, str(tmp_path)), expected)


def test_pairs_for_single_movie(ratings, expected):
    assert_same_rows(
        similarity.score_pairs_for_movie(ratings, 7),
        expected.where("7 IN (movie1, movie2)"),
    )


def test_pruning_keeps_all_strong_pairs(ratings, expected):
    thresholds = SimilarityThresholds(score=0.5, num_pairs=30)
    strong_pairs = expected.where(thresholds.exceeded())
    assert 0 < strong_pairs.count() < expected.count()
    assert_same_rows(similarity.find_strong_pairs(ratings, thresholds), strong_pairs)


def test_similar_movies_must_exceed_thresholds(spark, tmp_path):
    pairs = [
        (1, 5, 0.97, 99),
        (2, 5, 0.99, 50),
        (3, 5, 0.98, 60),
        (5, 6, 0.98 + 1e-12, 51),
        (5, 7, 0.99, 51),
        (8, 9, 1.0, 99),
    ]
    similar_movies = jobs.write_similar_movies(
        make_df(
            spark, "movie1 bigint, movie2 bigint, score double, num_pairs bigint", pairs
        ),
        make_df(
            spark,
            "movie_id bigint, title string",
            [(5, "Five"), (7, "Seven"), (3, None)],
        ),
        5,
        str(tmp_path),
    )
    assert to_tuples(similar_movies.select("place", "title", "similar_title")) == [
        (1, "Five", "Seven"),
        (2, "Five", "Movie ID 3"),
        (3, "Five", "Movie ID 6"),
    ]
    assert spark.read.parquet(str(tmp_path / "similar-to-5")).count() == 3


def test_store_applies_each_batch_once_despite_crashes_and_replays(
    spark, expected, tmp_path
):
    first_batch, second_batch, third_batch = (
        make_df(spark, "movie_ratings", make_edge_case_ratings()[n::3])
        for n in range(3)
    )
    store = SimilarityStore(spark, str(tmp_path))
    original_write = Folder.write

    def crash_before_commit(folder, name, text):
        if name.startswith("counted"):
            raise SimulatedCrash
        original_write(folder, name, text)

    store.add("first", first_batch)
    with crash_at(AppendOnlyTable, "_overwrite"), pytest.raises(SimulatedCrash):
        store.add("second", second_batch)
    store.add("second", second_batch)
    second_changes = store.changes("second").toArrow()
    with mock.patch.object(Folder, "write", crash_before_commit), pytest.raises(
        SimulatedCrash
    ):
        store.add("abandoned", first_batch)
    store.add("third", third_batch)
    store.add("first", first_batch)
    assert store.deliveries() == ["first", "second", "third"]
    assert_same_rows(store.pairs(), expected)
    assert_same_rows(store.changes("second"), second_changes)

    third_changes = store.changes("third").toArrow()
    store.compact()
    assert_same_rows(store.pairs(), expected)
    assert_same_rows(store.changes("third"), third_changes)
    with pytest.raises(ValueError, match="merged"):
        store.changes("second")


def test_small_batch_writes_only_affected_pairs(spark, ratings, tmp_path):
    store = SimilarityStore(spark, str(tmp_path))
    store.add("history", ratings)
    files_before = set(tmp_path.glob("gains/**/part-*"))
    store.add("one-rating", make_df(spark, "movie_ratings", [(22, 7, 5, 2)]))
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.glob("gains/**/part-*")) ^ files_before)
    )
    assert to_multiset(written_df.select("movie1", "movie2")) == to_multiset(
        [(7, 60), (7, 61)]
    )


def test_store_rejects_path_traversal_in_batch_name(spark, ratings, tmp_path):
    with pytest.raises(ValueError, match="name"):
        SimilarityStore(spark, str(tmp_path)).add("../elsewhere", ratings)


def make_ratings_for_sampling():
    """Build two clusters of widely rated movies. Movies 20 and 21 are popular but share few users."""
    rng = random.Random(2)
    rows = [(None, 1, 5, 0), (1, None, 5, 0), (1, 1, None, 0), *[(2, 2, 4, 0)] * 20]
    for user in range(8000):
        base_ratings = [rng.randint(1, 5), rng.randint(1, 5)]
        for movie in rng.sample(range(10), 6):
            rows.append(
                (user, movie, min(5, base_ratings[movie % 2] + (rng.random() < 0.2)), 0)
            )
        rows += [(user, 20, base_ratings[0], 0)] * (user < 4050)
        rows += [(user, 21, base_ratings[0], 0)] * (user >= 3950)
    return rows


def test_sampled_scores_are_close_to_exact_scores(spark):
    ratings = make_df(spark, "movie_ratings", make_ratings_for_sampling())
    exact = {
        row[:2]: row[2] for row in to_tuples(similarity.find_strong_pairs(ratings))
    }
    approximate = {
        row[:2]: row[2] for row in to_tuples(sampling.approximate_strong_pairs(ratings))
    }
    assert (20, 21) in exact
    assert approximate == pytest.approx(exact, abs=0.005)
    assert approximate != pytest.approx(exact, abs=1e-9)


def test_sampling_finds_popular_pairs_with_small_user_overlap(spark):
    def make_ratings(first_user, last_user, movies):
        users = spark.range(first_user, last_user + 1)
        return users.selectExpr(
            "id AS user_id", f"explode(array({movies})) AS movie_id", "4 AS rating"
        )

    ratings = make_ratings(0, 300_079, "1, 2, 3").union(
        make_ratings(300_000, 600_499, "4, 5, 6")
    )
    scores = [
        row.approx_score for row in sampling.approximate_strong_pairs(ratings).collect()
    ]
    assert scores == pytest.approx([1.0] * 15)


def test_inconclusive_samples_fall_back_to_exact_scores(spark, ratings, expected):
    thresholds = SimilarityThresholds(score=0.5, num_pairs=30)
    unpaired_ratings = [(1000 + i, i % 15, 3, 0) for i in range(15 * 2000)]
    padded_df = ratings.union(make_df(spark, "movie_ratings", unpaired_ratings))
    result = sampling.approximate_strong_pairs(padded_df, thresholds, sample_users=30)
    strong_pairs = (
        expected.where(thresholds.exceeded()).drop("num_pairs").toDF(*result.columns)
    )
    assert_same_rows(result, strong_pairs)


def test_recommendations_match_hand_computed_scores(spark):
    ratings = [
        (1, 1, 5),
        (1, 1, 3),
        (1, 2, 2),
        (1, 5, None),
        (2, 1, None),
        (None, 1, 5),
    ]
    neighbours = [
        (1, 2, 1.0),
        (1, 3, 0.5),
        (2, 3, 1.0),
        (1, 4, 1.0),
        (1, 5, 1.0),
        (5, 6, 1.0),
    ]
    recommendations = recommend.recommend_from_neighbours(
        make_df(spark, "user_id bigint, movie_id bigint, rating int", ratings),
        make_df(spark, "movie_id bigint, similar_id bigint, score double", neighbours),
    )
    assert to_multiset(recommendations) == to_multiset(
        [(1, 1, 3, 4 * 0.5 + 2, 2), (1, 2, 4, 4.0, 1)]
    )


def test_user_who_watched_entire_catalog_is_excluded_from_pairing(spark):
    typical_views = [
        (user, (user + offset) % 50) for user in range(1, 200) for offset in range(3)
    ]
    views_df = make_df(
        spark,
        "user_id bigint, movie_id bigint",
        typical_views + [(0, n) for n in range(3000)],
    )
    with mock.patch.object(
        cooccurrence, "pair_totals", wraps=cooccurrence.pair_totals
    ) as pair_totals_spy:
        recommendations = recommend.recommend_from_implicit_feedback(views_df)
    anchors = pair_totals_spy.call_args.args[0].where(
        pair_totals_spy.call_args.kwargs["anchor"]
    )
    assert anchors.agg(F.min("group")).first()[0] > 0
    assert recommendations.count() == 199 * 10


@pytest.fixture(scope="module")
def many_ratings(spark):
    return read_table(spark, data_dir("sf0.1"), "movie_ratings")


def test_predictions_beat_mean_baseline_on_held_out_ratings(many_ratings):
    train_df, _ = rating_model.split_by_time(many_ratings, JULY_2024)
    mean = train_df.agg(avg("rating")).first()[0]
    result = rating_model.backtest(many_ratings, JULY_2024).toPandas()
    assert result["predicted"].between(1, 5).all()
    error = math.dist(result["actual"], result["predicted"])
    assert error <= 0.9 * math.dist(result["actual"], [mean] * len(result))


def test_predictions_ignore_held_out_and_invalid_ratings(spark):
    train_rows = [(1, 1, 5, 1), (1, 2, 4, 1), (2, 1, 2, 1), (2, 2, 1, 1)]
    invalid_rows = [(1, 1, 0, 1), (None, 1, 5, 1), (2, 1, 5, None), (2, None, 1, 9)]

    def predict(rating, extra_rows):
        test_rows = [
            (1, 1, rating, 9),
            (1, 1, rating, 9),
            (2, 7, rating, 9),
            (8, 7, rating, 9),
        ]
        result = rating_model.backtest(
            make_df(spark, "movie_ratings", train_rows + test_rows + extra_rows), 9
        )
        return {row.user_id: row.predicted for row in result.collect()}

    predictions = predict(1, [])
    assert predictions[2] < predictions[8] == 3 < predictions[1]
    assert predict(5, invalid_rows) == pytest.approx(predictions)


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(many_ratings):
    train_df, test_df = rating_model.split_by_time(many_ratings, JULY_2024)
    seen = defaultdict(set)
    liked = defaultdict(set)
    recommendations = defaultdict(list)
    views = to_tuples(train_df.select("user_id", "movie_id"))
    for user, movie in views:
        seen[user].add(movie)
    for user, movie in to_tuples(
        test_df.where("rating >= 4").select("user_id", "movie_id")
    ):
        liked[user].add(movie)
    for user, _, movie, _ in to_tuples(
        recommend.recommend_from_implicit_feedback(train_df)
    ):
        recommendations[user].append(movie)
    assert all(
        len(set(recommendations[user]) - seen[user]) == len(recommendations[user]) == 10
        for user in seen
    )

    movies_by_popularity = [
        movie for movie, _ in Counter(movie for _, movie in views).most_common()
    ]
    hits = baseline_hits = 0
    for user in seen.keys() & liked.keys():
        baseline = [movie for movie in movies_by_popularity if movie not in seen[user]][
            :10
        ]
        hits += not liked[user].isdisjoint(recommendations[user])
        baseline_hits += not liked[user].isdisjoint(baseline)
    assert hits >= 0.9 * baseline_hits > 0


def test_recommendations_are_personalized_and_limited_to_unseen_movies(spark):
    cluster_views = [
        (user, movie)
        for user in range(200)
        for movie in ((1, 2) if user < 80 else (3, 4))
    ]
    target_views = [
        (900, 1),
        (900, 1),
        (901, 3),
        *[(902, movie) for movie in (1, 2, 3, 4)],
    ]
    recommendations = recommend.recommend_from_implicit_feedback(
        make_df(spark, "user_id bigint, movie_id bigint", cluster_views + target_views)
    )
    assert to_multiset(
        recommendations.where("user_id >= 900").drop("score")
    ) == to_multiset(
        [(900, 1, 2), (900, 2, 3), (900, 3, 4), (901, 1, 4), (901, 2, 1), (901, 3, 2)]
    )
