"""Expected results for each named query, given a directory of input tables.

Most queries are compared with their reference SQL. The functions here validate the rest
against brute-force implementations, exact values or held-out data. Each takes the query
result and a callable that runs SQL on the input tables.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyworks.statements import statement
from tests.support import assert_same_rows, run_sql

Sql = Callable[..., pd.DataFrame]

_VALID_RATINGS_SQL = """
    SELECT *, rated_at >= epoch(TIMESTAMP '2024-07-01') AS later FROM movie_ratings
    WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 1 AND 5
"""


def approx_frequent_error_words(result: pd.DataFrame, sql: Sql) -> None:
    counts = Counter(sql("FROM {} WHERE word != ''", "log_error_words")["word"])
    n = counts.total()
    assert {word for word in counts if counts[word] >= 0.005 * n} <= set(result["word"])
    for word, approx_count, total_words in result.itertuples(index=False):
        assert counts[word] >= 0.004 * n
        assert abs(approx_count - counts[word]) <= 0.001 * n
        assert total_words == n


def approx_monthly_buyers(result: pd.DataFrame, sql: Sql) -> None:
    periods = (
        "unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])"
    )
    orders = sql(
        f"SELECT customer_id, {periods} AS period FROM {{}}", "retail_clean_orders"
    )
    buyers = orders.groupby("period")["customer_id"]
    result = result.set_index("period")
    assert dict(result["order_count"]) == dict(buyers.size())
    assert dict(result["approx_buyers"]) == pytest.approx(
        dict(buyers.nunique()), rel=0.05
    )


def approx_order_value_quantiles(result: pd.DataFrame, sql: Sql) -> None:
    amounts = sql("FROM {} WHERE total_amount IS NOT NULL", "product_orders").groupby(
        "category"
    )
    assert dict(zip(result["category"], result["order_count"])) == dict(amounts.size())
    for category, n, *values in result.itertuples(index=False):
        sorted_amounts = np.sort(amounts.get_group(category)["total_amount"])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = np.flatnonzero(sorted_amounts == value) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.005 * n + 1


def approx_similar_movies(result: pd.DataFrame, sql: Sql) -> None:
    similar_pairs = sql("FROM {} WHERE score > 0.95 AND num_pairs > 25", "pair_scores")
    matched = similar_pairs.merge(result)
    assert len(matched) == len(result)
    assert list(matched["approx_score"]) == pytest.approx(
        list(matched["score"]), abs=0.02
    )
    strict_filter = "score > 0.975 and num_pairs > 75"
    assert len(matched.query(strict_filter)) >= int(
        0.9 * len(similar_pairs.query(strict_filter))
    )


def batch_function_apply(result: pd.DataFrame, sql: Sql) -> None:
    expected = sql(
        "SELECT customer_id, order_id, amount, amount::DOUBLE * 10 FROM purchases"
    )
    assert _to_sorted_csv_lines(result.iloc[:, :4]) == _to_sorted_csv_lines(expected)
    assert result["partition_no"].between(0, 3).all()
    expected_tags = [
        None if pd.isna(order_id) else f"Partition {partition_id}: {order_id:.0f}"
        for partition_id, order_id in zip(result["partition_no"], result["order_id"])
    ]
    assert list(result["tag"]) == expected_tags


def _to_sorted_csv_lines(df: pd.DataFrame) -> list[str]:
    return sorted(df.to_csv(index=False, header=False).splitlines())


def buyer_clusters(result: pd.DataFrame, sql: Sql) -> None:
    expected = sql(
        """SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(*),
                  coalesce(sum(total_amount), 0)
           FROM {} GROUP BY customer_id ORDER BY customer_id""",
        "retail_clean_orders",
    )
    result = result.sort_values("customer_id")
    assert list(result["customer_id"]) == list(expected["customer_id"])
    assert np.allclose(result.iloc[:, 1:4], expected.iloc[:, 1:4])
    if len(result):
        assert_clusters_beat_tertiles(result)


def assert_clusters_beat_tertiles(buyers: pd.DataFrame) -> None:
    """Assert the three clusters converged, with inertia no higher than any feature's tertiles."""

    def inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    points = np.column_stack(
        [buyers["recency_days"], np.log1p(buyers[["order_count", "spend"]])]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[buyers["cluster_no"] == cluster_id] for cluster_id in range(3)]
    assert all(len(cluster) for cluster in clusters)
    distances = [
        np.linalg.norm(points - cluster.mean(axis=0), axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == buyers["cluster_no"]).mean() >= 0.95
    for feature in points.T:
        assert inertia(clusters) <= inertia(
            np.array_split(points[feature.argsort()], 3)
        )


def repeat_buyer_model(result: pd.DataFrame, sql: Sql) -> None:
    buyers = sql(
        """SELECT customer_id, max(epoch(order_date)) FILTER (order_date < '2024-07-01') AS latest,
                  bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS bought_again
           FROM {} GROUP BY customer_id""",
        "retail_clean_orders",
    ).dropna()
    joined = buyers.merge(result)
    assert len(joined) == len(buyers) == len(result)
    assert joined["probability"].between(0, 1).all()
    labels = joined["bought_again"]
    if min(labels.sum(), (~labels).sum()) >= 100:
        baseline_auc = roc_auc(joined["latest"], labels)
        assert roc_auc(joined["probability"], labels) >= baseline_auc - 0.03


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def retail_demand_forecast(result: pd.DataFrame, sql: Sql) -> None:
    expected = sql(
        """WITH months AS (FROM unnest(['2024-10-01', '2024-11-01', '2024-12-01']::DATE[]) t(day))
           SELECT product_id, day AS forecast_month,
                  sum(if(month = day, quantity, 0))::BIGINT AS actual_units,
                  sum(if(month BETWEEN '2024-07-01' AND '2024-09-01', quantity, 0)) / 3 AS recent
           FROM {} CROSS JOIN months
           LEFT JOIN (SELECT *, date_trunc('month', order_date) AS month FROM {}) USING (product_id)
           GROUP BY 1, 2""",
        "retail_clean_products",
        "retail_clean_orders",
    )
    joined = expected.merge(result)
    assert len(joined) == len(expected) == len(result)
    assert joined["predicted_units"].between(0, np.inf, inclusive="left").all()
    if (joined["actual_units"] > 0).sum() >= 500:
        actual, baseline, predicted = np.log1p(joined.iloc[:, 2:].to_numpy(float)).T
        assert np.linalg.norm(predicted - actual) <= 0.97 * np.linalg.norm(
            baseline - actual
        )


def hero_communities(result: pd.DataFrame, sql: Sql) -> None:
    adjacency = (
        sql("FROM {}", "hero_neighbours")
        .groupby("hero_id")["neighbour"]
        .agg(set)
        .to_dict()
    )
    community_by_hero = {
        hero: {hero} for hero in sql("FROM {}", "hero_degrees")["hero_id"]
    }
    for hero, neighbours in adjacency.items():
        _, closest = min(
            (-len(neighbours & adjacency[other]), other) for other in neighbours
        )
        merged = community_by_hero[hero] | community_by_hero[closest]
        community_by_hero.update(dict.fromkeys(merged, merged))
    assert sorted(result.itertuples(index=False)) == sorted(
        (hero, min(community), len(community), len(adjacent), len(adjacent & community))
        for hero, community in community_by_hero.items()
        for adjacent in [adjacency.get(hero, set())]
    )


def hero_core(result: pd.DataFrame, sql: Sql) -> None:
    edges = sql("FROM {}", "hero_neighbours")
    degrees = core_degrees = edges.groupby("hero_id").size()
    while (core_degrees < 5).any():
        edges = edges[
            edges.isin(set(core_degrees.index[core_degrees >= 5])).all(axis=1)
        ]
        core_degrees = edges.groupby("hero_id").size()
    expected = [
        (hero, degrees[hero], core_degree) for hero, core_degree in core_degrees.items()
    ]
    assert sorted(result.itertuples(index=False)) == expected


def hero_influence(result: pd.DataFrame, sql: Sql) -> None:
    edges = sql("FROM {}", "hero_neighbours")
    degrees = sql("FROM {}", "hero_degrees").set_index("hero_id")["degree"]
    pagerank = pd.Series(1.0, degrees.index)
    for _ in range(120):
        contributions = (
            edges["hero_id"].map(pagerank / degrees).groupby(edges["neighbour"]).sum()
        )
        pagerank = 0.15 + 0.85 * contributions.reindex(degrees.index, fill_value=0)
    assert len(result) == len(pagerank)
    assert dict(result.itertuples(index=False)) == pytest.approx(
        dict(pagerank), rel=0.01
    )


def log_files_resize(result: pd.DataFrame, sql: Sql) -> None:
    lines = sql("FROM app_logs")["line"]
    layouts = result.set_index("layout")
    assert list(layouts["row_count"]) == [len(lines)] * 3
    assert list(layouts["char_count"]) == [sum(map(len, lines))] * 3
    assert layouts["file_count"]["merged"] <= 2
    for n_files in (2, 6):
        assert layouts["file_count"][f"balanced_{n_files}"] == min(n_files, len(lines))
        assert (
            layouts["largest_file_rows"][f"balanced_{n_files}"]
            <= 1.2 * len(lines) / n_files
        )


def movie_rating_model(result: pd.DataFrame, sql: Sql) -> None:
    ratings = sql(_VALID_RATINGS_SQL)
    actual = ratings[ratings["later"]].groupby(["user_id", "movie_id"])["rating"].mean()
    assert sorted(result.iloc[:, :3].itertuples(index=False)) == [
        (*key, mean) for key, mean in actual.items()
    ]
    assert result["predicted"].between(1, 5).all()
    if len(result) >= 1000:
        mean = ratings["rating"][~ratings["later"]].mean()
        error = np.linalg.norm(result["actual"] - result["predicted"])
        assert error <= 0.9 * np.linalg.norm(result["actual"] - mean)


def movie_model_recommendations(result: pd.DataFrame, sql: Sql) -> None:
    ratings = sql(_VALID_RATINGS_SQL)
    train_ratings = ratings[~ratings["later"]]
    seen = train_ratings.groupby("user_id")["movie_id"].agg(set)
    liked = (
        ratings.query("later and rating >= 4").groupby("user_id")["movie_id"].agg(set)
    )
    movies_by_popularity = train_ratings["movie_id"].value_counts().index
    hits = baseline_hits = 0
    assert set(result["user_id"]) <= set(seen.index)
    for user, movies in seen.items():
        recommended = result[result["user_id"] == user].sort_values("place")
        unseen = movies_by_popularity[~movies_by_popularity.isin(movies)]
        assert list(recommended["place"]) == list(range(1, min(10, len(unseen)) + 1))
        assert (
            recommended["movie_id"].is_unique
            and recommended["movie_id"].isin(unseen).all()
        )
        assert recommended["score"].is_monotonic_decreasing
        hits += not liked.get(user, set()).isdisjoint(recommended["movie_id"])
        baseline_hits += not liked.get(user, set()).isdisjoint(unseen[:10])
    assert hits >= 0.7 * baseline_hits


def partition_profile(result: pd.DataFrame, sql: Sql) -> None:
    orders_per_customer = Counter(sql("FROM raw_orders")["customer_id"])
    for layout in ("as_read", "by_customer"):
        partitions = result[result["layout"] == layout]
        assert partitions["row_count"].sum() == orders_per_customer.total()
        assert (partitions["partition_count"] == len(partitions)).all()
    assert partitions["row_count"].max() >= max(orders_per_customer.values(), default=0)


CUSTOM_CHECKS = {
    check.__name__: check
    for check in (
        approx_frequent_error_words,
        approx_monthly_buyers,
        approx_order_value_quantiles,
        approx_similar_movies,
        batch_function_apply,
        buyer_clusters,
        hero_communities,
        hero_core,
        hero_influence,
        log_files_resize,
        movie_model_recommendations,
        movie_rating_model,
        partition_profile,
        repeat_buyer_model,
        retail_demand_forecast,
    )
}


def assert_query_result(query_name: str, result: pa.Table, data_dir: str) -> None:
    """Validate the result of a named query against the tables in `data_dir`."""

    def sql(template: str, *statement_names: str) -> pd.DataFrame:
        subqueries = [f"({statement(name)})" for name in statement_names]
        return run_sql(template.format(*subqueries), data_dir).to_pandas()

    if query_name in CUSTOM_CHECKS:
        CUSTOM_CHECKS[query_name](result.to_pandas(), sql)
    else:
        assert_same_rows(result, run_sql(statement(query_name), data_dir))
