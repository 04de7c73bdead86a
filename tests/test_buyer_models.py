"""Compare the buyer models with simple baselines and check for leakage of future data."""

import random
from datetime import date, timedelta

import pytest

from tallyworks.plans.retail import models
from tests.expectations import roc_auc, assert_clusters_beat_tertiles
from tests.support import make_df, to_tuples

SCHEMA = "customer_id string, order_date date, total_amount double"
CUTOFF = date(2024, 7, 1)


def make_orders():
    """Generate orders with per-customer rates and lifetimes; one hot key holds a third of them."""
    rng, start = random.Random(1), date(2022, 1, 1)
    orders = []
    for customer in range(900):
        first_day = rng.randrange(900)
        interval_days = rng.uniform(20, 200)
        last_day = min(first_day + rng.expovariate(1 / 500), 1095)
        for _ in range(1 + int((last_day - first_day) / interval_days)):
            order_date = start + timedelta(days=int(rng.uniform(first_day, last_day)))
            orders.append(
                (str(customer), order_date, rng.choice([None, 0.0, 20.0, 75.5, 300.0]))
            )
    return orders + [
        ("walk-in", order_date, amount) for _, order_date, amount in orders[::2]
    ]


@pytest.fixture(scope="module")
def orders(spark):
    return make_df(spark, SCHEMA, make_orders())


def test_clusters_are_tighter_than_tertiles(orders):
    assert_clusters_beat_tertiles(models.cluster_buyers(orders).toPandas())


@pytest.mark.parametrize(
    "amounts", [[None], [1.0, 9.0], [None] * 4, [1.0, 1.0, 9.0, 9.0]]
)
def test_fewer_distinct_feature_vectors_than_clusters(spark, amounts):
    orders_df = make_df(
        spark, SCHEMA, [(str(n), CUTOFF, amount) for n, amount in enumerate(amounts)]
    )
    assignments = set(
        to_tuples(models.cluster_buyers(orders_df).select("spend", "cluster_no"))
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(amounts))
    )


def test_repeat_buyer_model_matches_recency_baseline_without_leakage(orders):
    result = (
        models.predict_repeat_buyers(orders, CUTOFF)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    orders_pdf = orders.toPandas()
    last_order_dates = (
        orders_pdf[orders_pdf["order_date"] < CUTOFF]
        .groupby("customer_id")["order_date"]
        .max()
    )
    later_buyer_ids = orders_pdf[
        orders_pdf["order_date"].between(CUTOFF, date(2024, 12, 31))
    ]["customer_id"]
    assert list(result.index) == list(last_order_dates.index)
    assert list(result["bought_again"]) == list(
        last_order_dates.index.isin(later_buyer_ids)
    )
    assert result["probability"].between(0, 1).all()

    recency_auc = roc_auc(last_order_dates.map(date.toordinal), result["bought_again"])
    assert roc_auc(result["probability"], result["bought_again"]) >= recency_auc - 0.03

    pre_cutoff_result = models.predict_repeat_buyers(
        orders.where(orders.order_date < CUTOFF), CUTOFF
    )
    probabilities = dict(
        to_tuples(pre_cutoff_result.select("customer_id", "probability"))
    )
    assert probabilities == pytest.approx(result["probability"].to_dict(), abs=1e-6)


def test_repeat_buyer_model_without_training_data(spark):
    recent_orders = make_df(
        spark, SCHEMA, [("a", date(2024, 6, 30), 1.0), ("a", date(2025, 1, 1), 1.0)]
    )
    assert to_tuples(models.predict_repeat_buyers(recent_orders, CUTOFF)) == [
        ("a", False, 0.5)
    ]
