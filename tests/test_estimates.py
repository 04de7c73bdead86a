"""Tests that sketch estimates stay within their error bounds of the exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyworks.plans.logs.words import find_frequent_words
from tallyworks.plans.retail import estimates
from tallyworks.plans.retail.cleaning import RetailTables
from tests.support import make_df, to_tuples


def test_buyers_per_period(spark):
    rng = random.Random(1)
    orders = [
        (
            rng.choice(
                ["walk-in", str(rng.randrange(30_000)), str(rng.randrange(9_000))]
            ),
            date(rng.choice([2023, 2024]), rng.randint(1, 3), 28),
        )
        for _ in range(90_000)
    ] + [("lone", date(1999, 12, 31))]
    buyers = defaultdict(list)
    for customer, day in orders:
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            buyers[period].append(customer)

    orders_df = make_df(spark, "customer_id string, order_date date", orders)
    sketches = estimates.build_monthly_buyer_sketches(orders_df)
    assert max(len(row.buyers) for row in sketches.collect()) < 17_000
    result = estimates.estimate_buyers_per_period(sketches).collect()
    assert {row.period for row in result} == set(buyers)
    for period, order_count, approx_buyers in result:
        assert order_count == len(buyers[period])
        assert approx_buyers == pytest.approx(len(set(buyers[period])), rel=0.05)


def test_order_value_quantiles(spark):
    rng = random.Random(2)
    amounts = {
        "many": [round(rng.lognormvariate(3, 1), 2) for _ in range(60_000)],
        "tied": [5.0] * 700 + [9.0] * 3,
        "single": [1.5],
    }
    orders = [
        (name, amount) for name, values in amounts.items() for amount in [*values, None]
    ]
    tables = RetailTables(
        customers=None,
        products=make_df(
            spark, "product_id string, category string", zip(*[[*amounts, "x"]] * 2)
        ),
        orders=make_df(
            spark, "product_id string, total_amount double", [*orders, ("x", None)]
        ),
    )
    result = to_tuples(estimates.estimate_order_value_quantiles(tables))
    assert {row[:2] for row in result} == {
        (name, len(amounts[name])) for name in amounts
    }
    for category, n, *values in result:
        sorted_amounts = sorted(amounts[category])
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word_counts = {"disk": 9000, "straße": 620, "EDGE": 601, "below": 470}
    words = [*Counter(word_counts).elements()]
    words += [f"rare{i}" for i in range(100_000 - len(words))]
    random.Random(3).shuffle(words)
    lines = [
        "ERROR:  " + " ".join(words[start : start + 5])
        for start in range(0, len(words), 5)
    ]
    logs = make_df(
        spark, "app_logs", enumerate([*lines, "error: disk", " ERROR disk", ""])
    )

    result = find_frequent_words(logs).collect()
    assert {row.total_words for row in result} == {120_000}
    expected = {"ERROR:": 20_000, "DISK": 9000, "STRASSE": 620, "EDGE": 601}
    assert {row.word: row.approx_count for row in result} == pytest.approx(
        expected, abs=120
    )
