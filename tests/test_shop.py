"""Tests for the staff shop jobs, using small datasets with hand-computed results."""

from datetime import date

import pytest

from tallyworks.plans.shop import buyers, elementwise, history, people, spending
from tests.support import to_multiset, make_df, to_tuples


def make_date(day, month=1):
    return date(2024, month, day)


@pytest.fixture(scope="module")
def staff(spark):
    # These records are synthetic.
    return make_df(
        spark,
        "people",
        [
            (1, "Ida", 24, "Oslo", "a@x.example", "IT", 400),
            (2, "Ben", None, "Rome", "b@x.example", "IT", 400),
            (3, "Ben", None, "Rome", "a@x.example", None, None),
            (4, None, 41, "Oslo", None, "HR", 300),
        ],
    )


@pytest.fixture(scope="module")
def purchases(spark):
    return make_df(
        spark,
        "purchases",
        [
            (1, 1, 10.0, "kettle", make_date(1)),
            (1, 2, 20.0, "tent", make_date(7)),
            (1, 3, None, "kettle", make_date(7)),
            (1, 4, 15.0, "kettle", make_date(8)),
            (9, 2**63 - 1, 4.0, "kettle", make_date(1, month=2)),
            (None, None, 50.0, "tent", make_date(1, month=3)),
        ],
    )


def test_clean_people_imputes_mean_age_after_deduplication(staff):
    assert to_multiset(people.clean_people(staff)) == to_multiset(
        [(2, "Ben", 32, "Rome"), (4, "Unknown", 41, "Oslo")]
    )


@pytest.mark.parametrize(
    ("keep_ties", "ids"), [(False, [1, 3, 4]), (True, [1, 2, 3, 4])]
)
def test_top_earners(staff, keep_ties, ids):
    assert to_multiset(
        people.get_top_earners(staff, keep_ties=keep_ties).select("person_id")
    ) == to_multiset(zip(ids))


def test_duplicate_and_unique_emails_are_written_to_separate_partitions(
    spark, staff, tmp_path
):
    people.write_email_lists(staff, str(tmp_path))
    for name, expected in {
        "repeated": [("a@x.example", 2, True)],
        "single": [("b@x.example", 1, False), (None, 1, False)],
    }.items():
        assert to_multiset(
            spark.read.parquet(str(tmp_path / "emails" / f"list={name}"))
        ) == to_multiset(expected)


def test_distinguishes_null_amount_from_no_purchase(staff, purchases):
    assert sorted(
        row[0] for row in to_tuples(buyers.find_people_without_amount(staff, purchases))
    ) == [1, 2, 3, 4]
    assert sorted(
        row[0]
        for row in to_tuples(buyers.find_people_without_purchases(staff, purchases))
    ) == [2, 3, 4]


def test_total_spend_is_sorted_descending(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("1,1,2.5\n2,2,\n,3,4\n1,4,-0.5\n3,5,-1\n")
    result = spending.total_spend_from_file(spark, str(tmp_path / "orders.csv"))
    assert to_tuples(result) == [(None, 4.0), (1, 2.0), (3, -1.0), (2, None)]


def test_sales_comparison_includes_only_months_of_first_product(purchases):
    result = spending.compare_monthly_sales(purchases, "kettle", "tent")
    assert to_multiset(result) == to_multiset(
        [(make_date(1), 25.0, 20.0), (make_date(1, month=2), 4.0, None)]
    )


@pytest.mark.parametrize(
    ("measure", "values"),
    [
        (history.running_total, [10.0, 30.0, 30.0, 45.0]),
        (history.previous_difference, [None, 10.0, None, None]),
        (history.rolling_average, [10.0, 15.0, 15.0, 15.0]),
    ],
)
def test_window_metrics_over_purchase_history(purchases, measure, values):
    result = measure(purchases).filter("customer_id = 1").orderBy("order_id")
    assert [row[-1] for row in to_tuples(result)] == values


def test_seven_day_average_uses_calendar_days(purchases):
    result = (
        history.seven_day_average(purchases)
        .filter("customer_id = 1")
        .drop("customer_id")
    )
    assert to_multiset(result) == to_multiset(
        [(make_date(1), 1, 10.0), (make_date(7), 3, 15.0), (make_date(8), 3, 17.5)]
    )


@pytest.mark.parametrize("slices", [1, 7])
def test_transform_even_numbers(spark, slices):
    assert to_multiset(
        elementwise.transform_even_numbers(spark, 10, slices=slices)
    ) == to_multiset(
        [(6, 36, 12, "num_6"), (8, 64, 16, "num_8"), (10, 100, 20, "num_10")]
    )


def test_scaling_preserves_ids_and_nulls(purchases):
    result = elementwise.scale_amounts(
        purchases.union(purchases), 10, partitions=4
    ).collect()
    expected = [(*row[:3], row[2] and row[2] * 10) for row in to_tuples(purchases)]
    assert to_multiset(row[:4] for row in result) == to_multiset(expected * 2)
    for row in result:
        assert row.partition_no in range(4)
        assert row.tag == (
            row.order_id and f"Partition {row.partition_no}: {row.order_id}"
        )
