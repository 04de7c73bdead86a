"""Tests for the named queries, using a small synthetic dataset with hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyworks.queries import QUERIES
from tests.support import to_multiset, make_df, started_together, to_tuples


def parse_numbered_rows(num_columns, *lines):
    """Parse pipe-delimited lines into numbered rows; empty and missing fields become null."""
    rows = ([field or None for field in line.split("|")] for line in lines)
    return [
        (line_no, *row, *[None] * (num_columns - len(row)))
        for line_no, row in enumerate(rows, start=1)
    ]


TABLES = {
    # Ann has two equivalent rows and Bo two conflicting ones. Bo, Cy and Di match transitively.
    "raw_customers": parse_numbered_rows(
        11,
        "1|Ann|Ash|ann@x.example||2023-01-05|US",
        "01|Ann|Ash|ann@x.example||03-04-2023|USA",
        "2|Bo|Birch|bo@x.example|555-010-0000|13-04-2023|UK",
        "2.0|Bob|Birch|bob@x.example||04-04-2023",
        "3|Cy|Cole|CY@x.example|(555) 0100000|2023/02/01|UK",
        "4|Di|Dean|cy@x.example| N/A|02/01/2023| NA",
        "5|Ed|Elm|ed@x.example||2023-02-30",
    ),
    "raw_products": parse_numbered_rows(
        10,
        "P1|Mug|kitchen||10|4|30",
        "P2|Pan|kitchen||20||9",
        "P3|Pot|kitchen||5|1|0",
        "P4|Lid|kitchen||5|2|50",
        "P5|Cup|kitchen||5|1|",
        "P6|Tent|camp||99|50|7",
        " P6|Tent|camp||99|50|7|null",
    ),
    "raw_orders": parse_numbered_rows(
        11,
        "R1|1|P1|2024-01-01||2||0|20||shipped",
        "R2|2|P2|2024-01-07||2||5|38||pending",
        "R3|2|P3|2024-01-08||2||5|10||cancelled",
        "R4|1|P4|2024-01-08||2||n/a|||lost",
        "R5|3|P5|2024-04-06||1||120|5||returned",
        "R6|1|P1|2024-04-06||3||10|27||delivered",
        "R6|1|P1|2024-04-06||9",
        "R7|01|P1|2024-05-01||1",
        "R8|5|P1|2024-05-01||1",
    ),
    "movie_ratings": [
        (1, 1, 4, 0),
        (1, 1, 4, 0),
        (None, 1, 0, 0),
        (2, 1, 2, 0),
        (3, 2, None, 0),
    ],
    "movie_titles": [(1, "One", None, None), (3, "Unrated", None, None)],
    # Hero 1 has twelve neighbors, two of which share an edge; hero 20 is isolated.
    "hero_lines": zip(["1 2 3 4 5 6 7 8 9 10 11 12 13", "2 1 3 3 2", "20"]),
    "hero_names": zip(['1 "b"', '1 "Z"', '20 "ALONE"']),
}

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)
JAN_7 = date(2024, 1, 7)
JAN_8 = date(2024, 1, 8)
APR_6 = date(2024, 4, 6)

EXPECTED = {
    # The 90-day lookback window starts on January 8.
    "retail_stock_cover": [
        ("P1", "Mug", 30, 3, 900.0),
        ("P2", "Pan", 9, 0, None),
        ("P3", "Pot", 0, 0, None),
        ("P4", "Lid", 50, 2, 2250.0),
        ("P5", "Cup", None, 0, None),
        ("P6", "Tent", 7, 0, None),
    ],
    "retail_margin_by_category": [
        ("Kitchen", 20 + 38 + 27, 38, 5 * 4, 47 - 20, 27 / 47)
    ],
    "retail_discount_impact": [
        (0, 1, 2.0, 20, 20, 0.0),
        (5, 2, 2.0, 48, 38, 0.5),
        (10, 1, 3.0, 27, 27, 0.0),
        (None, 2, 1.5, 5, None, 0.5),
    ],
    "retail_cohort_retention": [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 3, 1, 2, 0.5),
        (APRIL, 0, 1, 1, 1),
    ],
    "retail_daily_revenue_trend": [
        ("Kitchen", JANUARY, 20, 20, None, 20 / 7),
        ("Kitchen", JAN_7, 38, 58, 18, 58 / 7),
        ("Kitchen", JAN_8, 10, 68, -28, 48 / 7),
        ("Kitchen", APR_6, 32, 100, 22, 32 / 7),
    ],
    "retail_status_pivot": [
        (JANUARY, 1, 0, 1, 0, 1, 0, 1),
        (APRIL, 0, 0, 0, 1, 0, 1, 0),
    ],
    "retail_customer_summary": [
        (1, 3, 2, 47, JANUARY, APR_6, "Occasional Buyer"),
        (2, 2, 2, 48, JAN_7, JAN_8, "Occasional Buyer"),
        (3, 1, 1, 5, APR_6, APR_6, "One-Time Buyer"),
        (4, 0, 0, None, None, None, "No Orders"),
    ],
    "retail_top_products_per_category": [
        ("Kitchen", 1, "P1", "Mug", 5, "Low Stock"),
        ("Kitchen", 2, "P2", "Pan", 2, "Critical — Reorder Now"),
        ("Kitchen", 2, "P3", "Pot", 2, "Out of Stock"),
        ("Kitchen", 2, "P4", "Lid", 2, "OK"),
    ],
    "retail_top_customers": [
        (1, "Ann Ash", "ann@x.example", "USA", 6, 94, None),
        (2, "Bo Birch", "bo@x.example", "UK", 2, 48, None),
        (2, "Bob Birch", "bob@x.example", None, 2, 48, None),
        (3, "Cy Cole", "cy@x.example", "UK", 1, 5, None),
    ],
    "retail_revenue_by_country": [
        ("USA", 1, 6, 94, 23.5),
        ("UK", 2, 3, 53, 17.67),
        (None, 1, 2, 48, 24),
    ],
    "retail_parse_dates": [
        ("signup_date", "yyyy-MM-dd", 1, 0, date(2023, 1, 5), date(2023, 1, 5)),
        ("signup_date", "yyyy/MM/dd", 1, 0, date(2023, 2, 1), date(2023, 2, 1)),
        ("signup_date", "MM-dd-yyyy", 2, 1, date(2023, 3, 4), date(2023, 4, 4)),
        ("signup_date", "dd-MM-yyyy", 1, 0, date(2023, 4, 13), date(2023, 4, 13)),
        ("signup_date", "MM/dd/yyyy", 1, 0, date(2023, 2, 1), date(2023, 2, 1)),
        ("signup_date", "unreadable", 1, 0, None, None),
        ("created_date", "missing", 7, 0, None, None),
        ("order_date", "yyyy-MM-dd", 9, 0, JANUARY, date(2024, 5, 1)),
        ("ship_date", "missing", 9, 0, None, None),
    ],
    "retail_duplicate_keys": [("products", "P6", 2, 1, 6), ("orders", "R6", 2, 2, 6)],
    "customer_identity_groups": [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3)],
    "movie_rating_summary": [(1, "One", 4, 2, 2.5), (2, "Movie ID 2", 0, 1, None)],
    "hero_most_connected": [
        (1, "Z", 12, 1),
        *[(hero_id, None, 2, 2) for hero_id in (2, 3)],
        *[(hero_id, None, 1, 4) for hero_id in range(4, 14)],
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_df(spark, name, rows).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    with started_together(
        request, lambda name: to_multiset(QUERIES[name](spark, folder))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_missing_value_profile(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in to_tuples(QUERIES["retail_missing_profile"](spark, folder))
    }
    assert len(profile) == 32
    assert profile["raw_customers", "phone"] == (7, 4, 1, 0)
    assert profile["raw_customers", "country"] == (7, 2, 0, 1)
    assert profile["raw_products", "weight_kg"] == (7, 6, 1, 0)
    assert profile["raw_orders", "discount_pct"] == (9, 3, 1, 0)
