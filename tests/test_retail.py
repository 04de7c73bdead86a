"""Tests for loading, updating and reporting on retail exports. All test data is synthetic."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations
from unittest import mock

import pytest

from tallyworks.plans.retail import (
    affinity,
    audits,
    changes,
    cleaning,
    erasure,
    forecast,
    load,
    reports,
)
from tallyworks.plans.retail.cleaning import ParentTables, RetailTables
from tallyworks.plans.retail.inputs import read_raw
from tallyworks.sources.catalog import Database
from tallyworks.sources.commits import CommitLog
from tallyworks.sources.partitioned import CopyOnWriteTable
from tests.made_exports import write_exports
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    to_multiset,
    make_df,
    crash_at,
    to_tuples,
)


def test_loads_exports_without_line_numbers(spark, tmp_path):
    exports = load.ExportFolder(write_exports(tmp_path / "in"))
    database = Database(spark, "loaded_twice", location=str(tmp_path / "tables"))
    load.load(exports, database)
    # Row counts are collected during cleaning, so no count() should rescan the exports.
    with crash_at(type(spark.range(0)), "count"):
        load_result = load.load(exports, database)

    assert to_multiset(load_result.counts) == to_multiset(
        [("customers", 6, 3), ("products", 4, 2), ("orders", 8, 2)]
    )
    assert [len(rows) for rows in load_result.previews.values()] == [3, 2, 2]
    customers, products, orders = load.read_clean_tables(database)
    assert to_tuples(customers.filter("first_name = 'Ann'")) == [
        (
            1,
            "Ann",
            "Ash",
            "ann@x.example",
            "5550100000",
            date(2023, 7, 13),
            "USA",
            "MN",
            "007",
        )
        + (True, 0)
    ]
    assert to_multiset(
        products.select("product_name", "category", "price", "cost", "weight_kg")
    ) == to_multiset(
        [
            ("Blue Mug, Tall", "Kitchen", 399.99, None, 1.5),
            ("Tent", "Camp", 1234.5, 800.0, None),
        ]
    )
    assert to_multiset(
        orders.select("order_id", "ship_date", "quantity", "order_status")
    ) == to_multiset([("R1", date(2024, 1, 5), 2, "SHIPPED"), ("R2", None, 1, None)])


def test_erasure_purges_rows_from_all_files_after_crash(spark, tmp_path):
    database = Database(spark, "erased", location=str(tmp_path / "tables"))
    load.load(load.ExportFolder(write_exports(tmp_path / "in")), database)
    customer_ids = make_df(spark, "customer_id int", zip([1, 1, None, 99]))
    with crash_at(CommitLog, "add"), pytest.raises(SimulatedCrash):
        erasure.erase_customers(database, customer_ids)
    audit_record = erasure.erase_customers(database, customer_ids)
    assert to_multiset(audit_record) == to_multiset(
        [(1, True, 2, 2, 0, 0), (3, False, 1, 0, 1, 0)]
    )
    for table, remaining_ids in (("customers", {(3,)}), ("orders", set())):
        files = map(str, (tmp_path / "tables" / table).rglob("part-*"))
        assert (
            set(to_tuples(spark.read.parquet(*files).select("customer_id")))
            == remaining_ids
        )


def test_forecast_ignores_future_orders(spark):
    products = make_df(spark, "product_id string", zip(["steady", "rare", "new"]))
    past_orders = [("steady", date(2024, month, 9), 10) for month in range(1, 10)]

    def predict_units(future_orders):
        rows = [*past_orders, ("rare", date(2024, 2, 1), 1), *future_orders]
        orders = make_df(
            spark, "product_id string, order_date date, quantity int", rows
        )
        result = forecast.forecast_demand(
            RetailTables(None, products, orders), date(2024, 10, 1)
        )
        return dict(to_tuples(result.select("product_id", "predicted_units")))

    baseline = predict_units([])
    assert baseline == pytest.approx({"steady": 10, "rare": 0, "new": 0}, abs=0.5)
    assert predict_units([("new", date(2024, 10, 1), 500)]) == pytest.approx(baseline)


def test_export_with_wrong_column_count_fails_before_writing(spark, tmp_path):
    exports = load.ExportFolder(write_exports(tmp_path / "in"))
    (tmp_path / "in" / "orders.csv").write_text("order_id;customer_id\nR1;1\n")
    with pytest.raises(ValueError, match="orders.csv"):
        load.load(
            exports, Database(spark, "never_loaded", location=str(tmp_path / "tables"))
        )
    assert not (tmp_path / "tables").exists()


def test_rejected_rows_are_quarantined_with_raw_values(spark, tmp_path):
    raw_tables = load.ExportFolder(write_exports(tmp_path / "in")).read_all(spark)
    rejected = audits.rejected_rows(raw_tables, cleaning.clean_parents(raw_tables))
    orders = rejected.filter("table_name = 'orders'").select("cells.order_id", "reason")
    assert dict(to_tuples(orders)) == {
        " R1": "duplicate",
        "R3": "customer_id",
        "R4": "product_id",
        "R5": "quantity",
        "R5 ": "duplicate",
        "N/A": "order_id",
    }
    assert rejected.count() == 3 + 2 + 6


@pytest.mark.parametrize(("infer_types", "names"), [(False, "bcd"), (True, "cd")])
def test_customers_without_orders(spark, tmp_path, infer_types, names):
    (tmp_path / "customers.csv").write_text("name,customer_id\na,1\nb,02\nc,3\nd,\n")
    (tmp_path / "orders.csv").write_text(
        "customer_id,n\n1,1\n1,2\n2,3\n,4\n99999999999,5\n"
    )
    exports = load.ExportFolder(str(tmp_path))
    result = load.find_customers_without_orders(spark, exports, infer_types=infer_types)
    assert to_multiset(result.select("name")) == to_multiset(zip(names))


@pytest.fixture(scope="module")
def delivered_reports(spark, odd_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    database = Database(spark, "reported", location=str(output_dir / "tables"))
    tables = load.write_clean_tables(read_raw(spark, odd_tables), database)
    report_sizes = load.write_reports(tables, str(output_dir))
    assert [name for _, name, _ in sorted(to_tuples(report_sizes))] == list(
        reports.REPORTS
    )
    return output_dir


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        ("retail_record_counts", "table_name", False),
        ("retail_revenue_by_category", "total_revenue", True),
        ("retail_top_customers", "lifetime_spend", True),
        ("retail_monthly_revenue", "order_month", False),
        ("retail_status_breakdown", "order_count", True),
        ("retail_inventory_health", "stock_quantity", False),
        ("retail_revenue_by_country", "total_revenue", True),
        ("retail_buyer_segments", "customer_count", True),
        ("retail_discount_by_payment", "total_revenue", True),
    ],
)
def test_reports_are_written_in_sorted_order(
    spark, delivered_reports, report, column, descending
):
    part_files = sorted((delivered_reports / report).glob("part-*"))
    values = [
        row[column]
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    non_null_values = [value for value in values if value is not None]
    assert non_null_values
    assert values[: len(non_null_values)] == sorted(non_null_values, reverse=descending)


def make_order(order_id, order_date, amount, customer_id="1"):
    return (
        order_id,
        customer_id,
        "P1",
        order_date,
        None,
        "1",
        None,
        None,
        amount,
        None,
        None,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that upserts a batch into a three-order table and returns the report."""
    parents = ParentTables(
        make_df(spark, "customer_id int", [(1,), (1,)]),
        make_df(spark, "product_id string", [("P1",)]),
    )
    seed_rows = [
        (month, *make_order(f"R{month}", f"2024-0{month}-10", "10"))
        for month in (1, 2, 3)
    ]
    seed_orders = cleaning.clean_orders(
        make_df(spark, "raw_orders", seed_rows), parents
    )

    def merge_batch(batch_name, rows):
        updates_df = make_df(spark, "raw_order_updates", rows)
        report = changes.merge_and_refresh(
            str(tmp_path), seed_orders, updates_df, parents, batch_name
        )
        return {row.order_month.month: row[-2:] for row in report.collect()}

    return merge_batch


MOVE_FIRST_ORDER = [
    (1, timestamp_at(5), *make_order("R1", "2024-02-01", "1")),
    (2, timestamp_at(5), *make_order("R1", "2024-02-01", "7")),
    (3, timestamp_at(4), *make_order("R1", "2024-05-01", "2")),
    (4, timestamp_at(9), *make_order("R1", "2024-06-01", "3", customer_id="unknown")),
    (5, timestamp_at(1), *make_order("R4", "2024-04-01", None)),
    (6, None, *make_order("R3", "2024-03-01", "4")),
]
REPORT_AFTER_MOVE = {2: (17.0, True), 3: (10.0, False), 4: (None, True)}


def test_upsert_moves_orders_between_month_partitions(spark, deliver, tmp_path):
    def read_stored_orders():
        orders = changes.get_orders_table(spark, str(tmp_path / "orders")).read()
        return {
            row.order_id: (row.total_amount, row.merge_action)
            for row in orders.collect()
        }

    assert deliver("first", MOVE_FIRST_ORDER) == REPORT_AFTER_MOVE
    expected = {
        "R1": (7.0, "updated"),
        "R2": (10.0, "kept"),
        "R3": (10.0, "kept"),
        "R4": (None, "inserted"),
    }
    assert read_stored_orders() == expected

    february_files = set(tmp_path.glob("*/*/month=2024-02-01/*/part-*"))
    assert february_files
    second_batch = [
        *MOVE_FIRST_ORDER,
        (7, timestamp_at(2), *make_order("R4", "2024-04-02", "5")),
    ]
    assert deliver("second", second_batch) == {
        2: (17.0, False),
        3: (10.0, False),
        4: (5.0, True),
    }
    assert read_stored_orders() == {**expected, "R4": (5.0, "inserted")}
    assert set(tmp_path.glob("*/*/month=2024-02-01/*/part-*")) == february_files


@pytest.mark.parametrize(
    "step",
    [
        (CopyOnWriteTable, "_overwrite"),
        (CommitLog, "add"),
        (changes, "revenue_by_month"),
    ],
)
def test_failed_batch_can_be_retried(deliver, step):
    deliver("nothing", [])
    with crash_at(*step), pytest.raises(SimulatedCrash):
        deliver("first", MOVE_FIRST_ORDER)
    assert deliver("first", MOVE_FIRST_ORDER) == REPORT_AFTER_MOVE


def test_report_refresh_applies_missed_merges_in_one_commit(spark, deliver, tmp_path):
    deliver("nothing", [])
    with mock.patch.object(changes, "refresh_monthly_report"):
        deliver("first", MOVE_FIRST_ORDER[:4])
        deliver("second", MOVE_FIRST_ORDER[4:])
    assert deliver("next", []) == {2: (17.0, False), 3: (10.0, False), 4: (None, False)}
    assert CommitLog(spark, str(tmp_path / "monthly_revenue")).latest().number == 2


@pytest.mark.parametrize("min_common", [2, 3, 4])
def test_product_similarity_is_exact_with_skewed_basket_sizes(spark, min_common):
    rng = random.Random(min_common)
    basket_sizes = [60, 55, 40, 40, 40] + [3] * 60
    baskets = [rng.sample([f"P{n}" for n in range(60)], size) for size in basket_sizes]
    orders = [
        (str(buyer), product)
        for buyer, basket in enumerate(baskets)
        for product in basket
    ]
    orders_df = make_df(
        spark, "customer_id string, product_id string", orders + orders[::7]
    )

    buyer_counts = Counter(product for _, product in orders)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert to_multiset(
        affinity.compute_product_similarity(orders_df, min_common)
    ) == to_multiset(
        (a, b, n, n / math.sqrt(buyer_counts[a] * buyer_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_common
    )
