"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from tallyworks.plans.retail import operations
from tallyworks.plans.retail.inputs import read_clean
from tallyworks.queries import QUERIES
from tests.support import executed_plan, settings

# The JVM does not JIT-compile methods above this bytecode size, so they run in the slow interpreter.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, usual_tables):
    return lambda name: executed_plan(QUERIES[name](spark, usual_tables))


@pytest.mark.parametrize(
    "name",
    [
        "retail_revenue_by_category",
        "people_purchases_left",
        "people_cleanup",
        "hero_most_connected",
        "movie_recommendations",
    ],
)
def test_no_broadcast_when_auto_broadcast_is_disabled(spark, plan_of, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Broadcast|CartesianProduct|EvalPython", plan_of(name))


def test_report_prunes_unused_columns(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = "".join(
            re.findall("ReadSchema: .*", plan_of("retail_status_pivot"))
        )
    assert "order_status" in read_schemas
    assert not re.search("total_amount|ship_date|phone|brand", read_schemas)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("log_error_words", "StringStartsWith(line,ERROR)"),
        ("products_side_by_side", "kettle"),
        ("event_recent", "In(path"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan_of(name))[0]


@pytest.mark.parametrize("name", ["retail_top_customers", "retail_revenue_by_country"])
def test_customers_are_scanned_once(plan_of, name):
    assert (
        len(
            re.findall("FileScan .*signup_date", plan_of(name).split("Initial Plan")[0])
        )
        == 1
    )


@pytest.mark.parametrize("name", ["top_spender", "event_recent", "log_head_and_tail"])
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["email_distinct_people", "top_paid_with_ties"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, usual_tables, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tables = read_clean(spark, usual_tables)
        filtered_dfs = [
            tables.orders.filter("total_amount > 100"),
            operations.margin_by_category(tables),
            operations.find_amount_mismatches(tables.orders),
        ]
        for df in (*tables, *filtered_dfs):
            df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
