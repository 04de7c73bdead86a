"""Tests that shared operators match their naive equivalents, including on hot-key code paths."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when

from tallyworks.operators import joins, partitions, rows, windows
from tallyworks.operators.counting import CountedRows
from tallyworks.operators.cooccurrence import pair_totals
from tallyworks.operators.spans import merge_spans
from tests.support import (
    assert_same_rows,
    timestamp_at,
    to_multiset,
    executed_plan,
    make_df,
    settings,
    to_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with hot keys 1 and null, and many duplicate rows for key 1."""
    rng = random.Random(1)
    keys = [1] * 6 + [None] * 4 + list(range(2, 12))
    records = [
        (
            rng.choice(keys),
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(9)]),
        )
        for _ in range(500)
    ] + [(1, 5, 3)] * 200
    rng.shuffle(records)
    return make_df(spark, "key int, day int, amount bigint", records)


@pytest.mark.parametrize("tasks", ["4", "60"])
def test_trailing_measures_with_hot_keys(spark, skewed, tasks):
    def build_measures(window):
        return {
            "before": lag("amount").over(window),
            "last_seven": F.sum("amount").over(window.rowsBetween(-6, 0)),
        }

    expected = to_multiset(
        skewed.withColumns(
            build_measures(Window.partitionBy("key").orderBy("day", "amount"))
        )
    )
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        result = windows.add_trailing_measures(
            skewed, "key", ["day", "amount"], 6, build_measures, 50
        )
        assert to_multiset(result) == expected


def test_running_aggregates_with_hot_keys(skewed):
    window = Window.partitionBy("key").orderBy("day", "amount")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.select(
        "*", F.sum("amount").over(window), F.max("amount").over(window)
    )
    result = windows.compute_running_aggregates(
        skewed.withColumns({"total": col("amount"), "most": col("amount")}),
        "key",
        ["day", "amount"],
        {"total": F.sum, "most": F.max},
        hot_rows=50,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_total_to_date_with_hot_keys(skewed):
    expected = skewed.select(
        "*", F.sum("amount").over(Window.partitionBy("key").orderBy("day"))
    )
    result = windows.add_total_to_date(
        skewed, "key", "day", "amount", "total", hot_rows=50
    )
    assert to_multiset(result) == to_multiset(expected)


def test_row_numbers_across_partitions(spark):
    result = windows.add_row_numbers(spark.range(300, 0, -1), ["id"], hot_rows=10)
    assert to_multiset(result) == to_multiset((n, n) for n in range(1, 301))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_top_n_with_ties_matches_rank(skewed, keys):
    subset_df = skewed.distinct().filter("day < 2 OR amount IS NULL")
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("amount")))
    expected = subset_df.withColumn("place", rank).filter("place <= 6")
    assert_same_rows(rows.get_top_n_with_ties(subset_df, keys, "amount", 6), expected)


def test_deduplicate_treats_null_as_key(spark):
    df = make_df(spark, "key int, line int", [(1, 2), (1, 1), (None, 4), (None, 3)])
    assert to_multiset(rows.deduplicate_by_key(df, ["key"], ["line"])) == to_multiset(
        [(1, 1), (None, 3)]
    )


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        ([25, 40, None], [25, 40, 32]),
        ([-25, -40, None], [-25, -40, -32]),
        ([None], [None]),
    ],
)
def test_fill_with_mean_truncates_toward_zero(spark, values, filled):
    result = rows.fill_with_mean(make_df(spark, "age bigint", zip(values)), "age")
    assert to_multiset(result) == to_multiset(zip(filled))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key int, name string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        joins.lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_with_mismatched_join_key_types(spark, skewed):
    lookup_df = make_df(spark, "key bigint, name string", [(1, "a"), (2**40, "b")])
    assert_same_rows(
        joins.lookup(skewed, lookup_df, "key"), skewed.join(lookup_df, "key")
    )


def test_skew_safe_left_join_matches_left_join(spark, skewed):
    parents = make_df(spark, "key int, name string", [(1, "a"), (99, "b"), (None, "c")])
    result = joins.skew_safe_left_join(parents, skewed, "key")
    assert_same_rows(result, parents.join(skewed, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_allows_aqe_skew_join_optimization(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts = spark.range(0, 60_000, numPartitions=8).withColumn("key", key)
    lookup_df = facts.groupBy("key").count().filter("key < 900 AND count > 1")
    small_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_scale_conf):
        for join, expect_skew_join in ((type(facts).join, False), (joins.lookup, True)):
            totals_df = join(facts, lookup_df, "key", how).groupBy("key").sum()
            assert ("skew=true" in executed_plan(totals_df)) == expect_skew_join


@pytest.mark.parametrize("tile_side", [3, 256])
@pytest.mark.parametrize("anchors_below", [5, 100])
def test_pair_totals_match_brute_force(spark, tile_side, anchors_below):
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(40), size)) for size in (40, 25, 7, 4, 3, 1)]
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = pair_totals(
        make_df(spark, "basket int, item int", entries),
        "basket",
        "item",
        anchor=col("item") < anchors_below,
        pairs_if=col("a.item") < col("b.item"),
        by={"first": col("a.item"), "second": col("b.item")},
        totals={"together": lit(1)},
        tile_side=tile_side,
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert to_multiset(result) == to_multiset(
        (a, b, n) for (a, b), n in counts.items() if a < anchors_below
    )


def test_spans_merge_only_within_max_gap(spark):
    spans = [
        (1, timestamp_at(0), timestamp_at(200), 5),
        (1, timestamp_at(70), timestamp_at(70), 1),
        (1, timestamp_at(230), timestamp_at(230), 1),
        (1, timestamp_at(260, 1), timestamp_at(260, 1), 1),
        (2, timestamp_at(231), timestamp_at(231), 1),
    ]
    spans_df = make_df(
        spark, "key int, started_at timestamp, ended_at timestamp, n bigint", spans
    )
    merged_df = merge_spans(spans_df, "key", timedelta(minutes=30), ["n"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, timestamp_at(0), timestamp_at(230), 7), spans[3], spans[4]]
    )


def test_setup_runs_once_per_partition(spark):
    def setup():
        token = random.SystemRandom().getrandbits(62)
        return lambda batch: batch.append_column("token", pa.repeat(token, len(batch)))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = partitions.map_with_setup(
            spark.range(90), setup, "id bigint, token bigint", 3
        )
        tagged_rows = to_tuples(result)
    assert sorted(row[0] for row in tagged_rows) == list(range(90))
    assert (
        len({token for _, token, _ in tagged_rows})
        == len({row[1:] for row in tagged_rows})
        == 3
    )


@pytest.mark.parametrize(
    ("wanted", "balanced", "got"),
    [(2, False, 2), (6, False, 4), (2, True, 2), (6, True, 6)],
)
def test_only_balanced_resize_can_increase_partition_count(
    spark, wanted, balanced, got
):
    resized_df = partitions.resize_partitions(
        spark.range(0, 100, numPartitions=4), wanted, balanced=balanced
    )
    sizes = partitions.get_partition_sizes(resized_df).collect()
    assert [size.partition_count for size in sizes] == [got] * got
    assert sum(size.row_count for size in sizes) == 100


def test_partition_sizes_by_key_match_actual_repartition(skewed):
    assert_same_rows(
        partitions.get_partition_sizes_by_key(skewed, "key", 16),
        partitions.get_partition_sizes(skewed.repartition(16, "key")),
    )


@pytest.mark.parametrize("reads", [0, 1, 2])
def test_row_count_is_independent_of_number_of_reads(spark, reads):
    counted_rows = CountedRows(spark.range(0, 100, 1, 4))
    # The left side is recomputed once for each partition on the right.
    joined_df = counted_rows.rows.join(
        spark.range(0, reads, 1, reads or 1).hint("shuffle_replicate_nl")
    )
    joined_df.write.format("noop").mode("overwrite").save()
    assert counted_rows.count() == 100
