"""Tests that exact deduplication matches a reference grouping regardless of range boundaries."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallyworks.llm.dedup import exact
from tests.llm.corpus import documents, id_order, make_edge_case_rows, prose
from tests.support import to_multiset, executed_plan, settings, to_tuples


def make_rows_with_duplicates():
    """Build rows where a third are whitespace variants of one text, with ties for the longest."""
    duplicates = [
        (1000 + i, prose(7).replace(" ", " \t\n"[: i % 4]), "a") for i in range(60)
    ]
    shared_prefix = [(2000 + i, "x" * 100 + str(i % 9), "a") for i in range(20)]
    non_duplicates = [(3000, "a b", "a"), (3001, "a\xa0b", "a"), (3002, "A b", "a")]
    return make_edge_case_rows() + duplicates + shared_prefix + non_duplicates


def reference_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))):
        groups[re.sub(r"[ \t-\r]", "", row[1] or "")].append(row)
    return groups


def assert_matches_reference_groups(spark, rows):
    assert to_multiset(
        exact.group_exact_duplicates(documents(spark, rows)).drop("text_hash")
    ) == to_multiset(
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in reference_groups(rows).items()
        for rank, row in enumerate(group)
    )


@pytest.mark.parametrize("ranges", ["1", "4", "23"])
def test_duplicate_groups_match_reference(spark, ranges):
    with settings(spark, {"spark.sql.shuffle.partitions": ranges}):
        assert_matches_reference_groups(spark, make_rows_with_duplicates())


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    real_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: real_hash(*cols) if cols[1:] else lit(0)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_matches_reference_groups(spark, make_rows_with_duplicates()[-23:])


def test_skewed_group_is_split_across_ranges(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', hex(id)) AS text"
    )
    partitioned_df = exact._assign_ranges(
        exact._normalise(docs), exact._sample_range_boundaries(docs, 30)
    )
    assert (
        max(size for _, size in to_tuples(partitioned_df.groupBy("range_no").count()))
        < 200
    )


def test_identical_rows_are_split_across_ranges_and_deduplicated(spark):
    ids = spark.range(3000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    docs = ids.withColumn("text", F.hex("doc_id"))
    partitioned_df = exact._assign_ranges(
        exact._normalise(docs), exact._sample_range_boundaries(docs, 30)
    )
    # The 50 duplicates within each input partition are assigned to the same range.
    assert (
        max(size for _, size in to_tuples(partitioned_df.groupBy("range_no").count()))
        < 200 + 50
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        duplicates = (
            exact.group_exact_duplicates(docs)
            .where("doc_id = 0")
            .select("group_size", "kept")
        )
    assert to_multiset(duplicates) == {(1000, True): 1, (1000, False): 999}


def test_dedup_preserves_all_columns(spark):
    docs = documents(spark, make_rows_with_duplicates())
    expected_rows = [
        group[0] for group in reference_groups(make_rows_with_duplicates()).values()
    ]
    assert to_multiset(exact.remove_exact_duplicates(docs)) == to_multiset(
        documents(spark, expected_rows)
    )


def test_dedup_shuffles_full_rows_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            exact.remove_exact_duplicates(
                documents(spark, make_edge_case_rows()).repartition(3)
            )
        )
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning(key") == 2
    assert "hashpartitioning(cast" not in plan


def test_plan_has_no_python_udfs(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "hex(id % 2) AS text")
    sorted_runs = exact._find_duplicate_runs(
        exact._assign_ranges(exact._normalise(docs), ["31"])
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(sorted_runs))
