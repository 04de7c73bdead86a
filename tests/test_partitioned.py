"""Tests that partitioned tables stay consistent when a job crashes at any step."""

import pytest
from pyspark.sql.functions import coalesce, col, floor, lit

from tallyworks.sources.commits import CommitLog
from tallyworks.sources.folders import Folder
from tallyworks.sources.partitioned import CopyOnWriteTable
from tests.support import SimulatedCrash, to_multiset, make_df, crash_at

SCHEMA = "id int, state string"
INITIAL_ROWS = [(1, "a"), (2, "a"), (11, "a"), (21, "a")]
NEW_ROWS = [(1, "b"), (31, "b")]


def open_table(spark, path):
    partition_expr = coalesce(floor(col("id") / 10), lit(-1))
    return CopyOnWriteTable(spark, str(path), SCHEMA, "tens", partition_expr)


@pytest.fixture
def table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.replace((), make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def apply_partition_changes(table):
    """Simulate a job that overwrites one partition, empties another and creates a third."""
    if not table.has_applied("a/b"):
        table.replace({"0", "1"}, make_df(table.spark, SCHEMA, NEW_ROWS), "a/b")


def test_commit_writes_new_rows_once_and_preserves_existing_files(
    spark, table, tmp_path
):
    files_before = set(tmp_path.rglob("part-*"))
    snapshot_df = table.read()
    apply_partition_changes(table)
    assert to_multiset(table.read()) == to_multiset([*NEW_ROWS, (21, "a")])
    assert to_multiset(snapshot_df) == to_multiset(INITIAL_ROWS)
    new_files = map(str, set(tmp_path.rglob("part-*")) ^ files_before)
    assert to_multiset(spark.read.parquet(*new_files)) == to_multiset(NEW_ROWS)
    assert table.partitions_changed_by("a/b") == {"0", "1", "3"}


def test_retains_only_last_two_partition_versions(spark, table, tmp_path):
    for i in range(6):
        table.replace({"0"}, table.read({"0"}).withColumn("state", lit(str(i))), str(i))
    stored_df = spark.read.parquet(*map(str, tmp_path.glob("_rows/tens=0/*/part-*")))
    assert to_multiset(stored_df.select("state")) == {("4",): 2, ("5",): 2}
    reopened_table = open_table(spark, tmp_path)
    assert reopened_table.commits.latest().number == 7
    assert [reopened_table.has_applied(str(i)) for i in range(7)] == [True] * 6 + [
        False
    ]


@pytest.mark.parametrize(
    "step",
    [
        (CopyOnWriteTable, "_overwrite"),
        (CommitLog, "add"),
        (Folder, "write"),
        (Folder, "rename"),
    ],
)
def test_crash_at_any_step_leaves_table_unchanged_and_retry_succeeds(table, step):
    with crash_at(*step), pytest.raises(SimulatedCrash):
        apply_partition_changes(table)
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    assert not table.has_applied("a/b")
    apply_partition_changes(table)
    assert table.has_applied("a/b")
    assert to_multiset(table.read()) == to_multiset([*NEW_ROWS, (21, "a")])


def test_uncommitted_rows_are_never_visible(spark, table):
    with crash_at(CommitLog, "add"), pytest.raises(SimulatedCrash):
        table.replace({"1"}, make_df(spark, SCHEMA, [(12, "lost"), (41, "lost")]))
    apply_partition_changes(table)
    assert to_multiset(table.read()) == to_multiset([*NEW_ROWS, (21, "a")])


def test_failed_first_commit_does_not_create_table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    with crash_at(CommitLog, "add"), pytest.raises(SimulatedCrash):
        table.replace((), make_df(spark, SCHEMA, INITIAL_ROWS))
    assert not table.exists()
    assert table.read().isEmpty()
    table.replace((), make_df(spark, SCHEMA, NEW_ROWS))
    assert to_multiset(table.read()) == to_multiset(NEW_ROWS)


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        open_table(spark, tmp_path).replace((), make_df(spark, SCHEMA, INITIAL_ROWS))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_treats_null_as_key(spark, table):
    for state in ("b", "c"):
        table.upsert(make_df(spark, SCHEMA, [(None, state), (1, state)]), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(None, "c"), (1, "c"), *INITIAL_ROWS[1:]]
    )
