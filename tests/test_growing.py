"""Tests that replays and compaction preserve an append-only table's rows, even if interrupted."""

import shutil

import pytest
from pyspark.sql.functions import col, floor

from tallyworks.sources import growing
from tallyworks.sources.folders import Folder
from tallyworks.sources.growing import AppendOnlyTable
from tests.support import SimulatedCrash, to_multiset, make_df, crash_at

SCHEMA = "id int, state string"
BATCHES = [
    [(1, "a"), (2, "a"), (11, "a"), (None, "a")],
    [(3, "b"), (12, "b")],
    [(4, "c"), (21, "c")],
]
ALL_ROWS = sum(BATCHES, [])


@pytest.fixture
def table(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path), SCHEMA, "tens", floor(col("id") / 10))


@pytest.fixture
def filled(table):
    for batch_id, rows in enumerate(BATCHES):
        table.append(batch_id, make_df(table.spark, SCHEMA, rows))
    return table


def test_add_skips_existing_keys_and_is_idempotent(spark, table):
    first_batch = [(1, "a"), (2, "a"), (11, "a"), (21, "a")]
    second_batch = [(1, "b"), (31, "b")]
    for _ in range(2):
        assert to_multiset(
            table.add(0, make_df(spark, SCHEMA, first_batch), "id")
        ) == to_multiset(first_batch)
    for _ in range(2):
        assert to_multiset(
            table.add(1, make_df(spark, SCHEMA, second_batch), "id")
        ) == to_multiset([(31, "b")])
    assert table.add(2, make_df(spark, SCHEMA, []), "id").isEmpty()
    assert to_multiset(table.read()) == to_multiset([*first_batch, (31, "b")])


def test_compaction_rewrites_only_fragmented_partitions_and_allows_replays(
    spark, filled, tmp_path
):
    untouched_files = set(tmp_path.glob("tens=2/*/part-*"))
    assert filled.compact(["id"], rows_per_file=2) == {"0", "1"}
    assert to_multiset(filled.file_sizes().select("partition", "files")) == to_multiset(
        [("0", 2), ("1", 1), ("2", 1), ("unknown", 1)]
    )
    assert set(tmp_path.glob("tens=2/*/part-*")) == untouched_files
    assert not list(tmp_path.glob("_*/**/part-*"))
    assert filled.compact(["id"], rows_per_file=2) == set()

    replayed_df = make_df(spark, SCHEMA, BATCHES[2])
    filled.append(2, replayed_df)
    assert to_multiset(filled.add(2, replayed_df, "id")) == to_multiset(replayed_df)
    assert to_multiset(
        filled.add(3, make_df(spark, SCHEMA, [(1, "d"), (5, "d")]), "id")
    ) == to_multiset([(5, "d")])
    assert to_multiset(
        spark.read.parquet(filled.folder).select("id", "state")
    ) == to_multiset([*ALL_ROWS, (5, "d")])


@pytest.mark.parametrize(
    "step", [(Folder, "write"), (growing, "run_together"), (Folder, "remove")]
)
def test_interrupted_compaction_recovers_without_data_loss(filled, tmp_path, step):
    with crash_at(*step), pytest.raises(SimulatedCrash):
        filled.compact(["id"])
    if step[0] is growing:
        # Worst case: Spark has deleted a partition's old files but not yet written the new ones.
        shutil.rmtree(tmp_path / "tens=0")
    assert to_multiset(filled.read()) == to_multiset(ALL_ROWS)
    filled.compact(["id"])
    assert to_multiset(filled.read()) == to_multiset(ALL_ROWS)
    assert to_multiset(filled.file_sizes().select("files")) == {(1,): 4}
