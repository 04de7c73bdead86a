"""Tests that streaming output is unaffected by batching, arrival order, crashes and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.retail.changes import get_or_create_orders_table
from tallyworks.plans.retail.cleaning import ParentTables
from tallyworks.plans.retail.inputs import read_clean_orders, stage_parents
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.sources.tables import read_table, stream_folder
from tallyworks.sources.workspace import new_temp_path
from tallyworks.statements import statement
from tallyworks.streaming import attribution, events, orders, sessions, spending
from tests.support import (
    assert_same_rows,
    timestamp_at,
    to_multiset,
    make_df,
    run_sql,
    started_together,
    crash_at,
)

NUM_DELIVERIES = 3

# Maps each reference SQL statement name to its input table and streaming job factory.
JOBS = {
    "event_log_stream": ("event_requests", events.event_log),
    "event_rejects_stream": ("event_requests", events.dead_letters),
    "stream_event_dedup": ("event_requests", events.distinct_events),
    "stream_event_counts": ("event_requests", events.hourly_counts),
    "stream_sessions": ("event_requests", sessions.user_sessions),
    "stream_order_attribution": ("event_requests", attribution.attributed_orders),
    "stream_customer_spend": ("purchases", spending.customer_spend),
}


def run_with_replays(spark, arrow_table, table_name, make_job, base_dir: Path):
    """Stream the rows in batches, deleting each checkpoint commit to force a replay.

    The tables are compacted before the second batch is replayed.
    """
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "output"
    input_dir.mkdir()
    batch_size = arrow_table.num_rows // NUM_DELIVERIES + 1
    for batch_id in range(NUM_DELIVERIES):
        pq.write_table(
            arrow_table.slice(batch_id * batch_size, batch_size),
            input_dir / f"{batch_id}.parquet",
        )
        job = make_job(
            stream_folder(spark, str(input_dir), table_name), str(output_dir)
        )
        job.catch_up()
        for commit_file in (output_dir / "progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
        if batch_id == 1:
            job.compact()
    return job.catch_up()


@pytest.fixture(scope="module")
def results(request, spark, odd_tables, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def run_job(name):
        table_name, make_job = JOBS[name]
        shuffled = pq.read_table(f"{odd_tables}/{table_name}.parquet")
        return run_with_replays(spark, shuffled, table_name, make_job, job_dirs[name])

    with started_together(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_replays_match_reference_sql(
    name, results, odd_tables
):
    assert_same_rows(results[name].result(), run_sql(statement(name), odd_tables))


def test_streaming_order_cleaning_matches_batch(spark, odd_tables, tmp_path):
    parents = stage_parents(spark, odd_tables)
    # The shuffled input spreads rows with the same order ID across different batches.
    shuffled = pq.read_table(f"{odd_tables}/raw_orders.parquet")
    renumbered = shuffled.set_column(0, "line_no", [range(shuffled.num_rows)])
    pq.write_table(renumbered, tmp_path / "raw_orders.parquet")

    def make_job(raw_stream, output_dir):
        return orders.clean_orders(raw_stream, parents, output_dir)

    result = run_with_replays(spark, renumbered, "raw_orders", make_job, tmp_path)
    assert_same_rows(result, read_clean_orders(spark, str(tmp_path), parents))


def test_new_order_ids_skip_old_files_and_seen_ids_are_deduplicated(spark, tmp_path):
    parents = ParentTables(
        make_df(spark, "customer_id int", [(1,)]),
        make_df(spark, "product_id string", [("P1",)]),
    )
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"

    def process_batch(*order_numbers, quantity="1"):
        rows = [
            (n, f"R{n}", "1", "P1", "2024-01-01", None, quantity) for n in order_numbers
        ]
        make_df(spark, "raw_orders", rows).write.parquet(input_dir, "append")
        raw_stream = stream_folder(spark, input_dir, "raw_orders")
        return orders.clean_orders(
            raw_stream, parents, str(output_dir), ids_per_range=10
        ).catch_up()

    process_batch(1, quantity="0")
    for number in (2, 11, 21, 31):
        process_batch(number)
    # Corrupt the existing files so the next batch fails if it reads any of them.
    original_contents = {file: file.read_bytes() for file in output_dir.rglob("part-*")}
    for file in original_contents:
        file.write_bytes(b"damaged")
    process_batch(41, 51)
    for file, content in original_contents.items():
        file.write_bytes(content)
    stored_ids = process_batch(1, 2, 61).select("order_id")
    assert to_multiset(stored_ids) == to_multiset(
        (f"R{number}",) for number in (2, 11, 21, 31, 41, 51, 61)
    )


def test_small_batch_writes_only_changed_customers(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"

    def process_batch(customer_ids):
        make_df(
            spark, "purchases", [(customer_id, 1, 2.0) for customer_id in customer_ids]
        ).write.parquet(input_dir, "append")
        job = spending.customer_spend(
            stream_folder(spark, input_dir, "purchases"), str(output_dir)
        )
        assert job.catch_up().count() == 100
        return job, set(output_dir.glob("versions/**/part-*"))

    _, files_before = process_batch(range(100))
    job, files_after = process_batch([7, 7])
    assert to_multiset(
        spark.read.parquet(*map(str, files_before ^ files_after))
    ) == to_multiset([(7, 3, 6.0, None)])
    job.compact()
    assert spark.read.parquet(str(output_dir / "versions")).count() == 100


def test_running_stream_leaves_no_temp_files_in_workspace(spark, odd_tables, tmp_path):
    workspace_dir = Path(new_temp_path(spark, "unused")).parent
    paths_before = set(workspace_dir.glob("*"))
    input_dir = str(tmp_path / "inbox")
    read_table(spark, odd_tables, "event_requests").repartition(2).write.parquet(
        input_dir
    )
    requests = stream_folder(spark, input_dir, "event_requests", files_per_batch=1)
    job = sessions.user_sessions(requests, str(tmp_path / "output"))

    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert query.lastProgress["batchId"] >= 1
    finally:
        query.stop()
    assert_same_rows(job.read(), run_sql(statement("stream_sessions"), odd_tables))
    assert set(workspace_dir.glob("*")) == paths_before


@pytest.fixture
def post(spark, tmp_path):
    """Return a function that appends one user's (id, minute, type) events and runs a job."""

    def process_batch(make_job, *event_specs):
        input_dir = str(tmp_path / "inbox")
        rows = [
            (
                event_id,
                timestamp_at(0),
                timestamp_at(minute),
                7,
                f"/event/{event_type}",
                '{"message":"hello"}',
            )
            for event_id, minute, event_type in event_specs
        ]
        make_df(spark, "event_requests", rows).write.mode("append").json(input_dir)
        requests = stream_folder(spark, input_dir, "event_requests", "json")
        return make_job(requests, str(tmp_path / "output")).catch_up()

    return process_batch


def test_late_event_merges_sessions_across_midnight_after_crash(post):
    separate_sessions = post(
        sessions.user_sessions, (1, -30, "order"), (2, 30, "order")
    )
    assert separate_sessions.count() == 2
    with crash_at(CopyOnWriteTable, "_overwrite"), pytest.raises(
        StreamingQueryException
    ):
        post(sessions.user_sessions, (3, 0, "order"), (1, -30, "order"))
    merged_sessions = post(sessions.user_sessions, (3, 0, "order"))
    assert to_multiset(merged_sessions) == to_multiset(
        [(7, timestamp_at(-30), timestamp_at(30), 3)]
    )


def test_attribution_includes_late_arriving_navigation(post):
    post(attribution.attributed_orders, (1, 10, "order"), (2, 5, "navigation"))
    result = post(
        attribution.attributed_orders, (3, -20, "navigation"), (2, 5, "navigation")
    )
    assert to_multiset(result) == to_multiset([(1, 7, timestamp_at(10), 2, 2, "hello")])
