"""Streaming jobs for requests: event logging, dead letters, deduplication and hourly counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, isnotnull, unix_micros

from tallyworks.functions.dates import (
    to_microseconds,
    truncate_to_month,
    floor_timestamp,
    to_utc_date,
)
from tallyworks.plans.events import validation
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.streaming.job import StreamJob, create_append_job, create_upsert_job

_EVENT_SCHEMA = (
    "request_id bigint, received_at timestamp, event_time timestamp, user_id bigint, "
    "event_type string, message string"
)
_COUNT_SCHEMA = (
    "hour_start timestamp, event_type string, event_count bigint, late_count bigint"
)


def event_log(requests: DataFrame, job_dir: str) -> StreamJob:
    """Append every accepted request to a log, including duplicate deliveries."""
    return create_append_job(validation.build_log_entries(requests), job_dir)


def dead_letters(requests: DataFrame, job_dir: str) -> StreamJob:
    """Append every rejected request to a dead-letter table with its rejection reason.

    An input line that cannot be parsed as a request is preserved in `body`.
    """
    if "unreadable_line" in requests.columns:
        requests = requests.withColumn("body", coalesce("body", "unreadable_line"))
    return create_append_job(validation.get_rejected_requests(requests), job_dir)


def get_event_table(spark: SparkSession, job_dir: str) -> AppendOnlyTable:
    """Return the `distinct_events` table in `job_dir`, partitioned by UTC date received."""
    return AppendOnlyTable(
        spark, f"{job_dir}/table", _EVENT_SCHEMA, "day", to_utc_date("received_at")
    )


def distinct_events(requests: DataFrame, job_dir: str) -> StreamJob:
    """Deduplicate and store accepted events, no matter how late the duplicates arrive.

    Duplicates share the same `received_at`, so only that day's partition needs checking.
    """
    table = get_event_table(requests.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, batch_df.distinct(), "request_id")

    events = validation.get_accepted_requests(requests).select(*table.schema.names)
    compactions = {"table": partial(table.compact, ["request_id"])}
    return StreamJob(
        events.writeStream.foreachBatch(process_batch), job_dir, table.read, compactions
    )


def hourly_counts(
    requests: DataFrame, job_dir: str, late_threshold: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Count accepted events per UTC hour and type, and those delayed beyond `late_threshold`.

    The state holds only two rows per hour, so every window can stay open for late events.
    """
    delay = unix_micros("received_at") - unix_micros("event_time")
    counts = (
        validation.get_accepted_requests(requests.filter(isnotnull("event_time")))
        .groupBy(
            floor_timestamp("event_time", timedelta(hours=1)).alias("hour_start"),
            "event_type",
        )
        .agg(
            count("*").alias("event_count"),
            count_if(delay > to_microseconds(late_threshold)).alias("late_count"),
        )
    )
    month = truncate_to_month(to_utc_date("hour_start"))
    table = CopyOnWriteTable(
        requests.sparkSession, f"{job_dir}/table", _COUNT_SCHEMA, "month", month
    )
    return create_upsert_job(counts, ["hour_start", "event_type"], table, job_dir)
