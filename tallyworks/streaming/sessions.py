"""Streaming sessionization in which late events can extend or merge user sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.functions.dates import shift_timestamp, to_utc_date
from tallyworks.operators.spans import merge_spans
from tallyworks.plans.events.sessions import (
    SESSION_GAP,
    events_to_spans,
    filter_sessionizable_requests,
)
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.sources.workspace import discarding_staged, stage
from tallyworks.streaming.job import StreamJob

_SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp, ended_at timestamp, event_count bigint"
)
_EVENT_SCHEMA = "request_id bigint, user_id bigint, event_time timestamp"


def user_sessions(
    requests: DataFrame, job_dir: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Maintain one row per session, including open sessions, counting each request once.

    New events are merged with nearby stored sessions without reprocessing those sessions'
    events. Only the end-date partitions of changed sessions are rewritten.
    """
    spark = requests.sparkSession
    sessions = CopyOnWriteTable(
        spark, f"{job_dir}/table", _SESSION_SCHEMA, "day", to_utc_date("ended_at")
    )
    seen_events = AppendOnlyTable(
        spark, f"{job_dir}/events", _EVENT_SCHEMA, "day", to_utc_date("event_time")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        if not sessions.has_applied(commit_name):
            new_events = seen_events.add(batch_id, batch_df.distinct(), "request_id")
            _extend_sessions(sessions, new_events, gap, commit_name)

    events = filter_sessionizable_requests(requests).select(*seen_events.schema.names)
    compactions = {"events": partial(seen_events.compact, ["request_id"])}
    return StreamJob(
        events.writeStream.foreachBatch(process_batch),
        job_dir,
        sessions.read,
        compactions,
    )


def _extend_sessions(
    sessions: CopyOnWriteTable, events: DataFrame, gap: timedelta, commit_name: str
) -> None:
    spans = events_to_spans(events).select(*sessions.schema.names)
    if not sessions.exists():
        sessions.replace(
            (), merge_spans(spans, "user_id", gap, ["event_count"]), commit_name
        )
        return
    with discarding_staged(sessions.spark):
        nearby_sessions = stage(
            _get_sessions_within_gap(sessions, events, gap), "sessions"
        )
        spans = nearby_sessions.unionByName(spans)
        # A merged session has the end time of one of its spans, so these partitions cover it.
        days = sessions.partitions_of(spans)
        unchanged_df = sessions.read(days).join(
            nearby_sessions, ["user_id", "started_at"], "anti"
        )
        merged_df = merge_spans(spans, "user_id", gap, ["event_count"])
        sessions.replace(days, unchanged_df.unionByName(merged_df), commit_name)


def _get_sessions_within_gap(
    sessions: CopyOnWriteTable, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions within `gap` of the time range of each user's new events."""
    earliest = shift_timestamp(F.min("event_time"), -gap)
    latest = shift_timestamp(F.max("event_time"), gap)
    user_bounds = events.groupBy("user_id").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    first_day = events.agg(to_utc_date(earliest).cast("string")).first()[0]
    days = {day for day in sessions.partitions() if first_day and day >= first_day}
    return (
        sessions.read(days)
        .join(user_bounds, "user_id")
        .filter(
            (col("ended_at") >= col("earliest")) & (col("started_at") <= col("latest"))
        )
        .select(*sessions.schema.names)
    )
