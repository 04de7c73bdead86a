"""Sessionization of each user's requests by event time and an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    row_number,
    unix_micros,
    when,
)

from tallyworks.functions.dates import to_microseconds, to_utc_date
from tallyworks.operators.spans import merge_spans
from tallyworks.operators.windows import add_trailing_measures
from tallyworks.plans.events.validation import ORDER_PATH

# A gap of exactly this length does not start a new session.
SESSION_GAP = timedelta(minutes=30)


def flag_session_starts(
    requests_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return requests with the user's `prev_time` and `new_session` (1 if `gap` is exceeded)."""
    with_previous_df = add_trailing_measures(
        requests_df.select("request_id", "user_id", "event_time"),
        "user_id",
        ["event_time", "request_id"],
        lookback=1,
        measures=lambda window: {"prev_time": lag("event_time").over(window)},
    )
    idle_micros = unix_micros("event_time") - unix_micros("prev_time")
    return with_previous_df.withColumn(
        "new_session", when(idle_micros > to_microseconds(gap), 1).otherwise(0)
    )


def filter_sessionizable_requests(requests_df: DataFrame) -> DataFrame:
    """Keep requests with the non-null `user_id` and `event_time` needed for sessionization."""
    return requests_df.filter(isnotnull("user_id") & isnotnull("event_time"))


def events_to_spans(events_df: DataFrame) -> DataFrame:
    """Convert each event to a single-event session span for merging."""
    event_time = col("event_time")
    return events_df.withColumns(
        {
            "started_at": event_time,
            "ended_at": event_time,
            "event_count": lit(1).cast("bigint"),
        }
    )


def summarize_sessions(
    requests_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's numbered sessions with time span and deduplicated event and order counts."""
    is_order = when(col("path") == ORDER_PATH, 1).otherwise(0).alias("order_count")
    events_df = (
        filter_sessionizable_requests(requests_df)
        .select("request_id", "user_id", "event_time", is_order)
        .distinct()
    )
    count_cols = ["event_count", "order_count"]
    # Sessions are more than `gap` apart, so the time range bounds each user's window size.
    session_no = row_number().over(Window.partitionBy("user_id").orderBy("started_at"))
    return merge_spans(events_to_spans(events_df), "user_id", gap, count_cols).select(
        "user_id",
        session_no.cast("bigint").alias("session_no"),
        "started_at",
        "ended_at",
        *count_cols
    )


def compute_daily_conversion(sessions_df: DataFrame) -> DataFrame:
    """Compute session count, conversion rate, bounce rate and mean duration per UTC start date."""
    duration_micros = unix_micros("ended_at") - unix_micros("started_at")
    return sessions_df.groupBy(to_utc_date("started_at").alias("day")).agg(
        count("*").alias("session_count"),
        (count_if(col("order_count") > 0) / count("*")).alias("ordering_share"),
        (count_if(col("event_count") == 1) / count("*")).alias("single_event_share"),
        (avg(duration_micros) / 1e6).alias("avg_seconds"),
    )
