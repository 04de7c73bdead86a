"""Request validation shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    substring_index,
    upper,
    when,
)

from tallyworks.functions.dates import format_utc_time
from tallyworks.operators.rows import add_columns_with_pushdown_barrier, get_top_n
from tallyworks.plans.events.bodies import parse_request_bodies

# Event ingestion endpoints. The last path segment is the event type.
ORDER_PATH = "/event/order"
NAVIGATION_PATH = "/event/navigation"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add each request's decoded `message` and rejection `reason` (null if valid).

    A valid request has a known path and a body that is exactly one JSON object with a
    string `message` field.
    """
    reason = (
        when(
            isnull("path") | ~col("path").isin(ORDER_PATH, NAVIGATION_PATH),
            "unknown_path",
        )
        .when(~col("is_object"), "bad_body")
        .when(isnull("message"), "bad_message")
    )
    validated_df = (
        parse_request_bodies(requests_df).withColumn("reason", reason).drop("is_object")
    )
    return add_columns_with_pushdown_barrier(validated_df, ["message", "reason"])


def get_accepted_requests(requests_df: DataFrame) -> DataFrame:
    """Return valid requests with their `event_type` and `message`."""
    known_path_df = requests_df.filter(col("path").isin(ORDER_PATH, NAVIGATION_PATH))
    valid_df = validate_requests(known_path_df).filter(isnull("reason")).drop("reason")
    return valid_df.withColumn("event_type", substring_index("path", "/", -1))


def get_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return invalid requests as received, with their rejection `reason`."""
    rejected_df = validate_requests(requests_df).filter(isnotnull("reason"))
    return rejected_df.select("request_id", "received_at", "path", "body", "reason")


def build_log_entries(requests_df: DataFrame) -> DataFrame:
    """One entry per accepted request, with a line such as `[09:30:00] ORDER EVENT: paid`."""
    log_line = concat(
        lit("["),
        format_utc_time("received_at"),
        lit("] "),
        upper("event_type"),
        lit(" EVENT: "),
        "message",
    )
    return get_accepted_requests(requests_df).select(
        "request_id",
        "received_at",
        "event_type",
        "message",
        lit("logged").alias("status"),
        log_line.alias("log_line"),
    )


def get_latest_entries(entries_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` latest log entries for the activity view, newest first."""
    latest_df = get_top_n(entries_df, [desc("received_at"), desc("request_id")], n)
    return latest_df.select(
        "place", "request_id", "received_at", "event_type", "log_line"
    )
