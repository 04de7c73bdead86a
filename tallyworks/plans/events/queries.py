"""Batch event jobs that read the request table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.events import flows, health, sessions, validation
from tallyworks.sources.tables import read_table


def event_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest logged events for the activity view."""
    requests_df = read_table(spark, data_dir, "event_requests")
    return validation.get_latest_entries(validation.build_log_entries(requests_df))


def event_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request, duplicate and rejection counts and delivery latency."""
    return health.compute_delivery_metrics(
        read_table(spark, data_dir, "event_requests")
    )


def event_navigation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from navigation events to another navigation, an order or an exit."""
    return flows.compute_navigation_flows(read_table(spark, data_dir, "event_requests"))


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, flagging those that follow more than 30 minutes of user inactivity."""
    return sessions.flag_session_starts(read_table(spark, data_dir, "event_requests"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's numbered sessions with their time span and event and order counts."""
    return sessions.summarize_sessions(read_table(spark, data_dir, "event_requests"))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session count, conversion rate, bounce rate and mean duration."""
    return sessions.compute_daily_conversion(session_summary(spark, data_dir))
