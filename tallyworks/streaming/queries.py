"""Queries that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import stream_table
from tallyworks.sources.workspace import new_temp_path
from tallyworks.streaming import attribution, events, sessions, spending


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "event_requests")


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order and navigation events, and append the accepted ones to a log."""
    return events.event_log(
        _stream_requests(spark, data_dir), new_temp_path(spark, "log")
    ).catch_up()


def event_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed events to a dead-letter table with their rejection reasons."""
    return events.dead_letters(
        _stream_requests(spark, data_dir), new_temp_path(spark, "rejects")
    ).catch_up()


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly total and late-arrival counts for order and navigation events."""
    return events.hourly_counts(
        _stream_requests(spark, data_dir), new_temp_path(spark, "counts")
    ).catch_up()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once stream into a table with one row per accepted event."""
    job = events.distinct_events(
        _stream_requests(spark, data_dir), new_temp_path(spark, "events")
    )
    return job.catch_up()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain user sessions, allowing late events to extend or merge them."""
    job = sessions.user_sessions(
        _stream_requests(spark, data_dir), new_temp_path(spark, "sessions")
    )
    return job.catch_up()


def stream_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order event to the user's navigation in the preceding 30 minutes."""
    job = attribution.attributed_orders(
        _stream_requests(spark, data_dir), new_temp_path(spark, "orders")
    )
    return job.catch_up()


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running purchase count and total spend per customer."""
    purchases = stream_table(spark, data_dir, "purchases")
    return spending.customer_spend(purchases, new_temp_path(spark, "spend")).catch_up()
