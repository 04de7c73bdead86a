"""Transitions from each navigation event to another navigation, an order or an exit."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, struct, when

from tallyworks.functions.dates import to_microseconds
from tallyworks.operators.joins import lookup
from tallyworks.operators.windows import add_trailing_measures
from tallyworks.plans.events.sessions import SESSION_GAP, filter_sessionizable_requests
from tallyworks.plans.events.validation import get_accepted_requests
from tallyworks.sources.workspace import stage


def compute_navigation_flows(
    requests_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions and distinct users by navigation message, `outcome` and next message.

    The outcome is the type of the user's next event, or `exit` if none occurs within `gap`.
    `share` is the fraction of all transitions from the same message. Requests are deduplicated.
    """
    # Bitwise NOT reverses the sort order, so `lag` returns the next event.
    events_df = get_accepted_requests(
        filter_sessionizable_requests(requests_df)
    ).selectExpr(
        "user_id",
        "~unix_micros(event_time) AS age",
        "~request_id AS tie",
        "event_type",
        "message",
    )
    event = struct("age", "event_type", "message")
    with_next_df = add_trailing_measures(
        stage(events_df.distinct(), "events"),
        "user_id",
        ["age", "tie", "event_type", "message"],
        lookback=1,
        measures=lambda window: {"next": lag(event).over(window)},
    )
    is_same_session = col("age") - col("next.age") <= to_microseconds(gap)
    outcome = when(is_same_session, col("next.event_type")).otherwise("exit")
    grouped_transitions = with_next_df.filter(
        col("event_type") == "navigation"
    ).groupBy(
        col("message").alias("from_message"),
        outcome.alias("outcome"),
        when(outcome == "navigation", col("next.message")).alias("to_message"),
    )
    counts = [
        count("*").alias("move_count"),
        count_distinct("user_id").alias("user_count"),
    ]
    flows_df = stage(grouped_transitions.agg(*counts), "flows")
    totals_df = flows_df.groupBy("from_message").agg(
        F.sum("move_count").alias("all_moves")
    )
    share = col("move_count") / col("all_moves")
    return (
        lookup(flows_df, totals_df, "from_message")
        .withColumn("share", share)
        .drop("all_moves")
    )
