"""Attribution of orders to preceding navigation events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyworks.functions.dates import to_microseconds
from tallyworks.operators.windows import compute_running_aggregates

ATTRIBUTION_WINDOW = timedelta(minutes=30)

# Timeline marker kinds. Their values break timestamp ties so that the attribution window
# includes navigation events on both boundaries.
_OPENS, _NAVIGATES, _CLOSES = 0, 1, 2


def attribute_orders(
    events_df: DataFrame, attribution_window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each order with the user's navigation count and last navigation in its window.

    Expects deduplicated, accepted events. A range join of orders to navigation events would be
    quadratic for very active users. Instead, each order adds window start and end markers to the
    user's timeline, and the count is the difference between the running counts at those markers.
    """
    event_micros = unix_micros("event_time")
    kind = col("kind")

    def make_marker(micros: Column, marker_kind: int) -> Column:
        return struct(micros.alias("at"), lit(marker_kind).alias("kind"))

    markers = when(
        col("event_type") == "order",
        array(
            make_marker(event_micros - to_microseconds(attribution_window), _OPENS),
            make_marker(event_micros, _CLOSES),
        ),
    ).otherwise(array(make_marker(event_micros, _NAVIGATES)))
    timeline_df = events_df.select("*", inline(markers)).select(
        "request_id",
        "user_id",
        "at",
        "kind",
        (kind == _NAVIGATES).cast("bigint").alias("navigations"),
        when(kind == _NAVIGATES, struct("at", "request_id", "message")).alias("latest"),
    )
    running_df = compute_running_aggregates(
        timeline_df,
        "user_id",
        ["at", "kind", "request_id"],
        {"navigations": F.sum, "latest": F.max},
    )
    navigation_count = F.max("navigations") - F.min("navigations")
    last_navigation = F.max("latest")
    return (
        running_df.filter(kind != _NAVIGATES)
        .groupBy("request_id", "user_id")
        .agg(
            timestamp_micros(F.max("at")).alias("event_time"),
            navigation_count.alias("navigation_count"),
            when(navigation_count > 0, last_navigation["request_id"]).alias(
                "last_navigation_id"
            ),
            when(navigation_count > 0, last_navigation["message"]).alias(
                "last_message"
            ),
        )
    )
