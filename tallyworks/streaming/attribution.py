"""Streaming attribution of orders to the navigation events that preceded them."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit

from tallyworks.functions.dates import shift_timestamp, floor_timestamp, to_utc_date
from tallyworks.operators.joins import lookup
from tallyworks.plans.events import validation
from tallyworks.plans.events.attribution import ATTRIBUTION_WINDOW, attribute_orders
from tallyworks.plans.events.sessions import filter_sessionizable_requests
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.sources.workspace import discarding_staged, stage
from tallyworks.streaming.job import StreamJob

_EVENT_SCHEMA = "request_id bigint, user_id bigint, event_time timestamp, event_type string, message string"
_ORDER_SCHEMA = (
    "request_id bigint, user_id bigint, event_time timestamp, navigation_count bigint, "
    "last_navigation_id bigint, last_message string"
)


def attributed_orders(
    requests: DataFrame, job_dir: str, lookback: timedelta = ATTRIBUTION_WINDOW
) -> StreamJob:
    """Maintain one attributed row per order event, accounting for late-arriving navigation.

    Each micro-batch stores its new events, then recomputes attribution for the orders they
    may affect. Both steps are idempotent.
    """
    spark = requests.sparkSession
    day = to_utc_date("event_time")
    history = AppendOnlyTable(spark, f"{job_dir}/events", _EVENT_SCHEMA, "day", day)
    orders = CopyOnWriteTable(spark, f"{job_dir}/table", _ORDER_SCHEMA, "day", day)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = history.add(batch_id, batch_df.distinct(), "request_id")
        with discarding_staged(spark):
            if batch_id > 0:
                events = stage(
                    _get_affected_events(history, events, lookback), "events"
                )
            orders.upsert(attribute_orders(events, lookback), ["request_id"])

    accepted_df = validation.get_accepted_requests(
        filter_sessionizable_requests(requests)
    ).select(*history.schema.names)
    compactions = {"events": partial(history.compact, ["request_id"])}
    return StreamJob(
        accepted_df.writeStream.foreachBatch(process_batch),
        job_dir,
        orders.read,
        compactions,
    )


def _get_affected_events(
    history: AppendOnlyTable, new_events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return stored orders that `new_events` may affect, plus navigation in their lookback windows.

    Each user's events are grouped into time buckets of width `lookback`. An event can affect
    orders in its own bucket and the next, and their windows extend into the previous bucket.
    """
    event_bucket = floor_timestamp("event_time", lookback)
    buckets = (
        new_events.select("user_id", event_bucket.alias("slot"))
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            "user_id",
            shift_timestamp("slot", lookback, times=col("step")).alias("slot"),
        )
        .agg(bool_or(col("step") >= 0).alias("affected"))
    )
    days = history.partitions_of(buckets.withColumnRenamed("slot", "event_time"))
    candidates = lookup(
        history.read(days).withColumn("slot", event_bucket),
        buckets,
        ["user_id", "slot"],
    )
    return candidates.filter(col("affected") | (col("event_type") != "order"))
