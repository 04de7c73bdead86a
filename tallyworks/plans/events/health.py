"""Event delivery metrics: duplicates, rejections and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, unix_micros

from tallyworks.functions.dates import to_utc_date
from tallyworks.plans.events.validation import validate_requests


def compute_delivery_metrics(requests_df: DataFrame) -> DataFrame:
    """Compute request, duplicate and rejection counts and latency per UTC date of receipt.

    `copy_count` counts redeliveries; all other metrics count each request once.
    """
    delay_micros = unix_micros("received_at") - unix_micros("event_time")
    return (
        validate_requests(requests_df)
        .groupBy(
            "request_id",
            to_utc_date("received_at").alias("day"),
            isnotnull("reason").alias("is_rejected"),
            (delay_micros / 1e6).alias("seconds"),
        )
        .agg(count("*").alias("deliveries"))
        .groupBy("day")
        .agg(
            count("*").alias("request_count"),
            F.sum(col("deliveries") - 1).alias("copy_count"),
            count_if("is_rejected").alias("rejected_count"),
            avg("seconds").alias("avg_delay_seconds"),
            F.max("seconds").alias("max_delay_seconds"),
        )
    )
