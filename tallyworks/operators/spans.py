"""Gap-based merging of time spans, as used in sessionisation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from tallyworks.functions.dates import to_microseconds, floor_timestamp


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (`started_at` to `ended_at`) that are at most `gap` apart.

    `sum_columns` are summed over each merged span. A single event is a zero-length span, and
    the output can be merged again with data that arrives later.

    Spans that start in the same time bucket of width `gap` always merge, so they are
    pre-aggregated. The window then processes at most one row per key and bucket, regardless of
    how many events a key has.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(column).alias(column) for column in sum_columns],
    ]
    window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(previous_end)
    return (
        spans.groupBy(key, floor_timestamp("started_at", gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_opens", idle_micros > to_microseconds(gap))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
