"""Streaming jobs that append new retail orders and merge order updates."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, regexp_extract

from tallyworks.plans.retail.changes import merge_changes
from tallyworks.plans.retail.cleaning import (
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    ORDERS,
    ParentTables,
)
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.streaming.job import StreamJob

IDS_PER_RANGE = 4_000_000

# ID ranges wrap around at this limit, so sparse IDs cannot inflate the partition count.
_MAX_RANGES = 2048


def clean_orders(
    raw_df: DataFrame,
    parents: ParentTables,
    job_dir: str,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamJob:
    """Clean incoming orders and append them to `<job_dir>/table`.

    Deduplication picks the first row per order ID, even if it is invalid, so `seen_ids` retains
    every ID permanently. Both tables are range-partitioned on the numeric part of the ID. IDs
    are assigned sequentially, so a micro-batch reads only the latest ranges and those of its
    late rows. `ids_per_range` must not change for an existing `job_dir`.
    """
    spark = raw_df.sparkSession
    id_range = _id_range_partition(ids_per_range)
    seen_ids = AppendOnlyTable(
        spark, f"{job_dir}/seen_ids", "order_id string", "id_range", id_range
    )
    table = AppendOnlyTable(
        spark, f"{job_dir}/table", ORDER_SCHEMA, "id_range", id_range
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = ORDERS.first_lines(batch_df)
        new_ids = seen_ids.add(batch_id, deduplicated_df, "order_id")
        valid_df = ORDERS.valid_rows(deduplicated_df.join(new_ids, "order_id", "semi"))
        table.append(batch_id, parents.keep_known(valid_df))

    compactions = {
        "seen_ids": partial(seen_ids.compact, ["order_id"]),
        "table": partial(table.compact, ["order_id"]),
    }
    return StreamJob(
        raw_df.writeStream.foreachBatch(process_batch), job_dir, table.read, compactions
    )


def _id_range_partition(range_size: int) -> Column:
    """Derive the partition from the first number in `order_id`; IDs without one map to null."""
    numeric_id = regexp_extract("order_id", "[0-9]{1,18}", 0).try_cast("bigint")
    return floor(numeric_id / range_size) % _MAX_RANGES


def merge_order_changes(
    raw_df: DataFrame, parents: ParentTables, orders: CopyOnWriteTable, job_dir: str
) -> StreamJob:
    """Merge incoming changes into `orders`; an older version never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_changes(orders, batch_df, parents)

    writer = raw_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        writer, job_dir, lambda: orders.read().select(*ORDER_COLUMNS, "changed_at")
    )
