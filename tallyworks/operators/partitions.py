"""Partition utilities: per-partition mapping, repartitioning and skew profiling."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    try_divide,
)

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], BatchFunction],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply a batch function to all rows and add the ID of their partition as `partition_no`.

    `setup` runs once per partition, for example to open a connection or load a model, and
    returns a function that maps each input batch to a batch matching `schema`. Batches use
    Arrow, so 64-bit IDs in columns containing nulls lose no precision.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(setup(), batches)

    input_df = df.repartition(num_partitions) if num_partitions else df
    return input_df.mapInArrow(map_partition, schema).withColumn(
        "partition_no", spark_partition_id()
    )


def format_partition_tag(partition_id: Column, value: Column) -> Column:
    """Format a value as `Partition i: value`, or return null if the value is null."""
    return concat(
        lit("Partition "), partition_id.cast("string"), lit(": "), value.cast("string")
    )


def resize_partitions(
    df: DataFrame, num_partitions: int, *, balanced: bool
) -> DataFrame:
    """Change the number of partitions.

    If `balanced` is true, rows are shuffled into evenly sized partitions. Otherwise partitions
    are coalesced, which avoids a shuffle but can only reduce their number.
    """
    return df.repartition(num_partitions) if balanced else df.coalesce(num_partitions)


def get_partition_sizes(df: DataFrame) -> DataFrame:
    """Return the row count of each partition of `df`, including empty partitions."""
    return _count_partition_rows(df, spark_partition_id(), df.rdd.getNumPartitions())


def get_partition_sizes_by_key(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Return the partition sizes of `df.repartition(num_partitions, key)` without running it."""
    return _count_partition_rows(
        df, pmod(F.hash(key), lit(num_partitions)), num_partitions
    )


def _count_partition_rows(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    all_partitions = df.sparkSession.range(num_partitions).select(
        col("id").cast("int"), lit(0)
    )
    sizes = (
        df.select(partition_id.alias("partition_no"), lit(1).alias("rows"))
        .union(all_partitions)
        .groupBy("partition_no")
        .agg(F.sum("rows").alias("row_count"))
    )
    mean_size = avg("row_count").over(Window.partitionBy())
    return sizes.select(
        lit(num_partitions).alias("partition_count"),
        "partition_no",
        "row_count",
        try_divide("row_count", mean_size).alias("times_mean"),
    )
