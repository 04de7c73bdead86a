"""Element-wise transforms: deriving columns from a number range and scaling amounts in batches."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, try_multiply

from tallyworks.operators.partitions import (
    BatchFunction,
    map_with_setup,
    format_partition_tag,
)


def transform_even_numbers(
    spark: SparkSession, last: int, threshold: int = 5, slices: int | None = None
) -> DataFrame:
    """Square, double and label the even numbers from 1 to `last` that exceed `threshold`.

    Squares that overflow 64 bits are null. `slices` sets the number of partitions.
    """
    n = col("n")
    return (
        spark.range(1, last + 1, numPartitions=slices)
        .toDF("n")
        .filter((n % 2 == 0) & (n > threshold))
        .select(
            n,
            try_multiply(n, n).alias("squared"),
            (n * 2).alias("doubled"),
            concat(lit("num_"), n.cast("string")).alias("label"),
        )
    )


def scale_amounts(
    purchases: DataFrame, factor: float, partitions: int | None = None
) -> DataFrame:
    """Multiply amounts by `factor` in Arrow batches and tag each order with its partition."""

    def setup() -> BatchFunction:
        multiplier = pa.scalar(factor, pa.float64())
        return lambda batch: batch.append_column(
            "scaled_amount", pc.multiply(batch["amount"], multiplier)
        )

    scaled = map_with_setup(
        purchases.select("customer_id", "order_id", "amount"),
        setup,
        "customer_id bigint, order_id bigint, amount float, scaled_amount double",
        partitions,
    )
    return scaled.withColumn(
        "tag", format_partition_tag(col("partition_no"), col("order_id"))
    )
