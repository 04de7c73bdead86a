"""Skew-aware window functions that avoid sorting all rows of a hot key in one task.

A standard window shuffles all rows of a key to one task. These operators first count rows
per key and use a standard window for non-hot keys. Hot keys are range-partitioned, and each
range gets a few context rows that carry over the state of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyworks.operators.rows import get_top_n_per_group
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage

# Keys with more rows than this are split across multiple tasks.
HOT_KEY_THRESHOLD = 50_000

Aggregate = Callable[[str], Column]


def add_trailing_measures(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lookback: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add window measures, such as a lag, that read at most `lookback` preceding rows.

    `measures` receives a window partitioned by `key` and sorted by `order_by` (ascending,
    nulls first) and returns the new columns. These may only reference columns in `order_by`,
    which makes tied rows interchangeable. Null keys form one group.
    """

    def get_lookback_rows(ranged_df: DataFrame) -> DataFrame:
        descending_order = [desc(column) for column in order_by]
        tails_df = (
            get_top_n_per_group(ranged_df, [key, "_range"], descending_order, lookback)
            .groupBy(key, "_range")
            .agg(collect_list(struct(*order_by)).alias("tail"))
        )
        # A range may contain only one row, so up to `lookback` following ranges can need a row.
        following_ranges = (
            Window.partitionBy(key).orderBy("_range").rowsBetween(1, lookback)
        )
        return (
            tails_df.withColumn("later", collect_list("_range").over(following_ranges))
            .select(key, "tail", explode("later").alias("_range"))
            .select(key, "_range", inline("tail"))
        )

    return _apply_window_over_ranges(
        df, key, order_by, measures, get_lookback_rows, hot_rows
    )


def compute_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Replace each column in `aggregates` with its per-key aggregate through the current row.

    Each aggregate must be able to merge its own partial results: `sum`, `min` or `max`.
    """

    def build_running_columns(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: aggregate(name).over(frame) for name, aggregate in aggregates.items()
        }

    def aggregate_preceding_ranges(ranged_df: DataFrame) -> DataFrame:
        totals_df = ranged_df.groupBy(key, "_range").agg(
            *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
        )
        return totals_df.withColumns(
            build_running_columns(
                Window.partitionBy(key).orderBy("_range"), frame_end=-1
            )
        )

    return _apply_window_over_ranges(
        df, key, order_by, build_running_columns, aggregate_preceding_ranges, hot_rows
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add a global, 1-based `row_no` in ascending order of `order_by`."""
    ones_df = df.withColumns({"_all": lit(0), "row_no": lit(1).cast("bigint")})
    return compute_running_aggregates(
        ones_df, "_all", order_by, {"row_no": F.sum}, hot_rows
    ).drop("_all")


def add_total_to_date(
    df: DataFrame,
    key: str,
    date_col: str,
    amount_col: str,
    output_col: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add `output_col`, the per-key sum of `amount_col` up to and including each row's date.

    Rows with the same date share a total; null dates sort first. Hot keys are pre-aggregated
    to one row per date, which bounds the window size, and the totals are then joined back.
    """
    running_total = (
        F.sum(amount_col)
        .over(Window.partitionBy(key).orderBy(date_col))
        .alias(output_col)
    )
    is_hot = build_hot_key_predicate(df, key, hot_rows)
    if is_hot is None:
        return df.select("*", running_total)

    hot_df = df.filter(is_hot)
    totals_df = (
        hot_df.groupBy(key, date_col)
        .agg(F.sum(amount_col).alias(amount_col))
        .select(col(key).alias("_key"), col(date_col).alias("_day"), running_total)
    )
    join_condition = col(key).eqNullSafe(col("_key")) & col(date_col).eqNullSafe(
        col("_day")
    )
    joined_df = hot_df.join(totals_df, join_condition).drop("_key", "_day")
    return df.filter(~is_hot).select("*", running_total).unionByName(joined_df)


def build_hot_key_predicate(df: DataFrame, key: str, hot_rows: int) -> Column | None:
    """Return a predicate matching hot keys, or None if there are none.

    The predicate never evaluates to null. It covers at most as many keys as there are shuffle
    partitions, since any further key has fewer rows than an average partition.
    """
    top_key_counts = (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > hot_rows)
        .orderBy(desc("_rows"))
        .take(get_shuffle_partitions(df.sparkSession))
    )
    hot_keys = [row[key] for row in top_key_counts]
    if not hot_keys:
        return None
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    return when(col(key).isNull(), None in hot_keys).otherwise(in_hot_keys)


def _apply_window_over_ranges(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    measures: Callable[[WindowSpec], Mapping[str, Column]],
    build_context: Callable[[DataFrame], DataFrame],
    hot_rows: int,
) -> DataFrame:
    is_hot = build_hot_key_predicate(df, key, hot_rows)
    if is_hot is None:
        return df.withColumns(
            dict(measures(Window.partitionBy(key).orderBy(*order_by)))
        )

    # Break ties on the input partition ID so that even duplicate rows can be split across ranges.
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    ranged_df = stage(
        df.filter(is_hot)
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), key, *order_by, "_origin"
        )
        .select(*df.columns, spark_partition_id().alias("_range")),
        "hot-ranges",
    )
    data_df = df.filter(~is_hot).withColumn("_range", lit(0)).unionByName(ranged_df)
    context_df = build_context(ranged_df).withColumn("_own", lit(False))
    window = Window.partitionBy(key, "_range").orderBy("_own", *order_by)
    return (
        data_df.withColumn("_own", lit(True))
        .unionByName(context_df, allowMissingColumns=True)
        .withColumns(dict(measures(window)))
        .filter("_own")
        .drop("_own", "_range")
    )
