"""Row operators for top-N selection, deduplication, null imputation and counting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
)

from tallyworks.operators.joins import lookup

Ordering = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `place`. Null keys form their own group.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles
    only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Keep the first row per key by `order_by`, a deterministic alternative to `dropDuplicates`."""
    return get_top_n_per_group(df, keys, order_by, 1).drop("place")


def get_top_n(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered in a leading `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def get_top_n_with_ties(
    df: DataFrame, keys: Sequence[str], column: str, n: int
) -> DataFrame:
    """Return each group's rows whose `place` (SQL `RANK` by descending `column`) is at most `n`.

    Nulls rank last, and empty `keys` treats the whole table as one group. Ranks are derived from
    just the top `n` values, so even a very large tie is never collected into a single task.
    """
    join_key = struct(*keys, column).alias("_standing")
    top_values = get_top_n_per_group(df.select(*keys, column), keys, [desc(column)], n)
    ranks = top_values.groupBy(join_key).agg(F.min("place").alias("place"))
    return lookup(df.select("*", join_key), ranks, "_standing").drop("_standing")


def filter_to_minimum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its minimum."""
    return df.filter(col(column) == df.agg(F.min(column)).scalar())


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column mean, truncated toward zero for integer columns."""
    mean_df = df.agg(avg(column).try_cast(df.schema[column].dataType))
    return df.withColumn(column, coalesce(column, mean_df.scalar()))


def count_rows(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table, with its `table_name` and its row count in `count_column`."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias(count_column))
        for name, df in tables.items()
    )


def add_columns_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the same rows, preventing later filters and joins from recomputing costly `columns`.

    Predicate pushdown inlines projected expressions into the filter, so they are evaluated
    again. Spark never does this with generator output.
    """
    exploded_df = df.select("*", explode(array(struct(*columns))).alias("_once"))
    return exploded_df.selectExpr(
        *[f"_once.`{name}`" if name in columns else f"`{name}`" for name in df.columns]
    )
