"""Joins that stay balanced when join keys are skewed.

No broadcast hints are used. Spark broadcasts a side if its measured size is small enough.
Otherwise it shuffles, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, with a lookup table that has few rows per key.

    Equivalent to `rows.join(table, on, how)`. AQE only splits a skewed partition if both sides
    come directly from a shuffle and no downstream operator relies on the join's partitioning.
    That does not hold when `table` was just aggregated by the join key or the result is grouped
    by it. A dummy join key forces dedicated shuffles. It is always 0, so matches are unaffected,
    and it is derived from the first key only to stop Spark from optimising it away.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dummy_key = f"hash(`{keys[0]}`) % 1 AS _zero"
    joined = rows.selectExpr("*", dummy_key).join(
        table.selectExpr("*", dummy_key), [*keys, "_zero"], how
    )
    return joined.drop("_zero")


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `other_df`, once each regardless of match count."""
    return lookup(rows, other_df.select(key).distinct(), key, "semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or has no match in `other_df`."""
    return lookup(rows, other_df.select(key).distinct(), key, "anti").select(
        *rows.columns
    )


def skew_safe_left_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join where the right side may be heavily skewed.

    AQE cannot split the right side of a left join, so this uses an inner join, which it can
    split, and unions the result with the unmatched left rows.
    """
    unmatched_df = anti_join(left_df, right_df, key)
    return unmatched_df.unionByName(
        lookup(right_df, left_df, key), allowMissingColumns=True
    )
