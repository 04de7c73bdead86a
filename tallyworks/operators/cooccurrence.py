"""Aggregations over items that co-occur in a group, such as the movies of one user.

This is a sparse matrix product. Inputs must have one row per group and item, so aggregate
duplicates first. Large groups are split into tiles of bounded size that are distributed across
tasks. Each task partially aggregates its own products, so only the sums are shuffled or stored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
)

from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import get_top_n_per_group
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage

# Approximate number of a group's entries along each side of a tile.
TILE_SIZE = 256


def pair_totals(
    entries: DataFrame,
    group: str,
    item: str,
    *,
    pairs_if: Column,
    by: Mapping[str, Column],
    totals: Mapping[str, Column],
    anchor: Column | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Self-join `entries` on `group` and sum `totals` over the pairs that satisfy `pairs_if`.

    `pairs_if`, `by` and `totals` reference the two sides' columns as `a.x` and `b.x`. The
    result is grouped by `by`. If given, `anchor` filters side `a`, which reduces the work
    proportionally. `entries` is scanned multiple times.
    """
    anchor = lit(True) if anchor is None else anchor
    large_groups = (
        entries.groupBy(group)
        .agg(
            ceil(count_if(anchor) / tile_side).cast("int").alias("_rows"),
            ceil(count("*") / tile_side).cast("int").alias("_columns"),
        )
        .filter(col("_columns") > 1)
    )
    tiled_entries = (
        lookup(entries, large_groups, group, "left")
        .fillna({"_rows": 1, "_columns": 1})
        .filter(col("_rows") > 0)
    )
    tile_keys = [group, "_row", "_column"]
    # The join is expensive relative to its input size, so its partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(entries.sparkSession)

    def assign_tiles(df: DataFrame, hash_axis: str, copy_axis: str) -> DataFrame:
        return (
            df.withColumn(hash_axis, pmod(F.hash(item), col(f"{hash_axis}s")))
            .withColumn(copy_axis, explode(sequence(lit(0), col(f"{copy_axis}s") - 1)))
            .repartition(num_partitions, *tile_keys)
        )

    a = assign_tiles(tiled_entries.filter(anchor), "_row", "_column").alias("a")
    b = assign_tiles(tiled_entries, "_column", "_row").alias("b")
    return (
        a.join(b.hint("merge"), tile_keys)
        .filter(pairs_if)
        .groupBy(*[column.alias(name) for name, column in by.items()])
        .agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
    )


def count_cooccurrences(
    entries: DataFrame, group: str, item: str, min_count: int
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_count` groups.

    The result has `item1` and `item2`, their group counts `groups1` and `groups2`, and the
    co-occurrence count `common`.

    A few groups may contain nearly all items, making a full self-join too expensive. Any
    qualifying pair must share a group outside an item's `min_count - 1` largest, so candidates
    are generated from the smaller groups and the largest are counted only for those candidates.
    This is prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search",
    2007), and it is exact. `entries` is scanned multiple times.
    """
    if min_count < 2:
        raise ValueError(
            "pairs must share at least 2 groups, or every group is paired in full"
        )
    entries = entries.select(group, item).toDF("group", "item")
    group_sizes = entries.groupBy("group").agg(count("*").alias("items"))
    with_sizes = lookup(entries, group_sizes, "group").withColumn(
        "size", struct("items", "group")
    )
    item_counts = entries.groupBy("item").agg(count("*").alias("groups"))
    items = stage(
        get_top_n_per_group(
            with_sizes, ["item"], [desc("items"), desc("group")], min_count - 1
        )
        .groupBy("item")
        .agg(collect_list("group").alias("large"), F.min("size").alias("large_from"))
        .join(item_counts.filter(col("groups") >= min_count), "item")
        .orderBy("large_from", "item")
        .withColumn("no", monotonically_increasing_id()),
        "items",
    )
    is_small = (col("size") < col("large_from")).alias("is_small")
    # Anchor each pair on the item with the higher `large_from`. Any of its large groups that
    # contains the other item is then also one of the other item's large groups.
    pairs = pair_totals(
        stage(
            lookup(with_sizes, items, "item").select("group", "no", is_small), "entries"
        ),
        "group",
        "no",
        anchor=col("is_small"),
        pairs_if=col("a.no") > col("b.no"),
        by={"no1": col("a.no"), "no2": col("b.no")},
        totals={"small": lit(1)},
    )
    stats = items.select("no", "item", "groups", "large")
    for side in "12":
        pairs = lookup(
            pairs, stats.toDF(*[name + side for name in stats.columns]), f"no{side}"
        )
    overlap = (col("small") + size(array_intersect("large1", "large2"))).alias("common")
    pair_counts = pairs.select("item1", "groups1", "item2", "groups2", overlap)
    return pair_counts.filter(col("common") >= min_count)
