"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent, and each is compared in full with the previous one. Hashes only affect
partitioning, so a collision cannot merge two different texts.

A boundary may fall within a duplicate group, which avoids skew by spreading large groups over
many ranges. Split groups are merged afterwards, again by comparing their texts.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    lag,
    length,
    lit,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyworks.llm.documents import (
    WHITESPACE,
    array_literal,
    doc_id,
    select_documents,
    text_hash,
    get_document_text,
)
from tallyworks.operators.rows import add_columns_with_pushdown_barrier
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage

_SAMPLES_PER_RANGE = 40

# A range boundary is a text prefix of this many bytes plus hashes, so its size is bounded.
_RANGE_BOUNDARY_BYTES = 24


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal after removing all whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. If rows
    are identical, only one is kept. Null, empty and blank texts form one group. Returns each
    row's `doc_id`, the retained row's id as `keep_id`, the `group_size`, a `kept` flag, the
    `text_sha256` of its normalised text, and its `text_hash`.
    """
    num_ranges = get_shuffle_partitions(docs.sparkSession)
    ranged_df = _assign_ranges(
        _normalise(docs), _sample_range_boundaries(docs, num_ranges)
    )
    runs_df = stage(
        _find_duplicate_runs(ranged_df.repartitionById(num_ranges, "range_no")), "runs"
    )
    # Each boundary splits at most one group, so the broadcast table has up to two rows per range.
    merged_df = runs_df.join(
        broadcast(_merge_boundary_runs(runs_df)), ["range_no", "run"], "left"
    )
    is_best_run = coalesce("best.range_no", "range_no") == col("range_no")
    return merged_df.select(
        "doc_id",
        coalesce("best.claim", "run_claim").getField("doc_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("leads") & is_best_run).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `group_exact_duplicates` marks as `kept`."""
    return select_documents(
        docs, group_exact_duplicates(docs).filter("kept").withColumn("copies", lit(1))
    )


def _normalise(docs: DataFrame) -> DataFrame:
    """Compute the normalised `content`, priority (`claim`, lowest wins) and partitioning keys."""
    content = get_document_text()
    for character in WHITESPACE:
        content = replace(content, lit(character))
    priority = struct(
        (-length(get_document_text())).alias("shortness"),
        doc_id().isNull().alias("no_id"),
        doc_id(),
    )
    normalised_df = docs.select(
        priority.alias("claim"), text_hash(), content.cast("binary").alias("content")
    )
    key_prefix = concat_ws(
        " ",
        F.hex(substring("content", 1, _RANGE_BOUNDARY_BYTES)),
        F.hex(xxhash64("content")),
    )
    # The input partition id breaks ties, so boundaries can fall even between identical rows.
    salt = F.hex(xxhash64("claim", "text_hash", spark_partition_id()))
    return normalised_df.withColumn("stem", key_prefix).withColumn(
        "key", concat_ws(" ", "stem", salt)
    )


def _sample_range_boundaries(docs: DataFrame, num_ranges: int) -> list[str]:
    """Sample boundaries that balance rows and bytes across ranges. They do not affect results."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1))
    sample_df = _normalise(docs.sample(fraction, seed=0))
    sample = sorted(sample_df.select("key", length("content")).collect())
    if not sample:
        return []
    mean_size = sum(size for _, size in sample) / len(sample) + 1
    cumulative_weights = list(accumulate(size + mean_size for _, size in sample))
    indices = [
        bisect_left(cumulative_weights, cumulative_weights[-1] * i / num_ranges)
        for i in range(1, num_ranges)
    ]
    return sorted({sample[index].key for index in indices})


def _assign_ranges(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign `range_no` by binary search, and flag groups that may span a boundary as `cut`."""
    boundary_array = array_literal(boundaries, "string")
    steps = array_literal(
        (1 << n for n in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= col("key"), index + step
        ).otherwise(index)

    range_no = aggregate(steps, lit(0), advance)
    lower_bound, upper_bound = (
        get(boundary_array, col("range_no") + offset) for offset in (-1, 0)
    )
    is_on_boundary = lower_bound.startswith(col("stem")) | upper_bound.startswith(
        col("stem")
    )
    ranged_df = add_columns_with_pushdown_barrier(df, ["key"]).withColumn(
        "range_no", range_no
    )
    return ranged_df.select(
        "range_no", "content", "claim", "text_hash", is_on_boundary.alias("cut")
    )


def _find_duplicate_runs(ranged_df: DataFrame) -> DataFrame:
    """Sort each range and assign rows to a `run` of equal texts. `leads` flags its first row."""
    content_window = Window.partitionBy("range_no").orderBy(
        "content", "claim", "text_hash"
    )
    flagged_df = ranged_df.withColumns(
        {
            "row_no": row_number().over(content_window),
            "leads": ~col("content").eqNullSafe(lag("content").over(content_window)),
        }
    )
    is_run_start = col("leads")
    pruned_df = flagged_df.withColumns(
        {
            "text_sha256": when(is_run_start, sha2("content", 256)),
            "content": when(is_run_start & col("cut"), col("content")),
        }
    )
    cumulative_window = Window.partitionBy("range_no").orderBy("row_no")
    run_window = Window.partitionBy("range_no", "run")
    return pruned_df.withColumn(
        "run", F.max(when(is_run_start, col("row_no"))).over(cumulative_window)
    ).select(
        "range_no",
        "run",
        "claim.doc_id",
        "text_hash",
        "leads",
        col("content").alias("cut_content"),
        F.min("claim").over(run_window).alias("run_claim"),
        count("*").over(run_window).alias("run_size"),
        F.max("text_sha256").over(run_window).alias("text_sha256"),
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Compute the `best` representative and `group_size` for runs a boundary may have split."""
    representative = struct(col("run_claim").alias("claim"), "text_hash", "range_no")
    groups_df = (
        runs_df.dropna(subset="cut_content")
        .groupBy("cut_content")
        .agg(
            F.min(representative).alias("best"),
            F.sum("run_size").alias("group_size"),
            collect_list(struct("range_no", "run")).alias("runs"),
        )
    )
    return groups_df.select(inline("runs"), "best", "group_size")
