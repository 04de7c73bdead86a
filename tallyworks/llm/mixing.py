"""Mix sources to target weights, so that every shard has the same source proportions.

Each source's documents are shuffled with a seed and concatenated into a circular sequence of
words (a ring), which is read in fixed-size blocks. Blocks are allocated to sources with the
Sainte-Lague method. No source's allocation shrinks as the total grows (house monotonicity), so
a shard's integer quotas are the difference of two cumulative allocations, and each task can
compute its shards independently. A source fills its quotas with consecutive blocks from a
seeded start block. Documents are therefore truncated only at the ends of that range, and none
is repeated until all others have been sampled.

Only word counts and ids are shuffled. In this module, tokens are words.
"""

import math
import random
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallyworks.llm.batches import distribute_package
from tallyworks.llm.documents import (
    WORD_PATTERN,
    doc_id,
    select_documents,
    text_hash,
    get_document_text,
)
from tallyworks.operators.joins import lookup
from tallyworks.operators.windows import HOT_KEY_THRESHOLD, compute_running_aggregates
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import stage, stage_with_metrics

# Maximum number of sources in a corpus, because the source table is held in memory and broadcast.
MOST_SOURCES = 500_000

# Documents are joined to shards on segments of at most this many blocks, to avoid join skew.
_MAX_SEGMENT_BLOCKS = 256

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    `weights` is either a mapping from source to weight (missing sources get 0), or a callable
    that builds one from the list of sources, sorted by code point with null last. The mixture
    has `scale` times the corpus word count, and samples each word at most `max_repeats` times.
    """

    weights: Weights | Callable[[list[Source]], Weights]
    scale: float = 1.0
    max_repeats: int = 2
    block_words: int = 32
    shard_blocks: int = 1 << 16
    seed: int = 0


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a mixture.

    `rings` holds each document's word `offset` within its source, `sources` holds each source's
    target and block count, and `quotas` holds the number of `blocks` per `shard` and `source_no`.
    """

    recipe: MixtureConfig
    rings: DataFrame
    sources: DataFrame
    quotas: DataFrame

    def placements(self) -> DataFrame:
        """Return the spans assigned to each `shard`: `doc_id`, `first_word` and length in `words`."""
        placements_df = self._placed().filter("words > 0")
        return placements_df.select(
            "shard", "source", "doc_id", "text_hash", "first_word", "words"
        )

    def per_document(self) -> DataFrame:
        """Return each row's `size`, `source_size`, `target` and words `taken`, including repeats."""
        doc_columns = ("doc_id", "size", "source_size", "target")
        grouped = self._placed().groupBy(
            "source", "text_hash", "bucket", "row_no", *doc_columns
        )
        sampled_df = grouped.agg(F.sum(zeroifnull("words")).alias("taken"))
        return sampled_df.select(*doc_columns, "taken", "source", "text_hash")

    def _placed(self) -> DataFrame:
        """Left-join each row of `rings` to the shard quotas that it overlaps.

        Documents and quotas are both ranges of a source's output. Splitting that output into
        segments no longer than a quota turns the range join into an equi-join.
        """
        sources_df = broadcast(self.sources)
        block_words = self.recipe.block_words
        quotas_df = self.quotas.join(sources_df, "source_no").withColumns(
            {
                "start": col("first_block") * block_words,
                "end": (col("first_block") + col("blocks")) * block_words,
            }
        )
        quotas_df = _split_spans_by_segment(quotas_df).selectExpr(
            "source_no", "stretch", "shard", "start AS quota_start", "end AS quota_end"
        )
        epochs = explode(sequence(lit(0), lit(self.recipe.max_repeats)))
        doc_start = col("lap") * col("source_size") + col("offset") - col("ring_start")
        overlaps_output = (col("end") > 0) & (col("start") < col("delivered"))
        spans_df = (
            self.rings.join(sources_df, "source_no")
            .withColumn("lap", epochs)
            .withColumns(
                {
                    "origin": doc_start,
                    "start": doc_start,
                    "end": doc_start + col("size"),
                }
            )
            .filter(overlaps_output | (col("lap") == 0))
        )
        start = greatest("start", "quota_start")
        end = least("end", "quota_end")
        return lookup(
            _split_spans_by_segment(spans_df),
            quotas_df,
            ["stretch", "source_no"],
            "left",
        ).withColumns(
            {
                "first_word": start - col("origin"),
                "words": when(col("shard").isNotNull() & (end > start), end - start),
            }
        )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, hot_rows: int = HOT_KEY_THRESHOLD
) -> MixturePlan:
    """Plan a mixture of all documents by `source`, treating null as a regular source.

    Each source's target is proportional to its weight and capped at `max_repeats` times its
    size, with the excess redistributed to the other sources. Targets are met to within about one
    block. Texts without words are never sampled, and duplicate rows are counted separately. The
    plan depends only on the rows and the config, not on partitioning.
    """
    spark = docs.sparkSession
    word_count = (
        regexp_count(get_document_text(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes_df = stage(docs.select(doc_id(), text_hash(), _source(), word_count), "sizes")
    source_sizes = (
        sizes_df.groupBy("source").agg(F.sum("size")).limit(MOST_SOURCES + 1).collect()
    )
    if len(source_sizes) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    source_table = _allocate_source_blocks(dict(source_sizes), config)
    sources_df = spark.createDataFrame(source_table)
    source_ids_df = broadcast(
        sources_df.select(col("source").alias("name"), "source_no")
    )
    indexed_df = sizes_df.join(
        source_ids_df, col("source").eqNullSafe(col("name"))
    ).drop("source", "name")
    offsets_df = _assign_word_offsets(indexed_df, config.seed, hot_rows)
    return MixturePlan(
        config,
        offsets_df,
        sources_df,
        _compute_shard_quotas(spark, source_table, config),
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample `docs` according to the mixture, rounding partial samples to whole documents.

    Rows with the same id, text and source are duplicates, and one row represents them all.
    Replication is spread across all tasks, regardless of the number of copies.
    """
    sampled_df = plan_mixture(docs, config).per_document().filter("taken > 0")
    copies = F.sum(F.round(col("taken") / col("size")).cast("bigint")).alias("copies")
    copy_counts_df = sampled_df.groupBy("doc_id", "text_hash", "source").agg(copies)
    copy_counts_df, metrics = stage_with_metrics(
        copy_counts_df, "wanted", most=F.max("copies")
    )
    return select_documents(
        docs, copy_counts_df, _source(), most_copies=metrics["most"] or 0
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _allocate_source_blocks(
    sizes: Mapping[Source, int], config: MixtureConfig
) -> pa.Table:
    """Compute each source's `target`, allocated block count and start offset in its ring."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = config.weights(names) if callable(config.weights) else config.weights
    if min(weights.values(), default=0) < 0 or config.scale < 0:
        raise ValueError("weights and scale cannot be negative")
    word_counts = np.array([sizes[name] for name in names], np.int64)
    shares = allocate_capped_shares(
        Fraction(config.scale) * sum(sizes.values()),
        [Fraction(weights.get(name, 0)) for name in names],
        [Fraction(config.max_repeats * sizes[name]) for name in names],
    )
    targets = np.array(shares, float)
    block_words = config.block_words
    max_blocks = np.array(
        [math.ceil(share / block_words) for share in shares], np.int64
    )
    blocks = allocate_sainte_lague(
        targets, math.ceil(sum(shares) / block_words), max_blocks
    )
    num_shards = max(1, math.ceil(blocks.sum() / config.shard_blocks))
    start_blocks = [
        random.Random(f"{config.seed} {name!r}").randrange(
            sizes[name] // block_words or 1
        )
        for name in names
    ]
    return pa.table(
        {
            "source_no": np.arange(len(names)),
            "source": pa.array(names, pa.string()),
            "source_size": word_counts,
            "target": targets,
            "source_blocks": blocks,
            "ring_start": np.array(start_blocks, np.int64) * block_words,
            "delivered": np.minimum(
                blocks * block_words, config.max_repeats * word_counts
            ),
            "stretch_words": (blocks // num_shards + 1).clip(max=_MAX_SEGMENT_BLOCKS)
            * block_words,
        }
    )


def _compute_shard_quotas(
    spark: SparkSession, source_table: pa.Table, config: MixtureConfig
) -> DataFrame:
    """Compute `blocks` per `shard` and `source_no`, and the `first_block` index in the source."""
    targets = source_table["target"].to_numpy()
    source_blocks = source_table["source_blocks"].to_numpy()
    total_blocks = int(source_blocks.sum())
    shard_blocks = config.shard_blocks

    def allocate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets = allocate_sainte_lague(
                targets, shard * shard_blocks, source_blocks
            )
            blocks = (
                allocate_sainte_lague(
                    targets,
                    min((shard + 1) * shard_blocks, total_blocks),
                    source_blocks,
                )
                - offsets
            )
            (source_ids,) = blocks.nonzero()
            columns = [
                np.full(len(source_ids), shard),
                source_ids,
                offsets[source_ids],
                blocks[source_ids],
            ]
            yield pa.record_batch(
                columns, ["shard", "source_no", "first_block", "blocks"]
            )

    distribute_package(spark)
    shards_df = spark.range(math.ceil(total_blocks / shard_blocks))
    return shards_df.mapInArrow(
        allocate_quotas, "shard long, source_no long, first_block long, blocks long"
    )


def _assign_word_offsets(df: DataFrame, seed: int, hot_rows: int) -> DataFrame:
    """Add `offset`: the number of words preceding each row in its source, in seeded random order.

    Rows are bucketed by source and the leading bits of the sort key. Cumulative sums are computed
    within buckets and then over bucket totals, so even the largest source is spread across all
    tasks. Buckets skewed by duplicate rows are split further.
    """
    bucket_bits = (16 * get_shuffle_partitions(df.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id", "text_hash")
    bucket = shiftleft("source_no", bucket_bits) + shiftright(
        sort_key, 64 - bucket_bits
    )
    df = df.withColumns(
        {
            "lot": sort_key,
            "bucket": bucket,
            "so_far": col("size"),
            "row_no": lit(1).cast("bigint"),
        }
    )
    bucket_sizes_df = df.groupBy("source_no", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("bucket")
    ) - col("size")
    bucket_offsets_df = bucket_sizes_df.select("bucket", bucket_offset.alias("offset"))
    aggregates = {"so_far": F.sum, "row_no": F.sum}
    cumulative_df = compute_running_aggregates(
        df, "bucket", ["lot", "doc_id", "text_hash"], aggregates, hot_rows
    )
    offset = col("offset") + col("so_far") - col("size")
    return (
        cumulative_df.join(bucket_offsets_df, "bucket")
        .withColumn("offset", offset)
        .drop("so_far")
    )


def _split_spans_by_segment(spans_df: DataFrame) -> DataFrame:
    """Split each [`start`, `end`) span at segment boundaries and clip it to the source's output.

    A span outside the output range is kept as a single row with no words.
    """
    first_segment = expr("start div stretch_words")
    last_segment = greatest(
        first_segment, expr("(least(end, delivered) - 1) div stretch_words")
    )
    segment_start = col("stretch") * col("stretch_words")
    return spans_df.withColumn(
        "stretch", explode(sequence(first_segment, last_segment))
    ).withColumns(
        {
            "start": greatest("start", segment_start, lit(0)),
            "end": least("end", segment_start + col("stretch_words"), "delivered"),
        }
    )
