"""Store a corpus as a single stream of token ids, with one wavelet matrix per shard.

A shard is one compressed file holding the bit planes, their rank directories, and the ids and
end offsets of its documents. The same file serves both token reads for training and position
and frequency queries, without a separate index. Each shard is a single-row Parquet file, so that
Spark commits it safely on any file system and can read the sizes without the other columns.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    exists,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.batches import distribute_package, slices
from tallyworks.llm.documents import array_literal, doc_id, text_hash, get_document_text
from tallyworks.llm.ragged import Ragged
from tallyworks.llm.tokens.encoder import shared_encoder
from tallyworks.llm.tokens.vocabulary import read_tokenizer
from tallyworks.llm.tokens.wavelet import BitPlane, WaveletMatrix

# A task needs about 20 bytes of memory per token of a shard.
SHARD_TOKENS = 1 << 22

# `part` is the range partition id; `offset` is the shard's token offset within that partition.
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "planes array<binary>, rank_directories array<binary>"
)

_OCCURRENCES_PER_BATCH = 1 << 16


class _Shard(NamedTuple):
    """A deserialized shard, with its start position in the stream and its document boundaries."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def places(self, positions: np.ndarray) -> list:
        """Map shard-local positions to stream positions, document ids and in-document offsets."""
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        offsets_in_doc = positions - self.bounds[doc_indices]
        return [self.start + positions, self.doc_ids.take(doc_indices), offsets_in_doc]


@dataclass(frozen=True)
class TokenShards:
    """Queries the shard files in a folder, processing shards in parallel."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position in the stream, `n_tokens` and `ids`.

        The ids are packed as little-endian unsigned 32-bit integers.
        """

        def unpack_documents(shard: _Shard) -> Iterator[list]:
            ids = Ragged(shard.tokens.values().astype("<u4"), shard.bounds)
            yield [
                shard.doc_ids,
                shard.start + ids.bounds[:-1],
                ids.lengths(),
                ids.to_binary(),
            ]

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _query_shards(self._shards(), unpack_documents, schema, regroup=slices)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `doc_id`, in-document offset (`place`) and `token_id` at each `position`.

        Positions outside the stream are ignored.
        """
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> Iterator[list]:
            low, high = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.tokens.length]
            )
            local_positions = unique_positions[low:high] - shard.start
            yield [*shard.places(local_positions), shard.tokens.access(local_positions)]

        def is_in_shard(position: Column) -> Column:
            return (position - col("start")).between(0, col("n_tokens") - 1)

        # Filter on literal shard keys (at most one shard per position) so that the scan can skip
        # the bit planes of all other shards.
        matching_df = self._shards().where(
            exists(array_literal(unique_positions, "bigint"), is_in_shard)
        )
        shard_keys = matching_df.select("part", "offset").toArrow().to_pydict()
        pruned_df = matching_df.where(
            col("part").isin(shard_keys["part"])
            & col("offset").isin(shard_keys["offset"])
        )
        return _query_shards(
            pruned_df,
            look_up_tokens,
            "position bigint, doc_id bigint, place bigint, token_id bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`. Returns no rows if there are no shards."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: _Shard) -> Iterator[list]:
            yield [
                unique_ids,
                [shard.tokens.count(token_id) for token_id in unique_ids],
            ]

        per_shard_df = _query_shards(
            self._shards(), count_occurrences, "token_id bigint, occurrences bigint"
        )
        return per_shard_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each occurrence's stream `position`, `doc_id` and in-document offset (`place`)."""

        def locate_occurrences(shard: _Shard) -> Iterator[list]:
            count = shard.tokens.count(token_id)
            for batch_start in range(0, count, _OCCURRENCES_PER_BATCH):
                ranks = np.arange(
                    batch_start, min(batch_start + _OCCURRENCES_PER_BATCH, count)
                )
                yield shard.places(shard.tokens.locate(token_id, ranks))

        return _query_shards(
            self._shards(),
            locate_occurrences,
            "position bigint, doc_id bigint, place bigint",
        )

    def _shards(self) -> DataFrame:
        """Read the shards and add their `start` positions. There is one `part` per writer task."""
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(self.folder)
        part_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_starts_df = broadcast(
            part_sizes_df.select("part", part_start.alias("start"))
        )
        return shards_df.join(part_starts_df, "part").withColumn(
            "start", col("start") + col("offset")
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize all texts, append `eos_id` to each, and write to a new folder in `doc_id` order.

    A null or empty text yields only the EOS id. Null document ids sort last, and rows with
    duplicate ids are all stored, ordered by text hash. A shard ends with the document that
    brings it to `shard_tokens`, so no document is split.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_file)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, token_arrays in _pack_shards(
            _encode(batches, tokenizer, eos_id), shard_tokens
        ):
            matrix = WaveletMatrix.build(np.concatenate(token_arrays))
            shard = {
                "part": partition_id,
                "offset": offset,
                "n_tokens": matrix.length,
                "doc_ids": doc_ids,
                "doc_ends": np.cumsum([len(tokens) for tokens in token_arrays]),
                "planes": [plane.blocks.tobytes() for plane in matrix.planes],
                "rank_directories": [
                    plane.ones_before.tobytes() for plane in matrix.planes
                ],
            }
            yield pa.RecordBatch.from_pylist([shard], arrow_schema)
            offset += matrix.length

    # Break ties by input partition id, so that even duplicate rows are spread across tasks.
    input_partition = spark_partition_id().alias("origin")
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned_df = docs.select(
        doc_id(), text_hash(), input_partition, "text"
    ).repartitionByRange(*sort_keys)
    texts_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", get_document_text()
    )
    distribute_package(spark)
    writer = texts_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        folder, compression="zstd"
    )
    return TokenShards(spark, folder)


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: bytes, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and its token ids, downcast to the smallest dtype that fits."""
    for batch in slices(batches):
        ids, bounds = shared_encoder(tokenizer)(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        split_indices = (bounds + np.arange(len(bounds)))[1:-1]
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(downcast_ids, split_indices)
        )


def _pack_shards(
    documents: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    doc_ids, token_arrays, n_tokens = [], [], 0
    for document_id, tokens in documents:
        doc_ids.append(document_id)
        token_arrays.append(tokens)
        n_tokens += len(tokens)
        if n_tokens >= shard_tokens:
            yield doc_ids, token_arrays
            doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, token_arrays


def _query_shards(
    shards_df: DataFrame,
    query_fn: Callable[[_Shard], Iterator[list]],
    schema: str,
    regroup: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply `query_fn` to each shard and return the columns it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in query_fn(_deserialize_shard(row)):
                    yield pa.record_batch(
                        list(map(pa.array, columns, arrow_schema.types)), arrow_schema
                    )

    distribute_package(shards_df.sparkSession)
    return shards_df.mapInArrow(lambda batches: regroup(run_query(batches)), schema)


def _deserialize_shard(row: pa.StructScalar) -> _Shard:
    planes = [
        BitPlane(bits.as_buffer(), directory.as_buffer())
        for bits, directory in zip(row["planes"].values, row["rank_directories"].values)
    ]
    bounds = np.append(0, row["doc_ends"].values.to_numpy())
    matrix = WaveletMatrix(row["n_tokens"].as_py(), planes)
    return _Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
