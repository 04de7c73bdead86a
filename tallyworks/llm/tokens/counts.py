"""Exact token counts computed from independently processed chunks of text.

Texts are split at fixed byte offsets, even within a word or a character. Each chunk is reduced
to a state map: the tokenizer transducer's token count and exit state for any entry state.
State maps compose associatively, so a prefix scan over a text's maps gives the count at the end
of every chunk. No token ids are materialized, and a very large text is spread across many tasks.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    length,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tallyworks.llm.batches import derive_columns
from tallyworks.llm.documents import doc_id, get_document_text
from tallyworks.llm.ragged import Ragged
from tallyworks.llm.tokens.transducer import (
    TransducerState,
    Transducer,
    validate_tokenizer,
)
from tallyworks.llm.tokens.vocabulary import SegmentCache, read_tokenizer

T = TypeVar("T")

CHUNK_BYTES = 1 << 14

_TEXT_KEY_COLUMNS = ("doc_id", "text_hash", "n_bytes", "origin")
_RUNNING_TOKENS_SCHEMA = "running_tokens array<bigint>"
_STATE_MAP_SCHEMA = (
    "map struct<head: binary, emitted: bigint, "
    "exit: struct<partial: binary, word: int, held: string, unsettled: string>>"
)


class StateMap(NamedTuple):
    """The effect of a chunk on the transducer, for any entry state.

    The entry state only affects `head`, the bytes before the transducer's first reset point.
    After that point, the token count (`emitted`) and `exit` state are the same for all entry
    states. If there is no reset point, `head` is the whole chunk and `exit` is None.
    """

    head: bytes
    emitted: int = 0
    exit: TransducerState | None = None


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using a byte-level BPE tokenizer.

    `running_tokens` holds the cumulative count of complete tokens at the end of each chunk, which
    shows where a token budget runs out. A special token in the text counts as one token, and none
    are added. A null or empty text has 0 tokens. Duplicate rows are preserved.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    validate_tokenizer(tokenizer)
    texts_df = docs.select(doc_id(), get_document_text().cast("binary").alias("bytes"))
    texts_df = texts_df.withColumn("n_bytes", length("bytes").cast("bigint"))
    is_single_chunk = col("n_bytes") <= chunk_bytes
    counts_df = _scan_single_chunk_texts(
        texts_df.filter(is_single_chunk), tokenizer
    ).union(
        _scan_multi_chunk_texts(
            texts_df.filter(~is_single_chunk), tokenizer, chunk_bytes
        )
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def _scan_single_chunk_texts(texts_df: DataFrame, tokenizer: bytes) -> DataFrame:
    """Count tokens in single-chunk texts. Each has one state map, so no shuffle is needed."""

    def scan(chunks: pa.Array) -> list[list[list[int]]]:
        counter = _get_cached_counter(tokenizer)
        return [
            [
                counter.running_counts([state_map])
                for state_map in counter.state_maps(chunks)
            ]
        ]

    return derive_columns(
        texts_df, ["doc_id", "n_bytes"], col("bytes"), scan, _RUNNING_TOKENS_SCHEMA
    )


def _scan_multi_chunk_texts(
    texts_df: DataFrame, tokenizer: bytes, chunk_bytes: int
) -> DataFrame:
    """Repartition the chunks across all tasks, then group the state maps by text and scan them."""
    state_maps_df = derive_columns(
        _split_into_chunks(texts_df, chunk_bytes).repartition(
            *_TEXT_KEY_COLUMNS, "chunk_no"
        ),
        [*_TEXT_KEY_COLUMNS, "chunk_no"],
        col("chunk"),
        lambda chunks: [_get_cached_counter(tokenizer).state_maps(chunks)],
        _STATE_MAP_SCHEMA,
    )
    # Deduplicate first, so that each list holds the state maps of only one copy of a text.
    per_text_df = (
        state_maps_df.groupBy(*state_maps_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*_TEXT_KEY_COLUMNS, "copies")
        .agg(sort_array(collect_list(struct("chunk_no", "map"))).alias("chunks"))
    )
    counts_df = derive_columns(
        per_text_df,
        ["doc_id", "n_bytes", "copies"],
        col("chunks.map"),
        lambda map_lists: [
            list(
                map(
                    _get_cached_counter(tokenizer).running_counts,
                    _deserialize_state_maps(map_lists),
                )
            )
        ],
        _RUNNING_TOKENS_SCHEMA,
    )
    exploded_df = counts_df.select("*", explode(sequence(lit(1), "copies")))
    return exploded_df.select("doc_id", "n_bytes", "running_tokens")


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each text into numbered chunks.

    The text key includes the input partition id, so a task never deduplicates and restores
    more copies of a text than a single task has read.
    """
    keyed_df = texts_df.withColumns(
        {"text_hash": xxhash64("bytes"), "origin": spark_partition_id()}
    )
    last_chunk_no = floor((col("n_bytes") - 1) / chunk_bytes).cast("int")
    numbered_df = keyed_df.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    )
    chunk = substring("bytes", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return numbered_df.select(*_TEXT_KEY_COLUMNS, "chunk_no", chunk.alias("chunk"))


def _deserialize_state_maps(map_lists: pa.Array) -> list[list[StateMap]]:
    def parse_state_map(fields: dict) -> StateMap:
        state = fields["exit"] and TransducerState(**fields["exit"])
        return StateMap(fields["head"], fields["emitted"], state)

    return [list(map(parse_state_map, maps)) for maps in map_lists.to_pylist()]


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan with a log-depth tree (Ladner and Fischer, 1980)."""
    prefixes = list(items)
    if len(items) > 1:
        prefixes[1::2] = prefix_scan(
            list(map(combine, items[::2], items[1::2])), combine
        )
        prefixes[2::2] = map(combine, prefixes[1::2], items[2::2])
    return prefixes


class ChunkCounter:
    """Builds and composes state maps for one tokenizer."""

    def __init__(self, tokenizer: bytes):
        self._machine = Transducer(tokenizer)
        count_from_start = partial(self._machine.finish, TransducerState())
        self._count_stretches = SegmentCache(partial(map, count_from_start), pa.int64())

    def state_maps(self, chunks: pa.Array) -> list[StateMap]:
        """Return each chunk's state map, caching the counts of segments between reset points."""
        text = Ragged.of(chunks)
        segments, bounds = text.split(self._machine.resets(text.values))
        is_inner = np.ones(len(segments) + 1, bool)
        is_inner[bounds] = is_inner[bounds - 1] = False
        inner_indices = np.flatnonzero(is_inner)
        counts = np.zeros(len(segments), np.int64)
        counts[inner_indices] = self._count_stretches(
            segments.take(inner_indices)
        ).to_numpy()

        maps = []
        for (start, end), emitted in zip(
            pairwise(bounds), Ragged(counts, bounds).reduce()
        ):
            head = segments[start].as_py() if end > start else b""
            if end - start < 2:
                maps.append(StateMap(head))
            else:
                state, tail_count = self._machine.run(
                    TransducerState(), segments[end - 1].as_py()
                )
                maps.append(StateMap(head, int(emitted) + tail_count, state))
        return maps

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        if second.exit is None:
            state, boundary_count = self._machine.run(first.exit, second.head)
        else:
            state = second.exit
            boundary_count = self._machine.finish(first.exit, second.head)
        return StateMap(
            first.head, first.emitted + boundary_count + second.emitted, state
        )

    def running_counts(self, maps: Sequence[StateMap]) -> list[int]:
        """Return the cumulative token count after each chunk of a text; the last is the total."""
        _, *prefixes = prefix_scan(
            [StateMap(b"", 0, TransducerState()), *maps], self.compose
        )
        counts = [prefix.emitted for prefix in prefixes]
        counts[-1] += self._machine.finish(prefixes[-1].exit)
        return counts


@lru_cache(maxsize=1)
def _get_cached_counter(tokenizer: bytes) -> ChunkCounter:
    """Return a counter cached per Python worker, so that tasks share its compiled transitions."""
    return ChunkCounter(tokenizer)
