"""Near-duplicate detection with SimHash.

Texts that share most of their shingles get fingerprints with a small Hamming distance.
The texts are read once. All later steps work on 8 bytes per document, and the similarity
search processes each distinct fingerprint once, however many documents share it.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import derive_columns
from tallyworks.llm.dedup.grid import find_near_duplicate_links
from tallyworks.llm.documents import (
    doc_id,
    select_documents,
    text_hash,
    get_document_text,
)
from tallyworks.operators.graph import components
from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import drop_staged, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within `max_distance` bits.

    Returns each row's `doc_id`, its `fingerprint` in hex, the smallest id in its group as
    `component_id`, a `kept` flag marking that document, and its `text_hash`. Texts without
    words have fingerprint zero, which is linked like any other. Among rows sharing an id, the
    lowest text hash is kept, and identical rows get the same result.
    """
    fingerprints_df = stage(compute_fingerprints(docs, shingle_words), "fingerprints")
    priority = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(priority).alias("claim")),
        "distinct",
    )
    edges_df = stage(find_near_duplicate_links(distinct_df, max_distance), "links")
    components_df = stage(
        distinct_df.join(
            components(edges_df).toDF("fingerprint", "component"), "fingerprint"
        ),
        "linked",
    )
    drop_staged(edges_df)
    representatives_df = components_df.groupBy("component").agg(
        F.min("claim").alias("winner")
    )
    assignments_df = lookup(components_df, representatives_df, "component").select(
        "fingerprint", "winner"
    )
    groups_df = distinct_df.join(assignments_df, "fingerprint", "left").select(
        "fingerprint", coalesce("winner", "claim").alias("winner")
    )
    return lookup(fingerprints_df, groups_df, "fingerprint").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("winner.doc_id").alias("component_id"),
        (priority == col("winner")).alias("kept"),
        "text_hash",
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row of `docs` with the smallest id in each `group_near_duplicates` group."""
    representatives_df = group_near_duplicates(
        docs, shingle_words, max_distance
    ).filter("kept")
    selection_df = representatives_df.select(
        "doc_id", "text_hash", lit(1).alias("copies")
    ).distinct()
    return select_documents(docs, selection_df)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and 64-bit SimHash `fingerprint`.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of more than half of
    the shingles, including duplicates. A text shorter than a shingle counts as one shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        bits = [
            _compute_simhash_bits(text, shingle_words) for text in texts.to_pylist()
        ]
        return [np.packbits(bits, bitorder="little").view("<i8")]

    text = get_document_text().cast("binary")
    return derive_columns(
        docs, [doc_id(), text_hash()], text, fingerprint_batch, "fingerprint bigint"
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    # A histogram of byte values is eight times less work than counting individual bits.
    bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.int16
    )
    bit_counts = (
        np.bincount(bins.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return 2 * bit_counts.ravel() > len(hashes)
