"""Shared corpus column expressions and helpers for selecting documents by key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    split,
    struct,
    to_json,
    xxhash64,
)

from tallyworks.operators.rows import deduplicate_by_key
from tallyworks.session import get_shuffle_partitions

# Words are delimited by these six ASCII whitespace characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum fan-out of one row within a task; further copies are made after a shuffle.
_FAN_OUT = 32


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `conversations` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the document id as a bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def get_document_text() -> Column:
    """Return the document text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array, sent to Spark as one literal. Values must not contain commas."""
    csv_values = ",".join(map(str, values))
    return (split(lit(csv_values), ",") if csv_values else array()).cast(
        f"array<{element_type}>"
    )


def select_documents(
    docs: DataFrame, selection_df: DataFrame, *extra_keys: Column, most_copies: int = 1
) -> DataFrame:
    """Return the selected rows of `docs` with all columns, each repeated `copies` times.

    `selection_df` has one row per join key (`doc_id`, `text_hash` and any `extra_keys`) and a
    `copies` column whose maximum is `most_copies`. The join is null-safe. Rows of `docs` that
    share a key are deduplicated deterministically.
    """
    key_columns = [doc_id(), text_hash(), *extra_keys]
    # A JSON key has the same type on both sides, so the join avoids a second shuffle of the rows.
    keyed_df = docs.select(
        to_json(struct(key_columns)).alias("key"), struct("*").alias("row")
    )
    deduplicated_df = deduplicate_by_key(
        keyed_df, ["key"], [col("row").dropFields("text").cast("string")]
    )
    selection_key = to_json(struct(docs.select(key_columns).columns)).alias("key")
    matched_df = deduplicated_df.join(
        selection_df.select(selection_key, "copies"), "key"
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _split_copy_counts(matched_df, most_copies)
        .select("row", exploded_copies)
        .select("row.*")
    )


def _split_copy_counts(df: DataFrame, most_copies: int) -> DataFrame:
    """Split large `copies` counts into chunks of up to `_FAN_OUT`, repartitioning at each level."""
    if most_copies <= _FAN_OUT:
        return df
    chunk_size = _FAN_OUT
    copies = col("copies").cast("bigint")
    while chunk_size * _FAN_OUT < most_copies:
        chunk_size *= _FAN_OUT
    skewed_df = df.filter(copies > _FAN_OUT).withColumn("first", lit(0))
    while chunk_size > 1:
        offsets = explode(sequence(lit(0), copies - 1, lit(chunk_size)))
        chunks_df = skewed_df.withColumn("offset", offsets).withColumns(
            {
                "first": col("first") + col("offset"),
                "copies": least(lit(chunk_size), copies - col("offset")),
            }
        )
        skewed_df = chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), "key", "first"
        )
        chunk_size //= _FAN_OUT
    return df.filter(copies <= _FAN_OUT).unionByName(skewed_df.drop("first", "offset"))
