"""Word statistics for logs. Lines are split on each space; tabs and punctuation are preserved."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    upper,
    when,
)

from tallyworks.functions.text import pieces

LOG_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")

# The frequent-items sketch's maximum error is this factor * total items / tracked items.
_SKETCH_ERROR_FACTOR = 3.5

# A large log has too many input splits for a single task to merge all of their sketches.
_MERGE_TASKS = 1000


def words(logs_df: DataFrame) -> DataFrame:
    """Explode lines into one row per token, including empty tokens, with a 1-based `word_no`."""
    tokens_df = logs_df.select(
        "line_no", posexplode(pieces(col("line"))).alias("word_no", "word")
    )
    return tokens_df.withColumn("word_no", col("word_no") + 1)


def compute_word_lengths(logs_df: DataFrame) -> DataFrame:
    """Return every word with its length in Unicode code points."""
    return words(logs_df).withColumn("word_length", length("word"))


def extract_words_for_level(logs_df: DataFrame, level: str = "ERROR") -> DataFrame:
    """Extract uppercased words from lines that start with `level`."""
    return words(logs_df.filter(col("line").startswith(level))).withColumn(
        "word", upper("word")
    )


def extract_log_level(line: Column) -> Column:
    """Return the log level that the line starts with, or `OTHER` if none matches."""
    level_matches = [when(line.startswith(level), level) for level in LOG_LEVELS]
    return coalesce(*level_matches, lit("OTHER"))


def count_words_by_level(logs_df: DataFrame) -> DataFrame:
    """Count `occurrences` and containing lines (`line_count`) per log level and uppercased word.

    Sorting each line's words makes duplicates adjacent, so only the first adds to `line_count`.
    This avoids a distinct count, which would shuffle every word of every line.
    """
    tokenized_df = logs_df.select(
        extract_log_level(col("line")).alias("log_level"),
        sort_array(pieces(upper("line"))).alias("words"),
    )
    is_duplicate = col("word").eqNullSafe(get("words", col("index") - 1))
    return (
        tokenized_df.select("*", posexplode_outer("words").alias("index", "word"))
        .filter(col("word") != "")
        .groupBy("log_level", "word")
        .agg(
            count("*").alias("occurrences"), count_if(~is_duplicate).alias("line_count")
        )
    )


def find_frequent_words(
    logs_df: DataFrame,
    level: str = "ERROR",
    min_support: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find words with a relative frequency of at least `min_support` within a log level.

    Uses a single-pass, fixed-memory frequent-items sketch. Counts are off by less than `max_error`
    times the total word count, so words up to `max_error` below `min_support` may also be returned.
    """
    top_k = math.ceil(1 / (min_support - max_error))
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (max_error / 2))
    summary_df = (
        extract_words_for_level(logs_df, level)
        .filter(col("word") != "")
        .withColumn("part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit(level))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS top"
            ),
            F.sum("n").alias("total_words"),
        )
    )
    return summary_df.select(
        inline("top").alias("word", "approx_count"), "total_words"
    ).filter(col("approx_count") >= (min_support - max_error / 2) * col("total_words"))
