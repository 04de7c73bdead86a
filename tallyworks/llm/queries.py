"""Queries that run the corpus operators on a data directory's tables with production settings."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, element_at, sha2, size

from tallyworks.llm import mixing
from tallyworks.llm.dedup import exact, simhash
from tallyworks.llm.documents import read_corpus_table
from tallyworks.llm.quality import rules, weak_labels
from tallyworks.llm.tokens import counts, pieces, shards
from tallyworks.sources.workspace import new_temp_path

# Tokenizer files, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
SHARD_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "byte_bpe_50k.json"

SHARD_END_ID = 2
TOKEN_LIMIT = 512
MIXTURE_CONFIG = mixing.MixtureConfig(
    lambda sources: dict(zip(sources, cycle((5, 2, 1)))), 1.5, max_repeats=2
)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the bytes spanned."""
    return pieces.encode_and_decode(
        read_corpus_table(spark, data_dir), PIECE_MODEL
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("ends", -1) - element_at("starts", 1)).alias("spanned_bytes"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result, using a model trained on the `labels` table."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return rules.apply_rules(docs, rules.train_on_labels(docs, labels))


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to shards, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = new_temp_path(spark, "token-shards")
    tokenized_df = shards.write_shards(
        docs, output_dir, SHARD_TOKENIZER, SHARD_END_ID
    ).documents()
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def weak_label_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from weak supervision on the corpus."""
    docs = read_corpus_table(spark, data_dir)
    scorer, _ = weak_labels.train_without_labels(docs)
    return weak_labels.classify(docs, scorer)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which one is kept."""
    return exact.group_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the mixture samples from each document."""
    plan = mixing.plan_mixture(read_corpus_table(spark, data_dir), MIXTURE_CONFIG)
    return plan.per_document().drop("text_hash")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    return counts.count_tokens(
        read_corpus_table(spark, data_dir), COUNT_TOKENIZER
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
