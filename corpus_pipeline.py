"""Corpus preparation pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the `documents`
schema. The first stage drops null and empty texts, and the second deduplicates identical rows.
Rows with a null or duplicate id, or a null source, are treated as regular documents, and empty
input produces empty output. After mixing, a row can appear twice.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import mixing
from tallyworks.llm.dedup import exact, simhash
from tallyworks.llm.documents import read_corpus_table
from tallyworks.llm.quality import weak_labels
from tallyworks.llm.queries import PIECE_MODEL, MIXTURE_CONFIG
from tallyworks.llm.tokens import pieces
from tallyworks.sources.workspace import stage


def drop_junk(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their weak labels."""
    scorer, _ = weak_labels.train_without_labels(docs_df)
    return weak_labels.filter_by_quality(docs_df, scorer)


def drop_exact_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact.remove_exact_duplicates(docs_df)


def drop_near_copies(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each cluster."""
    return simhash.remove_near_duplicates(docs_df, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight."""
    return mixing.mix_documents(docs_df, MIXTURE_CONFIG)


def encode_pieces(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, their byte spans and the decoded text."""
    return pieces.encode_and_decode(docs_df, PIECE_MODEL)


STAGES = [
    ("quality_classifier", drop_junk),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, writing each result to the shared folder."""
    docs_df = read_corpus_table(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs_df = stage(apply_stage(spark, docs_df, sf_dir), name)
    return docs_df
