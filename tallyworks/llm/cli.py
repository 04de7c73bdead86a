"""CLI for the corpus jobs. Run `python -m tallyworks.llm --help` to list the commands."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cli import options, run_command
from tallyworks.llm import chats, mixing, queries
from tallyworks.llm.credentials import candidates, features, scan
from tallyworks.llm.dedup import exact, simhash
from tallyworks.llm.quality import rules, weak_labels
from tallyworks.llm.quality.linear import MAX_TRAINING_ROWS, LinearScorer
from tallyworks.llm.tokens import counts, pieces, shards


def train_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a quality model on labels or heuristics, save it, and classify the documents."""
    docs = spark.read.parquet(args.input)
    if args.labels:
        scorer = rules.train_on_labels(
            docs, spark.read.parquet(args.labels), args.training_rows
        )
    else:
        scorer, _ = weak_labels.train_without_labels(
            docs, training_rows=args.training_rows
        )
    scorer.save(spark, args.model)
    return weak_labels.classify(docs, scorer)


def quality_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute quality metrics per document and apply fixed thresholds and a saved model."""
    return rules.apply_rules(
        spark.read.parquet(args.input), LinearScorer.load(spark, args.model)
    )


def drop_junk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter out low-quality documents using a saved quality model."""
    scorer = LinearScorer.load(spark, args.model)
    return weak_labels.filter_by_quality(spark.read.parquet(args.input), scorer)


def drop_exact_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact duplicate documents, ignoring whitespace."""
    return exact.remove_exact_duplicates(spark.read.parquet(args.input))


def drop_near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove near-duplicate documents using SimHash fingerprints."""
    docs = spark.read.parquet(args.input)
    return simhash.remove_near_duplicates(docs, args.shingle_words, args.max_distance)


def list_candidates(spark: SparkSession, args: Namespace) -> DataFrame:
    """List candidate secrets for a reviewer to label with `is_secret`."""
    return candidates.find_candidates(spark.read.parquet(args.input), args.path_column)


def scan_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a classifier on labelled findings and scan all documents for secrets."""
    docs = spark.read.parquet(args.input)
    model = scan.train_on_findings(
        spark.read.parquet(args.findings), features.build_dictionary(docs)
    )
    return scan.find_secrets(docs, model, args.path_column)


def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert messages that quote each other into conversations in reply order."""
    return chats.format_conversations(spark.read.parquet(args.input))


def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    docs = spark.read.parquet(args.input)
    config = mixing.MixtureConfig(
        dict(args.weights), args.scale, args.max_repeats, seed=args.seed
    )
    if args.shards:
        return mixing.plan_mixture(docs, config).placements()
    return mixing.mix_documents(docs, config)


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode each document as SentencePiece ids, with their byte spans in the text."""
    return pieces.encode(spark.read.parquet(args.input), args.tokenizer)


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode stored SentencePiece ids back into text."""
    return pieces.decode(spark.read.parquet(args.input), args.tokenizer)


def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tokens in each document using a byte-level BPE tokenizer."""
    return counts.count_tokens(spark.read.parquet(args.input), args.tokenizer)


def write_shards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all token ids to searchable shard files and list each document's location."""
    docs = spark.read.parquet(args.input)
    token_shards = shards.write_shards(docs, args.output, args.tokenizer, args.end_id)
    return token_shards.documents().drop("ids")


def find_token(spark: SparkSession, args: Namespace) -> DataFrame:
    """List or count the occurrences of a token id in a folder of shard files."""
    token_shards = shards.TokenShards(spark, args.input)
    return (
        token_shards.counts([args.token])
        if args.count
        else token_shards.occurrences(args.token)
    )


def _parse_source_weight(text: str) -> tuple[str | None, float]:
    source, _, weight = text.rpartition("=")
    return source or None, float(weight)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed arguments expose the command handler as `run`."""
    root_parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm", description="Prepare training data on Spark."
    )
    subparsers = root_parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_subcommand(command: options.Command) -> argparse.ArgumentParser:
        parser = options.add_command(subparsers, command)
        parser.add_argument("input", help="a Parquet file or folder")
        return parser

    parser = add_subcommand(train_quality)
    parser.add_argument("model", help="a new folder for the model")
    parser.add_argument("--labels", help="Parquet rows of doc_id and quality, 0 or 1")
    parser.add_argument("--training-rows", type=int, default=MAX_TRAINING_ROWS)
    for command in (quality_rules, drop_junk):
        add_subcommand(command).add_argument(
            "model", help="a folder that train-quality wrote"
        )

    add_subcommand(drop_exact_copies)
    parser = add_subcommand(drop_near_copies)
    parser.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    parser.add_argument(
        "--max-distance", type=int, default=simhash.MAX_DISTANCE, metavar="BITS"
    )

    for parser in map(add_subcommand, (list_candidates, scan_secrets)):
        parser.add_argument(
            "--path-column", default="source", help="column with a file's path"
        )
    parser.add_argument(
        "findings", help="the result of list-candidates, with is_secret added"
    )

    add_subcommand(format_chats)

    parser = add_subcommand(mix)
    parser.add_argument(
        "weights", type=_parse_source_weight, nargs="+", metavar="SOURCE=WEIGHT"
    )
    parser.add_argument(
        "--scale", type=float, default=1.0, help="size of the mix over the corpus"
    )
    parser.add_argument("--max-repeats", type=int, default=2)
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument(
        "--shards", action="store_true", help="list what goes in which shard"
    )

    for command, tokenizer_path in (
        (encode, queries.PIECE_MODEL),
        (decode, queries.PIECE_MODEL),
        (count_tokens, queries.COUNT_TOKENIZER),
    ):
        add_subcommand(command).add_argument(
            "--tokenizer", default=tokenizer_path, metavar="FILE"
        )

    parser = add_subcommand(write_shards)
    parser.add_argument("output", help="a new folder for the shard files")
    parser.add_argument("--tokenizer", default=queries.SHARD_TOKENIZER, metavar="FILE")
    parser.add_argument("--end-id", type=int, default=queries.SHARD_END_ID)

    parser = add_subcommand(find_token)
    parser.add_argument("token", type=int, help="the token's id")
    parser.add_argument(
        "--count", action="store_true", help="only count the occurrences"
    )
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus command."""
    run_command(build_parser().parse_args(argv))
