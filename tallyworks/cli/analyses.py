"""Commands for the ratings, graph and order file jobs, and for running named queries."""

import argparse
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cli import options
from tallyworks.plans.heroes.adjacency import find_least_connected_in_files
from tallyworks.plans.movies.catalog import read_ratings
from tallyworks.plans.movies.incremental import SimilarityStore
from tallyworks.plans.movies.jobs import run_similarity
from tallyworks.plans.movies.similarity import SimilarityThresholds
from tallyworks.plans.shop.spending import total_spend_from_file
from tallyworks.queries import QUERIES

_RATINGS_HELP = "tab-separated files of user, movie, rating and time"


def similar_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write pairwise movie similarities and, given a movie, list the ten most similar."""
    if args.only_movie and args.movie is None:
        raise SystemExit("--only-movie needs --movie")
    thresholds = SimilarityThresholds(args.score_above, args.pairs_above)
    return run_similarity(
        spark,
        args.ratings,
        args.titles,
        args.output,
        args.movie,
        thresholds,
        only_movie=args.only_movie,
    )


def add_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored similarities with a delivery of ratings, and list the affected pairs."""
    store = SimilarityStore(spark, args.store)
    store.add(args.delivery, read_ratings(spark, args.ratings))
    if args.compact:
        store.compact()
    return store.changes(args.delivery)


def obscure_heroes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the least connected heroes in an adjacency file and look up their names."""
    return find_least_connected_in_files(spark, args.graph, args.names)


def customer_spend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute total spend per customer from an order file, in descending order."""
    return total_spend_from_file(spark, args.orders, args.text_ids)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    if args.name not in QUERIES:
        raise SystemExit(f"there is no query {args.name!r}; `query --help` lists them")
    return QUERIES[args.name](spark, args.data)


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the analysis subcommands."""
    parser = options.add_command(subparsers, similar_movies)
    parser.add_argument("ratings", help=_RATINGS_HELP)
    parser.add_argument(
        "titles", help="pipe-separated Latin-1 files that start with id and title"
    )
    parser.add_argument(
        "output", help="folder that gets the subfolders pairs and similar-to-ID"
    )
    parser.add_argument(
        "--movie", type=int, metavar="ID", help="the movie to find others for"
    )
    parser.add_argument(
        "--only-movie", action="store_true", help="skip the pairs of other movies"
    )
    parser.add_argument("--score-above", type=float, default=SimilarityThresholds.score)
    parser.add_argument(
        "--pairs-above", type=int, default=SimilarityThresholds.num_pairs
    )

    parser = options.add_command(subparsers, add_ratings)
    parser.add_argument("ratings", help=_RATINGS_HELP)
    parser.add_argument("store", help="folder of the stored similarities")
    parser.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )
    parser.add_argument(
        "--compact", action="store_true", help="merge the earlier deliveries"
    )

    parser = options.add_command(subparsers, obscure_heroes)
    parser.add_argument("graph", help="lines of a hero's id and the ids seen with it")
    parser.add_argument("names", help="lines of an id and a quoted name")

    parser = options.add_command(subparsers, customer_spend)
    parser.add_argument(
        "orders", help="headerless CSV files of customer, order and amount"
    )
    parser.add_argument(
        "--text-ids", action="store_true", help="ids are text, such as C17"
    )

    parser = options.add_command(subparsers, query)
    parser.add_argument("name", help="one of the queries below")
    parser.add_argument("data", help="folder that holds each table as <table>.parquet")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
