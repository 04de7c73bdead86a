"""Command-line interface with one subcommand per job. Run `tallyworks --help` to list them."""

import argparse
import logging
from collections.abc import Sequence

from tallyworks.cli import analyses, retail, streams
from tallyworks.session import build_session
from tallyworks.sources.files import write_parquet


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed arguments expose the command handler as `run`."""
    parser = argparse.ArgumentParser(
        prog="tallyworks",
        description="Retail, ratings, graph, log and event jobs on Spark.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (retail, analyses, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run a parsed command, then optionally save its result and show the first rows."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result_df = args.run(build_session(args.master, dict(args.conf)), args)
    if args.save:
        result_df = write_parquet(result_df, args.save, replace=False)
    if args.show:
        result_df.show(args.show, truncate=False)
