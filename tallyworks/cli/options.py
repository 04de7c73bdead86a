"""Command-line options shared across commands."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.retail import load
from tallyworks.plans.retail.cleaning import RetailTables
from tallyworks.sources.catalog import Database

Subparsers = argparse._SubParsersAction
Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def add_command(subparsers: Subparsers, handler: Command) -> argparse.ArgumentParser:
    """Register a subcommand named after `handler`, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    common_group = parser.add_argument_group("options of all commands")
    common_group.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    common_group.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    common_group.add_argument(
        "--save", metavar="FOLDER", help="store the result in a new folder"
    )
    common_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def add_export_options(
    parser: argparse.ArgumentParser, table_names: Sequence[str] = RetailTables._fields
) -> None:
    """Add the options used by `get_export_folder`."""
    parser.add_argument(
        "exports", help="folder of " + ", ".join(f"{name}.csv" for name in table_names)
    )
    parser.add_argument(
        "--multiline", action="store_true", help="cells can hold line breaks"
    )


def get_export_folder(args: argparse.Namespace) -> load.ExportFolder:
    """Return the CSV export folder specified by the arguments."""
    return load.ExportFolder(args.exports, args.multiline)


def add_table_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by `get_database` and `get_retail_tables`."""
    parser.add_argument(
        "--database", default="retail", help="database of the clean tables"
    )
    parser.add_argument(
        "--format", default="parquet", help="format of the clean tables"
    )
    parser.add_argument(
        "--location",
        metavar="FOLDER",
        help="folder of the clean tables; needs no metastore",
    )


def get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    """Return the database specified by the arguments."""
    return Database(spark, args.database, args.format, args.location)


def get_retail_tables(spark: SparkSession, args: argparse.Namespace) -> RetailTables:
    """Read the clean tables from `--location` if set, otherwise from the catalog."""
    if args.location:
        return load.register(spark, args.location, args.format).tables
    return load.read_clean_tables(get_database(spark, args))
