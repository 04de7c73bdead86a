"""Commands that run the streaming jobs on files arriving in a folder."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cli import options
from tallyworks.plans.retail.changes import get_or_create_orders_table
from tallyworks.sources.tables import stream_folder
from tallyworks.streaming import attribution, events, orders, sessions, spending
from tallyworks.streaming.job import StreamJob

_EVENT_JOBS = {
    "log": events.event_log,
    "rejects": events.dead_letters,
    "distinct": events.distinct_events,
    "counts": events.hourly_counts,
    "sessions": sessions.user_sessions,
    "attribution": attribution.attributed_orders,
}


def stream_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream requests into an event log, dead letters, counts, sessions or attributed orders."""
    requests_df = _read_input_stream(spark, args, "event_requests")
    return _run(_EVENT_JOBS[args.keep](requests_df, args.output), args)


def stream_spend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a running purchase count and total spend per customer."""
    return _run(
        spending.customer_spend(
            _read_input_stream(spark, args, "purchases"), args.output
        ),
        args,
    )


def stream_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean order files as they arrive, and append them to a table."""
    raw_df = _read_input_stream(spark, args, "raw_orders")
    parent_tables = options.get_retail_tables(spark, args).parents
    return _run(orders.clean_orders(raw_df, parent_tables, args.output), args)


def stream_order_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge order changes into the orders table as they arrive."""
    raw_df = _read_input_stream(spark, args, "raw_order_updates")
    tables = options.get_retail_tables(spark, args)
    orders_table = get_or_create_orders_table(f"{args.output}/orders", tables.orders)
    return _run(
        orders.merge_order_changes(raw_df, tables.parents, orders_table, args.output),
        args,
    )


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return stream_folder(
        spark,
        args.inbox,
        table,
        args.files,
        multiline=args.multiline,
        files_per_batch=args.files_per_batch,
    )


def _run(job: StreamJob, args: Namespace) -> DataFrame:
    if args.compact:
        job.compact()
    else:
        job.start(args.every).awaitTermination()
    return job.read()


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the streaming subcommands."""
    parser = options.add_command(subparsers, stream_events)
    parser.add_argument("keep", choices=_EVENT_JOBS, help="the table to keep current")
    _add_stream_options(parser, files="json")

    _add_stream_options(options.add_command(subparsers, stream_spend), files="parquet")

    for command in (stream_orders, stream_order_changes):
        parser = options.add_command(subparsers, command)
        _add_stream_options(parser, files="csv")
        options.add_table_options(parser)


def _add_stream_options(parser: ArgumentParser, files: str) -> None:
    parser.add_argument("inbox", help="folder in which files arrive")
    parser.add_argument("output", help="folder of the job's tables and progress")
    parser.add_argument("--files", choices=("csv", "json", "parquet"), default=files)
    parser.add_argument(
        "--multiline", action="store_true", help="CSV cells can hold line breaks"
    )
    parser.add_argument("--files-per-batch", type=int, metavar="N")
    parser.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    parser.add_argument(
        "--compact",
        action="store_true",
        help="only merge the stopped stream's small files",
    )
