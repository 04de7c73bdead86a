"""Commands that load, update and report on the retail tables."""

from argparse import Namespace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyworks.cli import options
from tallyworks.plans.retail import audits, changes, erasure, reconciliation
from tallyworks.plans.retail import load as loading
from tallyworks.plans.retail.cleaning import RetailTables
from tallyworks.sources.files import read_csv


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and load the three CSV exports, and report raw and clean row counts."""
    exports = options.get_export_folder(args)
    load_result = loading.load(exports, options.get_database(spark, args))
    for table, rows in load_result.previews.items():
        print(f"First rows of {table}:")
        print(
            pd.DataFrame([row.asDict() for row in rows]).to_string(
                index=False, max_colwidth=30
            )
        )
    if args.quarantine:
        audits.quarantine(
            exports.read_all(spark), load_result.tables.parents, args.quarantine
        )
    return load_result.counts


def load_and_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the exports, then write the nine sales reports from the stored tables."""
    database = options.get_database(spark, args)
    return loading.load_and_report(
        options.get_export_folder(args), database, args.output
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register existing tables in the catalog so other sessions can query them."""
    return loading.publish(options.get_database(spark, args))


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the nine sales reports from tables that are already loaded."""
    return loading.write_reports(_load_current_tables(spark, args), args.output)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the customers, products and orders tables."""
    _load_current_tables(spark, args).register()
    return spark.sql(args.statement)


def merge_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery of order changes, and refresh the affected months of the report."""
    tables = options.get_retail_tables(spark, args)
    raw_changes_df = options.get_export_folder(args).read(spark, "order_updates")
    return changes.merge_and_refresh(
        args.output, tables.orders, raw_changes_df, tables.parents, args.delivery
    )


def erase_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Permanently delete customers and their orders from the loaded tables."""
    database = options.get_database(spark, args)
    loading.publish(database)
    return erasure.erase_customers(
        database, read_csv(spark, args.ids, "customer_id int")
    )


def reconcile_spend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile per-customer totals in a spend file against the clean orders."""
    spend_df = reconciliation.read_spend_file(spark, args.spend)
    return reconciliation.reconcile_spend(
        spend_df, options.get_retail_tables(spark, args)
    )


def customers_without_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the customer export rows whose id has no match in the order export."""
    exports = options.get_export_folder(args)
    return loading.find_customers_without_orders(
        spark, exports, infer_types=args.infer_types
    )


def _load_current_tables(spark: SparkSession, args: Namespace) -> RetailTables:
    tables = options.get_retail_tables(spark, args)
    if args.orders:
        orders_table = changes.get_orders_table(spark, args.orders)
        if not orders_table.exists():
            raise SystemExit(f"{args.orders} holds no merged orders")
        tables = tables._replace(orders=orders_table.read())
    return tables


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the retail subcommands."""
    parser = options.add_command(subparsers, load)
    options.add_export_options(parser)
    options.add_table_options(parser)
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="gets the subfolder rejected_rows"
    )

    parser = options.add_command(subparsers, load_and_report)
    options.add_export_options(parser)
    options.add_table_options(parser)
    parser.add_argument("output", help="folder that gets one subfolder per report")

    for command, argument, help_text in (
        (report, "output", "folder that gets one subfolder per report"),
        (sql, "statement", "the text of the statement"),
    ):
        parser = options.add_command(subparsers, command)
        parser.add_argument(argument, help=help_text)
        options.add_table_options(parser)
        parser.add_argument(
            "--orders", metavar="FOLDER", help="merged orders to use instead"
        )

    parser = options.add_command(subparsers, merge_orders)
    options.add_export_options(parser, ["order_updates"])
    parser.add_argument(
        "output", help="folder of the merged orders and the monthly report"
    )
    parser.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )
    options.add_table_options(parser)

    options.add_table_options(options.add_command(subparsers, publish))

    for command, argument, help_text in (
        (erase_customers, "ids", "files with one customer id per line"),
        (
            reconcile_spend,
            "spend",
            "headerless CSV files of customer, order and amount",
        ),
    ):
        parser = options.add_command(subparsers, command)
        parser.add_argument(argument, help=help_text)
        options.add_table_options(parser)

    parser = options.add_command(subparsers, customers_without_orders)
    options.add_export_options(parser, ["customers", "orders"])
    parser.add_argument(
        "--infer-types", action="store_true", help="read numbers as numbers"
    )
