"""Retail jobs that ingest CSV exports: load tables, write reports, and run an ad hoc check."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit, map_from_arrays

from tallyworks.operators.counting import CountedRows
from tallyworks.operators.joins import anti_join
from tallyworks.operators.rows import count_rows
from tallyworks.plans.retail import cleaning, reports
from tallyworks.plans.retail.cleaning import ParentTables, RetailTables
from tallyworks.session import run_together
from tallyworks.sources.catalog import Database, preview, register_folders
from tallyworks.sources.files import file_position_key, read_csv, write_parquet
from tallyworks.sources.tables import SCHEMAS


@dataclass(frozen=True)
class ExportFolder:
    """A directory of exports such as `orders.csv`, each a CSV file or directory with headers.

    Set `multiline` if quoted fields can contain line breaks. Spark cannot split such files, so
    a large multiline export should be supplied as multiple files.
    """

    path: str
    multiline: bool = False

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the `customers`, `products`, `orders` or `order_updates` export by column position.

        For the first three, a missing leading `line_no` is derived from the row's file position.
        Raises ValueError if the header has the wrong column count, as fields would be misaligned.
        """
        header = self.read_as(spark, name).columns
        has_line_no = header[:1] == ["line_no"] or name == "order_updates"
        schema = SCHEMAS[f"raw_{name}"].removeprefix(
            "" if has_line_no else "line_no bigint, "
        )
        df = self.read_as(spark, name, schema)
        if len(header) != len(df.columns):
            raise ValueError(
                f"{name}.csv has the columns {header}, but needs {df.columns}"
            )
        return (
            df if has_line_no else df.select(file_position_key().alias("line_no"), "*")
        )

    def read_as(
        self,
        spark: SparkSession,
        name: str,
        schema: str | None = None,
        infer_types: bool = False,
    ) -> DataFrame:
        """Read an export with `schema`, or with the header's column names if none is given."""
        path = f"{self.path}/{name}.csv"
        csv_options = {"header": True, "multiline": self.multiline}
        return read_csv(spark, path, schema, infer_types=infer_types, **csv_options)

    def read_all(self, spark: SparkSession) -> RetailTables:
        """Read the customer, product and order exports."""
        read_tasks = [partial(self.read, spark, name) for name in RetailTables._fields]
        return RetailTables._make(run_together(spark, *read_tasks))


class LoadResult(NamedTuple):
    """The stored clean tables, with preview rows and row counts for each."""

    tables: RetailTables
    previews: dict[str, list[Row]]
    counts: DataFrame


def write_clean_tables(raw_tables: RetailTables, database: Database) -> RetailTables:
    """Clean the exports and overwrite the database's tables with the results.

    Orders are validated against the stored parent tables to guarantee referential integrity.
    """
    database.create_if_missing()
    customers, products = run_together(
        database.spark,
        lambda: database.replace_table(
            "customers", cleaning.clean_customers(raw_tables.customers)
        ),
        lambda: database.replace_table(
            "products", cleaning.clean_products(raw_tables.products)
        ),
    )
    orders = cleaning.clean_orders(raw_tables.orders, ParentTables(customers, products))
    return RetailTables(customers, products, database.replace_table("orders", orders))


def read_clean_tables(database: Database) -> RetailTables:
    """Read the clean tables that a previous load wrote to the database."""
    return RetailTables._make(map(database.table, RetailTables._fields))


def load(exports: ExportFolder, database: Database) -> LoadResult:
    """Load the exports into the database and report the raw and clean row counts."""
    counted_exports = [CountedRows(df) for df in exports.read_all(database.spark)]
    tables = write_clean_tables(
        RetailTables._make(export.rows for export in counted_exports), database
    )
    previews = {
        name: preview(database.spark, f"{database.name}.{name}").collect()
        for name in RetailTables._fields
    }
    raw_counts = lit([export.count() for export in counted_exports]).cast(
        "array<bigint>"
    )
    raw_count = map_from_arrays(lit(list(tables._fields)), raw_counts)[
        col("table_name")
    ]
    counts = count_rows(tables._asdict(), "clean_count").select(
        "table_name", raw_count.alias("raw_count"), "clean_count"
    )
    return LoadResult(tables, previews, counts)


def register(
    spark: SparkSession, base_dir: str, table_format: str = "parquet"
) -> LoadResult:
    """Register the clean tables under `base_dir` for SQL queries and count their rows."""
    table_names = RetailTables._fields
    register_folders(
        spark, {name: f"{base_dir}/{name}" for name in table_names}, table_format
    )
    tables = RetailTables._make(spark.table(name) for name in table_names)
    previews = {name: preview(spark, name, 5).collect() for name in table_names}
    return LoadResult(tables, previews, reports.record_counts(tables))


def publish(database: Database) -> DataFrame:
    """Publish the stored clean tables to all sessions sharing the catalog and count their rows."""
    database.create_if_missing()
    for name in RetailTables._fields:
        database.publish(name)
    return reports.record_counts(read_clean_tables(database))


def write_reports(tables: RetailTables, output_dir: str) -> DataFrame:
    """Write each of the nine reports to a subdirectory named after it and return row counts."""

    def write_report(name: str) -> DataFrame:
        return write_parquet(reports.REPORTS[name](tables), f"{output_dir}/{name}")

    report_names = list(reports.REPORTS)
    report_dfs = run_together(
        tables.orders.sparkSession,
        *[partial(write_report, name) for name in report_names],
    )
    report_no = array_position(lit(report_names), col("table_name")).cast("int")
    return count_rows(dict(zip(report_names, report_dfs)), "row_count").select(
        report_no.alias("report_no"),
        col("table_name").alias("report_name"),
        "row_count",
    )


def load_and_report(
    exports: ExportFolder, database: Database, output_dir: str
) -> DataFrame:
    """Load the exports, register the tables as temporary views, and write all reports."""
    tables = write_clean_tables(exports.read_all(database.spark), database)
    tables.register()
    return write_reports(tables, output_dir)


def find_customers_without_orders(
    spark: SparkSession, exports: ExportFolder, *, infer_types: bool = False
) -> DataFrame:
    """Return the customer export rows whose `customer_id` has no match in the order export.

    No cleaning or schema is applied; column names come from the headers. IDs are compared as
    exact strings. With `infer_types`, intended for well-formed exports, `007` matches `7`.
    """
    customers = exports.read_as(spark, "customers", infer_types=infer_types)
    orders = exports.read_as(spark, "orders", infer_types=infer_types)
    if "line_no" in customers.columns:
        customers = customers.withColumn("line_no", col("line_no").try_cast("bigint"))
    return anti_join(customers, orders, "customer_id")
