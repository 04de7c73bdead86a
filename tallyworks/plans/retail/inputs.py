"""Read raw or lazily cleaned retail tables from a data directory, and define output databases."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.joins import lookup
from tallyworks.plans.retail import cleaning
from tallyworks.plans.retail.cleaning import ORDERS, ParentTables, RetailTables
from tallyworks.session import run_together
from tallyworks.sources.catalog import Database
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path, stage


def read_raw(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the three raw exports."""
    return RetailTables._make(
        read_table(spark, data_dir, f"raw_{name}") for name in RetailTables._fields
    )


def read_clean(spark: SparkSession, data_dir: str) -> RetailTables:
    """Return the three clean tables, evaluated lazily by each job that uses them."""
    return cleaning.clean_all(read_raw(spark, data_dir))


def read_for_customer_join(spark: SparkSession, data_dir: str) -> RetailTables:
    """Like `read_clean`, but rely on a downstream join to drop orders with unknown customers."""
    raw_tables = read_raw(spark, data_dir)
    customers, products = cleaning.clean_parents(raw_tables)
    orders = ORDERS.valid_rows(ORDERS.first_lines(raw_tables.orders))
    return RetailTables(
        customers, products, lookup(orders, products, "product_id", "semi")
    )


def stage_parents(spark: SparkSession, data_dir: str) -> ParentTables:
    """Stage the clean customer and product IDs for reuse when validating multiple batches."""
    customers, products = cleaning.clean_parents(read_raw(spark, data_dir))
    return ParentTables._make(
        run_together(
            spark,
            lambda: stage(customers.select("customer_id"), "customers"),
            lambda: stage(products.select("product_id"), "products"),
        )
    )


def read_clean_orders(
    spark: SparkSession, data_dir: str, parents: ParentTables
) -> DataFrame:
    """Read and clean the orders, validating foreign keys against the given parent tables."""
    return cleaning.clean_orders(read_table(spark, data_dir, "raw_orders"), parents)


def new_database(spark: SparkSession) -> Database:
    """Return a uniquely named database in the shared directory, without creating it."""
    return Database(
        spark,
        f"retail_{uuid.uuid4().hex[:12]}",
        location=new_temp_path(spark, "retail"),
    )
