"""Reconcile a spend file against clean orders to find customer spend missing from reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from tallyworks.functions.numbers import parse_money
from tallyworks.functions.text import blank_to_null
from tallyworks.plans.retail.cleaning import RetailTables
from tallyworks.plans.retail.reports import aggregate_orders
from tallyworks.sources.files import read_csv


def read_spend_file(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read customer ID, order ID and amount as strings from headerless CSV files."""
    schema = "customer_id string, order_id string, amount string"
    return read_csv(spark, path, schema, multiline=multiline)


def reconcile_spend(spend: DataFrame, tables: RetailTables) -> DataFrame:
    """Compare row counts and amounts with clean orders for each customer ID in the spend file.

    Null IDs form one group. IDs are compared as strings, so `017` does not match customer 17
    and is not flagged as `known`.
    """
    normalized = spend.select(
        [blank_to_null(col(name)).alias(name) for name in ("customer_id", "amount")]
    )
    file_totals = normalized.groupBy("customer_id").agg(
        count("*").alias("file_rows"), F.sum(parse_money(col("amount"))).alias("spent")
    )
    known_customers = tables.customers.selectExpr(
        "string(customer_id) AS customer_id", "true AS known"
    )
    file_amount = zeroifnull("spent")
    clean_amount = zeroifnull("revenue")
    return (
        file_totals.join(known_customers.distinct(), "customer_id", "left")
        .join(aggregate_orders(tables.orders, "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            isnotnull("known").alias("known"),
            "file_rows",
            F.round(file_amount, 2).alias("file_amount"),
            zeroifnull("orders").alias("clean_orders"),
            F.round(clean_amount, 2).alias("clean_amount"),
            F.round(file_amount - clean_amount, 2).alias("difference"),
        )
    )
