"""Spend by customer and product. Includes refunds and duplicate rows; ignores null amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    desc,
    isnotnull,
    when,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.sources.files import read_csv

ORDER_FILE_SCHEMA = "customer_id bigint, order_id bigint, amount float"


def read_order_file(
    spark: SparkSession, path: str, string_ids: bool = False
) -> DataFrame:
    """Read customer ID, order ID and amount from headerless CSV files.

    Non-integer IDs, such as `C17`, are read as null unless `string_ids` is set.
    """
    schema = (
        ORDER_FILE_SCHEMA.replace("bigint", "string")
        if string_ids
        else ORDER_FILE_SCHEMA
    )
    return read_csv(spark, path, schema)


def total_spend(purchases: DataFrame) -> DataFrame:
    """Compute `total_spend` per customer; null customer IDs form one group."""
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total_spend"))


def rank_customers_by_spend(purchases: DataFrame) -> DataFrame:
    """Sort customers by descending `total_spend`, breaking ties by lowest ID."""
    return total_spend(purchases).orderBy(
        desc("total_spend"), asc_nulls_last("customer_id")
    )


def total_spend_from_file(
    spark: SparkSession, path: str, string_ids: bool = False
) -> DataFrame:
    """Compute `total_amount` per customer from an order file, highest first."""
    purchases = read_order_file(spark, path, string_ids)
    return rank_customers_by_spend(purchases).toDF("customer_id", "total_amount")


def average_by_product(purchases: DataFrame) -> DataFrame:
    """Compute the average purchase amount per product."""
    return purchases.groupBy("product").agg(avg("amount").alias("average_spend"))


def compare_monthly_sales(
    purchases: DataFrame, product_a: str, product_b: str
) -> DataFrame:
    """Compare two products' monthly sales for the months in which `product_a` sold."""
    is_a = col("product") == product_a
    is_b = col("product") == product_b
    return (
        purchases.filter((is_a | is_b) & isnotnull("purchase_date"))
        .groupBy(truncate_to_month("purchase_date").alias("sales_month"))
        .agg(
            F.sum(when(is_a, col("amount"))).alias("sales_a"),
            F.sum(when(is_b, col("amount"))).alias("sales_b"),
            bool_or(is_a).alias("a_sold"),
        )
        .filter("a_sold")
        .drop("a_sold")
    )
