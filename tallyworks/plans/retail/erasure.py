"""Permanently delete customers and their orders from the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyworks.operators.joins import anti_join
from tallyworks.sources.catalog import FILE_FORMATS, Database
from tallyworks.sources.workspace import stage


def erase_customers(database: Database, ids_df: DataFrame) -> DataFrame:
    """Erase each `customer_id` in `ids_df` and return before/after row counts for all customers.

    Duplicate, null and unknown IDs are ignored. Orders are deleted first to preserve referential
    integrity, and an interrupted run can be completed by rerunning it. Each table is replaced
    twice so that the erased rows are also purged from its inactive copy.
    """
    if database.table_format not in FILE_FORMATS:
        raise ValueError(
            f"{database.table_format} tables may keep snapshots that this cannot erase"
        )
    ids_df = stage(ids_df.select(col("customer_id").try_cast("int")).distinct(), "ids")
    counts_before = stage(_count_rows_per_customer(database, "before"), "census")
    string_ids_df = ids_df.select(col("customer_id").cast("string"))
    for table_name, ids_to_erase in (("orders", string_ids_df), ("customers", ids_df)):
        remaining_df = database.replace_table(
            table_name,
            anti_join(database.table(table_name), ids_to_erase, "customer_id"),
        )
        database.replace_table(table_name, remaining_df)
    return (
        counts_before.join(
            ids_df.withColumn("erased", lit(True)), "customer_id", "left"
        )
        .select("customer_id", "erased", "rows_before", "orders_before")
        .join(_count_rows_per_customer(database, "after"), "customer_id", "left")
        .fillna({"erased": False, "rows_after": 0, "orders_after": 0})
    )


def _count_rows_per_customer(database: Database, suffix: str) -> DataFrame:
    """Count the stored customer rows and orders for each customer ID."""
    customers = database.table("customers").selectExpr(
        "customer_id", "true AS is_customer"
    )
    orders = database.table("orders").selectExpr(
        "try_cast(customer_id AS int)", "false"
    )
    return (
        customers.union(orders)
        .groupBy("customer_id")
        .agg(
            count_if("is_customer").alias(f"rows_{suffix}"),
            count_if(~col("is_customer")).alias(f"orders_{suffix}"),
        )
    )
