"""The nine standard sales reports over the clean tables, each returned sorted.

Orders are included regardless of status. They are pre-aggregated by customer or product
before any join, so a skewed key contributes only one row to the join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    try_divide,
    when,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.rows import count_rows
from tallyworks.plans.retail.cleaning import RetailTables


def stock_status(stock: Column) -> Column:
    """Classify a stock quantity by restocking urgency. Null is treated as "OK"."""
    return (
        when(stock == 0, "Out of Stock")
        .when(stock < 10, "Critical — Reorder Now")
        .when(stock < 50, "Low Stock")
        .otherwise("OK")
    )


def buyer_segment(order_count: Column) -> Column:
    """Map a customer's order count to a buyer segment."""
    return (
        when(order_count == 0, "No Orders")
        .when(order_count == 1, "One-Time Buyer")
        .when(order_count <= 5, "Occasional Buyer")
        .otherwise("Loyal Buyer")
    )


def aggregate_orders(orders: DataFrame, key: Column | str) -> DataFrame:
    """Compute `orders`, `units`, `revenue` and `priced` (count of non-null amounts) per key."""
    return orders.groupBy(key).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        count("total_amount").alias("priced"),
    )


def _join_customer_order_totals(tables: RetailTables) -> DataFrame:
    """Join each customer row to its order totals, dropping customers with no orders."""
    totals = aggregate_orders(tables.orders, col("customer_id").alias("buyer"))
    return tables.customers.join(
        totals, col("customer_id").cast("string") == col("buyer")
    )


def _revenue_columns() -> list[Column]:
    revenue = F.sum("revenue")
    return [
        F.round(revenue, 2).alias("total_revenue"),
        F.round(try_divide(revenue, F.sum("priced")), 2).alias("avg_order_value"),
    ]


def record_counts(tables: RetailTables) -> DataFrame:
    """Count the rows in each table."""
    return count_rows(tables._asdict(), "record_count").orderBy("table_name")


def revenue_by_category(tables: RetailTables) -> DataFrame:
    """Compute order count, units, revenue and average order value per product category."""
    return (
        aggregate_orders(tables.orders, "product_id")
        .join(tables.products, "product_id")
        .groupBy("category")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("units").alias("units_sold"),
            *_revenue_columns(),
        )
        .orderBy(desc("total_revenue"), "category")
    )


def top_customers(tables: RetailTables, n: int = 10) -> DataFrame:
    """Return the `n` customers with the highest lifetime spend.

    Customer rows with a duplicate ID each join to all of that ID's orders. Their totals are
    summed if the rows match on every reported customer attribute.
    """
    return (
        _join_customer_order_totals(tables)
        .groupBy(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "country",
            "loyalty_points",
        )
        .agg(F.sum("orders").alias("order_count"), F.sum("revenue").alias("revenue"))
        .select(
            "customer_id",
            concat_ws(" ", "first_name", "last_name").alias("full_name"),
            "email",
            "country",
            "order_count",
            F.round("revenue", 2).alias("lifetime_spend"),
            "loyalty_points",
        )
        .orderBy(desc("lifetime_spend"), "customer_id", "full_name", "email")
        .limit(n)
    )


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Compute unsorted `monthly_revenue` rows for any set of clean orders."""
    return aggregate_orders(
        orders, truncate_to_month("order_date").alias("order_month")
    ).select(
        "order_month",
        col("orders").alias("order_count"),
        col("units").alias("units_sold"),
        F.round("revenue", 2).alias("monthly_revenue"),
    )


def monthly_revenue(tables: RetailTables) -> DataFrame:
    """Compute order count, units and revenue per calendar month."""
    return revenue_by_month(tables.orders).orderBy("order_month")


def status_breakdown(tables: RetailTables) -> DataFrame:
    """Compute order count, share of all orders and total value per status, including null."""
    # An unpartitioned window is safe here: there is one row per status, so at most seven.
    total_orders = F.sum("orders").over(Window.partitionBy())
    return (
        aggregate_orders(tables.orders, "order_status")
        .select(
            "order_status",
            col("orders").alias("order_count"),
            F.round(100 * col("orders") / total_orders, 2).alias("pct_of_total"),
            F.round("revenue", 2).alias("total_value"),
        )
        .orderBy(desc("order_count"), "order_status")
    )


def inventory_health(products: DataFrame) -> DataFrame:
    """Return each product with its stock status, lowest stock first."""
    return products.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        F.round("price", 2).alias("price"),
        "stock_quantity",
        stock_status(col("stock_quantity")).alias("stock_status"),
    ).orderBy(asc_nulls_last("stock_quantity"), "product_id")


def revenue_by_country(tables: RetailTables) -> DataFrame:
    """Compute distinct buyers, order count, revenue and average order value per country."""
    return (
        _join_customer_order_totals(tables)
        .groupBy("country")
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            F.sum("orders").alias("total_orders"),
            *_revenue_columns(),
        )
        .orderBy(desc("total_revenue"), "country")
    )


def buyer_segments(tables: RetailTables) -> DataFrame:
    """Compute the count and average lifetime spend of one-time, occasional and loyal buyers."""
    return (
        aggregate_orders(tables.orders, "customer_id")
        .groupBy(buyer_segment(col("orders")).alias("buyer_segment"))
        .agg(
            count("*").alias("customer_count"),
            F.round(avg("revenue"), 2).alias("avg_lifetime_spend"),
        )
        .orderBy(desc("customer_count"), "buyer_segment")
    )


def discount_by_payment(tables: RetailTables) -> DataFrame:
    """Compute average discount, average order value and revenue per non-null payment method."""
    return (
        tables.orders.dropna(subset="payment_method")
        .groupBy("payment_method")
        .agg(
            count("*").alias("order_count"),
            F.round(avg("discount_pct"), 1).alias("avg_discount_pct"),
            F.round(avg("total_amount"), 2).alias("avg_order_value"),
            F.round(F.sum("total_amount"), 2).alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"), "payment_method")
    )


# The nine reports keyed by name, in output order.
REPORTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "retail_record_counts": record_counts,
    "retail_revenue_by_category": revenue_by_category,
    "retail_top_customers": top_customers,
    "retail_monthly_revenue": monthly_revenue,
    "retail_status_breakdown": status_breakdown,
    "retail_inventory_health": lambda tables: inventory_health(tables.products),
    "retail_revenue_by_country": revenue_by_country,
    "retail_buyer_segments": buyer_segments,
    "retail_discount_by_payment": discount_by_payment,
}
