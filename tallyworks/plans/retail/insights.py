"""Analytics on the clean tables: customer profiles, best sellers, trends and cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    months_between,
    unix_date,
    zeroifnull,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import get_top_n_with_ties
from tallyworks.plans.retail.cleaning import ORDER_STATUSES, RetailTables
from tallyworks.plans.retail.reports import (
    buyer_segment,
    aggregate_orders,
    stock_status,
)


def customer_summary(tables: RetailTables) -> DataFrame:
    """Return order statistics and a segment per customer ID, including those with no orders."""
    customer_id = col("customer_id").try_cast("int").alias("customer_id")
    order_stats = tables.orders.groupBy(customer_id).agg(
        count("*").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("total_amount").alias("lifetime_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        tables.customers.select("customer_id")
        .distinct()
        .join(order_stats, "customer_id", "left")
        .fillna({"order_count": 0, "product_count": 0})
        .withColumn("buyer_segment", buyer_segment(col("order_count")))
    )


def top_products_per_category(tables: RetailTables, n: int = 3) -> DataFrame:
    """Return each category's top `n` products by units sold, including ties, with stock status."""
    product_sales = aggregate_orders(tables.orders, "product_id").join(
        tables.products, "product_id"
    )
    return get_top_n_with_ties(product_sales, ["category"], "units", n).select(
        "category",
        "place",
        "product_id",
        "product_name",
        col("units").alias("units_sold"),
        stock_status(col("stock_quantity")).alias("stock_status"),
    )


def daily_revenue_trend(tables: RetailTables) -> DataFrame:
    """Compute each category's daily revenue, running total, change and seven-day moving average.

    The change is relative to the previous day with an order, while the average counts days
    without orders as 0. The window functions run over one row per category and day.
    """
    daily_revenue = (
        lookup(
            tables.orders,
            tables.products.select("product_id", "category"),
            "product_id",
        )
        .groupBy("category", "order_date")
        .agg(zeroifnull(F.sum("total_amount")).alias("amount"))
        .withColumn("day_no", unix_date("order_date"))
    )
    category_window = Window.partitionBy("category").orderBy("day_no")
    return daily_revenue.select(
        "category",
        "order_date",
        F.round("amount", 2).alias("revenue"),
        F.round(F.sum("amount").over(category_window), 2).alias("running_revenue"),
        F.round(col("amount") - lag("amount").over(category_window), 2).alias(
            "revenue_change"
        ),
        (F.sum("amount").over(category_window.rangeBetween(-6, 0)) / 7).alias(
            "seven_day_avg"
        ),
    )


def status_pivot(orders: DataFrame) -> DataFrame:
    """Pivot monthly order counts into one column per status, with 0 for absent statuses."""
    status = col("order_status")
    return orders.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        *[count_if(status == name).alias(name.lower()) for name in ORDER_STATUSES],
        count_if(status.isNull()).alias("no_status"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    # The set has one entry per month, so its size is bounded regardless of order volume.
    active_months = collect_set(truncate_to_month("order_date")).alias("months")
    buyers = orders.groupBy("customer_id").agg(active_months)
    months_since = months_between("month", "cohort_month").cast("int")
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        buyers.withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
