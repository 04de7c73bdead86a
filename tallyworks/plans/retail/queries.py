"""Retail queries that run on the raw export tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from tallyworks.operators.partitions import (
    get_partition_sizes,
    get_partition_sizes_by_key,
)
from tallyworks.operators.rows import union_all
from tallyworks.plans.retail import (
    affinity,
    audits,
    changes,
    cleaning,
    erasure,
    estimates,
    forecast,
    insights,
    load,
    models,
    operations,
    reports,
)
from tallyworks.plans.retail.inputs import (
    new_database,
    read_clean,
    read_clean_orders,
    read_for_customer_join,
    read_raw,
    stage_parents,
)
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.files import write_parquet
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path


def _write_table(table: str, df: DataFrame) -> DataFrame:
    database = new_database(df.sparkSession)
    database.create_if_missing()
    return database.replace_table(table, df)


def retail_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer export as a typed table with valid emails, phones, dates and flags."""
    customers = cleaning.clean_customers(read_table(spark, data_dir, "raw_customers"))
    return _write_table("customers", customers)


def retail_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product export as a typed table with valid IDs, names, prices and stock."""
    products = cleaning.clean_products(read_table(spark, data_dir, "raw_products"))
    return _write_table("products", products)


def retail_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order export as a typed table with valid customer and product references."""
    return _write_table("orders", read_clean(spark, data_dir).orders)


def retail_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables, register them for SQL, and count their rows."""
    database = new_database(spark)
    load.write_clean_tables(read_raw(spark, data_dir), database)
    return load.register(spark, database.location).counts


def retail_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, units, revenue and average order value per product category."""
    return reports.revenue_by_category(read_clean(spark, data_dir))


def retail_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest lifetime spend."""
    return reports.top_customers(read_for_customer_join(spark, data_dir))


def retail_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, units and revenue per calendar month."""
    return reports.monthly_revenue(read_clean(spark, data_dir))


def retail_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, share of all orders and total value per order status."""
    return reports.status_breakdown(read_clean(spark, data_dir))


def retail_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product by restocking urgency."""
    products = cleaning.clean_products(read_table(spark, data_dir, "raw_products"))
    return reports.inventory_health(products)


def retail_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct buyers, order count, revenue and average order value per country."""
    return reports.revenue_by_country(read_for_customer_join(spark, data_dir))


def retail_buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average spend of one-time, occasional and loyal buyers."""
    return reports.buyer_segments(read_clean(spark, data_dir))


def retail_discount_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average discount, average order value and revenue per payment method."""
    return reports.discount_by_payment(read_clean(spark, data_dir))


def retail_parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each raw numeric value parses as an integer, number, money and price."""
    return audits.profile_numeric_values(read_raw(spark, data_dir))


def retail_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date formats in the exports, counting ambiguous and unparseable dates."""
    return audits.profile_date_formats(read_raw(spark, data_dir))


def retail_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, placeholders and extra whitespace in each string column of the exports."""
    return audits.profile_missing_values(read_raw(spark, data_dir))


def retail_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the exports, distinguishing exact duplicates from conflicts."""
    return audits.find_duplicate_keys(read_raw(spark, data_dir))


def retail_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and return them with rejection reasons."""
    raw = read_raw(spark, data_dir)
    rejected = audits.quarantine(
        raw, cleaning.clean_parents(raw), new_temp_path(spark, "quarantine")
    )
    return rejected.drop("cells")


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition sizes of the order export before and after repartitioning by customer."""
    orders = read_table(spark, data_dir, "raw_orders")
    sizes_by_layout = {
        "as_read": get_partition_sizes(orders),
        "by_customer": get_partition_sizes_by_key(
            orders, "customer_id", get_shuffle_partitions(spark)
        ),
    }
    return union_all(
        sizes.select(lit(name).alias("layout"), "*")
        for name, sizes in sizes_by_layout.items()
    )


def retail_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order changes into the orders table, labelling each order with its merge outcome."""
    parents = stage_parents(spark, data_dir)
    initial_orders = read_clean_orders(spark, data_dir, parents)
    raw_changes = read_table(spark, data_dir, "raw_order_updates")
    orders = changes.initialize_and_merge(
        new_temp_path(spark, "orders"), initial_orders, raw_changes, parents
    )
    return orders.read().drop("changed_at", "line_no")


def retail_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly report after order changes, flagging rewritten months."""
    parents = stage_parents(spark, data_dir)
    return changes.merge_and_refresh(
        new_temp_path(spark, "retail"),
        read_clean_orders(spark, data_dir, parents),
        read_table(spark, data_dir, "raw_order_updates"),
        parents,
        delivery="order-updates",
    )


def retail_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each changed order with its validity interval (SCD Type 2)."""
    parents = stage_parents(spark, data_dir)
    valid_changes = changes.get_valid_changes(
        read_table(spark, data_dir, "raw_order_updates"), parents
    )
    return changes.build_order_history(
        read_clean_orders(spark, data_dir, parents), valid_changes
    )


def retail_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order history and segment per customer, including those with no orders."""
    return insights.customer_summary(read_clean(spark, data_dir))


def retail_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category, including ties."""
    return insights.top_products_per_category(read_clean(spark, data_dir))


def retail_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category with running total, change and seven-day average."""
    return insights.daily_revenue_trend(read_clean(spark, data_dir))


def retail_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order counts into one column per order status."""
    return insights.status_pivot(read_clean(spark, data_dir).orders)


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-order month."""
    return insights.cohort_retention(read_clean(spark, data_dir).orders)


def retail_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost of goods and gross margin per product category."""
    return operations.margin_by_category(read_clean(spark, data_dir))


def retail_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order size, revenue and order reversal rate per discount band."""
    return operations.discount_impact(read_clean(spark, data_dir).orders)


def retail_shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to ship per order month."""
    return operations.shipping_delays(read_clean(spark, data_dir).orders)


def retail_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product and identify dead stock."""
    return operations.stock_cover(read_clean(spark, data_dir))


def retail_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total is inconsistent with their quantity, price and discount."""
    return operations.find_amount_mismatches(read_clean(spark, data_dir).orders)


def retail_product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for product pairs with at least three common buyers."""
    return affinity.compute_product_similarity(read_clean(spark, data_dir).orders)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by a shared email or phone number."""
    customers = cleaning.clean_customers(read_table(spark, data_dir, "raw_customers"))
    return affinity.resolve_identities(customers)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    sketches = estimates.build_monthly_buyer_sketches(
        read_clean(spark, data_dir).orders
    )
    return estimates.estimate_buyers_per_period(
        write_parquet(sketches, new_temp_path(spark, "buyer-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category."""
    return estimates.estimate_order_value_quantiles(read_clean(spark, data_dir))


def buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into three segments by recency, frequency and monetary value (RFM)."""
    return models.cluster_buyers(read_clean(spark, data_dir).orders)


def repeat_buyer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of ordering again in the second half of 2024."""
    return models.predict_repeat_buyers(
        read_clean(spark, data_dir).orders, cutoff=date(2024, 7, 1)
    )


def retail_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per product for the last three months of 2024, alongside actuals."""
    return forecast.forecast_demand(
        read_clean(spark, data_dir), cutoff=date(2024, 10, 1)
    )


def retail_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables, then permanently delete inactive customers and their orders."""
    database = new_database(spark)
    customers = load.write_clean_tables(read_raw(spark, data_dir), database).customers
    is_inactive = bool_and(col("is_active").eqNullSafe(False)).alias("inactive")
    inactive_ids = customers.groupBy("customer_id").agg(is_inactive).filter("inactive")
    return erasure.erase_customers(database, inactive_ids)
