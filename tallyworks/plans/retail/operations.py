"""Operational reports: margins, discounts, shipping, stock cover and billing errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    percentile,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.rows import add_columns_with_pushdown_barrier
from tallyworks.plans.retail.cleaning import RetailTables
from tallyworks.sources.workspace import stage_with_metrics

# Orders with these statuses generate no revenue and consume no stock.
REVERSED_STATUSES = ("CANCELLED", "RETURNED")

# Inclusive upper bound of each discount band, in percent.
DISCOUNT_BANDS = (0, 5, 10, 20, 50, 100)


def _is_not_reversed() -> Column:
    """Return true for orders that are not cancelled or returned, including null statuses."""
    return isnull("order_status") | ~col("order_status").isin(*REVERSED_STATUSES)


def margin_by_category(tables: RetailTables) -> DataFrame:
    """Compute revenue, cost of goods and gross margin per category, highest margin first.

    `revenue` covers all non-reversed orders. The margin covers only products with a known cost,
    and the rest is reported as `uncosted_revenue`. Orders with a null amount do not contribute.
    """
    priced_units = F.sum(when(isnotnull("total_amount"), col("quantity")))
    product_sales = (
        add_columns_with_pushdown_barrier(
            tables.orders, ["total_amount", "order_status"]
        )
        .filter(_is_not_reversed())
        .groupBy("product_id")
        .agg(priced_units.alias("units"), F.sum("total_amount").alias("sales"))
    )
    costed_revenue = F.sum(when(isnotnull("cost"), col("sales")))
    uncosted_revenue = F.sum(when(isnull("cost"), col("sales")))
    cost_of_goods = F.sum(col("units") * col("cost"))
    return (
        product_sales.join(tables.products, "product_id")
        .groupBy("category")
        .agg(
            F.round(zeroifnull(F.sum("sales")), 2).alias("revenue"),
            F.round(zeroifnull(uncosted_revenue), 2).alias("uncosted_revenue"),
            F.round(cost_of_goods, 2).alias("cost_of_goods"),
            F.round(costed_revenue - cost_of_goods, 2).alias("gross_margin"),
            try_divide(costed_revenue - cost_of_goods, costed_revenue).alias(
                "margin_share"
            ),
        )
        .orderBy(desc("gross_margin"), "category")
    )


def discount_impact(orders: DataFrame) -> DataFrame:
    """Compute order size, revenue and reversal rate for each discount band.

    Orders with a missing or invalid discount have a null band. `ordered_value` totals all
    orders, while `standing_revenue` excludes cancelled and returned ones.
    """
    band = coalesce(
        *[when(col("discount_pct") <= max_pct, max_pct) for max_pct in DISCOUNT_BANDS]
    )
    return (
        add_columns_with_pushdown_barrier(orders, ["discount_pct", "total_amount"])
        .groupBy(band.alias("discount_up_to"))
        .agg(
            count("*").alias("order_count"),
            avg("quantity").alias("avg_quantity"),
            F.round(F.sum("total_amount"), 2).alias("ordered_value"),
            F.round(F.sum(when(_is_not_reversed(), col("total_amount"))), 2).alias(
                "standing_revenue"
            ),
            (count_if(~_is_not_reversed()) / count("*")).alias("undone_share"),
        )
        .orderBy(asc_nulls_last("discount_up_to"))
    )


def shipping_delays(orders: DataFrame) -> DataFrame:
    """Compute the shipped count and the median, p90 and maximum days to ship per order month.

    The percentiles are exact. Spark buffers one count per distinct delay, not every order.
    """
    days_to_ship = datediff("ship_date", "order_date")
    percentiles = percentile(days_to_ship, [0.5, 0.9])
    return (
        orders.groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            count(days_to_ship).alias("shipped_count"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
            F.max(days_to_ship).alias("max_days"),
        )
        .orderBy("order_month")
    )


def stock_cover(tables: RetailTables, lookback_days: int = 90) -> DataFrame:
    """Estimate each product's days of stock cover at its recent sales rate.

    The rate uses non-reversed orders in the `lookback_days` up to the latest order overall.
    Dead stock, with no sales in that window, has 0 `recent_units` and a null `days_of_cover`.
    """
    units = F.sum(when(_is_not_reversed(), col("quantity"))).alias("units")
    daily_units, metrics = stage_with_metrics(
        tables.orders.groupBy("product_id", unix_date("order_date").alias("day")).agg(
            units
        ),
        "daily-units",
        last_day=F.max("day"),
    )
    recent_sales = (
        daily_units.filter(col("day") > (metrics["last_day"] or 0) - lookback_days)
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
    )
    return tables.products.join(recent_sales, "product_id", "left").select(
        "product_id",
        "product_name",
        "stock_quantity",
        zeroifnull("units").alias("recent_units"),
        (col("stock_quantity") / col("units") * lookback_days).alias("days_of_cover"),
    )


def find_amount_mismatches(orders: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return orders whose total differs from quantity * discounted price by over `tolerance`."""
    discount_multiplier = 1 - col("discount_pct").cast("double") / 100
    numeric_columns = ["quantity", "unit_price", "discount_pct", "total_amount"]
    return (
        add_columns_with_pushdown_barrier(
            orders.select("order_id", *numeric_columns), numeric_columns
        )
        .withColumn(
            "expected_amount", col("quantity") * col("unit_price") * discount_multiplier
        )
        .filter(F.abs(col("total_amount") - col("expected_amount")) > tolerance)
    )
