"""Approximate aggregations that use bounded-size sketches to avoid shuffling every order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.joins import lookup
from tallyworks.plans.retail.cleaning import RetailTables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_buyer_sketches(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of the buyers for each month.

    A sketch has 2 ** `precision` registers; 14 gives a standard error of 0.8% in 16 kB.
    """
    return orders.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", precision).alias("buyers"),
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into monthly, yearly and overall order counts and buyer estimates."""
    month = col("order_month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def estimate_order_value_quantiles(
    tables: RetailTables, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    estimates = percentile_approx("total_amount", list(QUANTILES.values()), accuracy)
    return (
        lookup(
            tables.orders,
            tables.products.select("product_id", "category"),
            "product_id",
        )
        .groupBy("category")
        .agg(
            count("total_amount").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .filter(col("order_count") > 0)
    )
