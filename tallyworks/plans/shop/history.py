"""Window metrics over each customer's purchase history. Null customer IDs form one group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lag, try_divide, unix_date

from tallyworks.operators.windows import add_total_to_date, add_trailing_measures

_OUTPUT_COLUMNS = ("customer_id", "order_id", "purchase_date", "amount")

# Sort order within a customer. Rows that tie on all three match in every output column.
_SORT_COLUMNS = ("purchase_date", "order_id", "amount")


def running_total(purchases: DataFrame) -> DataFrame:
    """Add the customer's cumulative spend through the end of each purchase date."""
    projected = purchases.select(*_OUTPUT_COLUMNS)
    return add_total_to_date(
        projected, "customer_id", "purchase_date", "amount", "running_total"
    )


def previous_difference(purchases: DataFrame) -> DataFrame:
    """Add the customer's previous purchase amount and the difference from it."""
    with_previous = add_trailing_measures(
        purchases.select(*_OUTPUT_COLUMNS),
        "customer_id",
        _SORT_COLUMNS,
        lookback=1,
        measures=lambda window: {"previous_amount": lag("amount").over(window)},
    )
    difference = col("amount").cast("double") - col("previous_amount")
    return with_previous.withColumn("amount_difference", difference)


def rolling_average(purchases: DataFrame, window_size: int = 7) -> DataFrame:
    """Add the average amount over the customer's last `window_size` purchases."""
    return add_trailing_measures(
        purchases.select(*_OUTPUT_COLUMNS),
        "customer_id",
        _SORT_COLUMNS,
        lookback=window_size - 1,
        measures=lambda window: {
            f"rolling_{window_size}_avg": avg("amount").over(
                window.rowsBetween(1 - window_size, 0)
            )
        },
    )


def seven_day_average(purchases: DataFrame) -> DataFrame:
    """Compute the trailing seven-day purchase count and average amount per customer and date.

    Purchases are pre-aggregated by day, so each window has at most one row per date.
    """
    daily_totals = (
        purchases.filter(isnotnull("customer_id") & isnotnull("purchase_date"))
        .groupBy("customer_id", "purchase_date")
        .agg(
            count("*").alias("purchases"),
            count("amount").alias("priced"),
            F.sum("amount").alias("spend"),
        )
        .withColumn("day_no", unix_date("purchase_date"))
    )
    window = Window.partitionBy("customer_id").orderBy("day_no").rangeBetween(-6, 0)
    return daily_totals.select(
        "customer_id",
        "purchase_date",
        F.sum("purchases").over(window).alias("purchase_count"),
        try_divide(F.sum("spend").over(window), F.sum("priced").over(window)).alias(
            "seven_day_avg"
        ),
    )
