"""Forecast monthly demand for each product from order history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    months_between,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.plans.retail.cleaning import RetailTables
from tallyworks.sources.workspace import stage_with_metrics

# Lookback windows, in months, over which the features are aggregated.
_LOOKBACKS = (1, 3, 6, 12, 24)


def forecast_demand(
    tables: RetailTables, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast monthly `predicted_units` per product for `horizon_months` from the `cutoff` month.

    A log-scale ridge regression is trained on the preceding period, whose labels are all known
    by the cutoff. Later orders are used only to populate `actual_units` for model evaluation.
    """
    first_month = lit(cutoff.replace(day=1))
    month_offset = (
        months_between(truncate_to_month("order_date"), first_month)
        .cast("int")
        .alias("month_no")
    )
    monthly_units, history_metrics = stage_with_metrics(
        tables.orders.groupBy("product_id", month_offset).agg(
            F.sum("quantity").alias("units")
        ),
        "monthly-units",
        since=F.min("month_no"),
    )
    # The map has one entry per month, so its size is bounded regardless of order volume.
    history = map_from_entries(collect_list(struct("month_no", "units"))).alias(
        "history"
    )
    products = tables.products.select("product_id").join(
        monthly_units.groupBy("product_id").agg(history), "product_id", "left"
    )
    is_training = col("month_no") < 0
    as_of = when(is_training, -horizon_months).otherwise(0)
    demand_df = products.withColumn(
        "month_no", explode(sequence(lit(-horizon_months), lit(horizon_months - 1)))
    )
    demand_df, label_metrics = stage_with_metrics(
        demand_df.select(
            "product_id",
            "month_no",
            _units_in_month(col("month_no")).alias("actual_units"),
            _build_features(as_of, history_metrics["since"] or 0).alias("features"),
        ),
        "demand",
        least=F.min(when(is_training, col("actual_units"))),
        most=F.max(when(is_training, col("actual_units"))),
    )
    if label_metrics["least"] == label_metrics["most"]:
        prediction = lit(float(label_metrics["most"] or 0))
    else:
        training_df = demand_df.filter(is_training).select(
            array_to_vector("features").alias("features"),
            log1p("actual_units").alias("label"),
        )
        model = LinearRegression(regParam=0.02, solver="normal").fit(training_df)
        weights = enumerate(model.coefficients.toArray().tolist())
        log_prediction = model.intercept + sum(
            weight * col("features")[i] for i, weight in weights
        )
        prediction = expm1(greatest(log_prediction, lit(0.0)))
    return demand_df.filter(~is_training).select(
        "product_id",
        add_months(first_month, "month_no").alias("forecast_month"),
        "actual_units",
        prediction.alias("predicted_units"),
    )


def _units_in_month(month_offset: Column) -> Column:
    return zeroifnull(try_element_at("history", month_offset))


def _build_features(as_of: Column, min_month_offset: int) -> Column:
    """Compute the mean log demand and the fraction of months with demand per lookback window."""
    history_months = least(
        greatest(as_of - min_month_offset, lit(1)), lit(max(_LOOKBACKS))
    )
    log_demand = transform(
        sequence(lit(1), history_months),
        lambda lag: log1p(_units_in_month(as_of - lag)),
    )
    windows = [F.slice(log_demand, 1, length) for length in _LOOKBACKS]
    return array(
        *[
            aggregate(window, lit(0.0), lambda acc, x: acc + x) / size(window)
            for window in windows
        ],
        *[size(array_remove(window, 0.0)) / size(window) for window in windows],
    )
