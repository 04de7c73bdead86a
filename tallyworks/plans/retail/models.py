"""Buyer segmentation and repeat-purchase models trained on order history."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    stddev_pop,
    unix_date,
    when,
    zeroifnull,
)

from tallyworks.session import run_together
from tallyworks.sources.workspace import stage_with_metrics

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = (1, 2, 3)


def cluster_buyers(orders: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Assign each buyer a `cluster_no` using k-means on recency, frequency and spend (RFM).

    Frequency and spend are log-transformed so that a single outlier doesn't form its own
    cluster, and all three features are standardized.
    """
    order_stats = orders.groupBy("customer_id").agg(
        unix_date(F.max("order_date")).alias("last_day"),
        count("*").alias("order_count"),
        zeroifnull(F.sum("total_amount")).alias("spend"),
    )
    features = [-col("last_day"), log1p("order_count"), log1p("spend")]
    buyers, metrics = stage_with_metrics(
        order_stats,
        "buyers",
        latest_day=F.max("last_day"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    if metrics["latest_day"] is None:
        clustered_df = buyers.withColumn("cluster_no", lit(0))
    else:
        scaled_features = [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                features, metrics["means"], metrics["spreads"]
            )
        ]
        features_df = buyers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        clustered_df = _fit_best_kmeans(features_df, num_clusters).transform(
            features_df
        )

    recency = lit(metrics["latest_day"]).cast("int") - col("last_day")
    return clustered_df.select(
        "customer_id",
        recency.alias("recency_days"),
        "order_count",
        "spend",
        "cluster_no",
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, solver="row", maxIter=50, tol=0.005)
        return kmeans.setPredictionCol("cluster_no").fit(features_df)

    models = run_together(
        features_df.sparkSession, *[partial(fit, seed) for seed in _SEEDS]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def predict_repeat_buyers(
    orders: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing buyer's `probability` of ordering in `horizon_months` from `cutoff`.

    A logistic regression is trained on the preceding period, whose labels are all known before
    `cutoff`. Later orders are used only to populate `bought_again` for model evaluation.
    """
    is_training = col("as_of") < lit(cutoff)
    snapshots, label_metrics = stage_with_metrics(
        _build_feature_snapshots(orders, cutoff, horizon_months),
        "buyer-snapshots",
        buyers=count_if(is_training),
        returned=count_if(is_training & col("bought_again")),
    )
    if 0 < label_metrics["returned"] < label_metrics["buyers"]:
        training_df = snapshots.filter(is_training).select(
            array_to_vector("features").alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        weights = enumerate(model.coefficients.toArray().tolist())
        log_odds = model.intercept + sum(
            weight * col("features")[i] for i, weight in weights
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit(
            (label_metrics["returned"] + 1) / (label_metrics["buyers"] + 2)
        )
    return snapshots.filter(~is_training).select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _build_feature_snapshots(
    orders: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build point-in-time buyer features and labels as of `cutoff` and `horizon_months` earlier."""
    as_of = col("as_of")
    order_age_days = datediff("as_of", "order_date")
    is_historical = order_age_days > 0
    is_recent = is_historical & (
        col("order_date") >= add_months(as_of, -horizon_months)
    )
    is_in_horizon = ~is_historical & (
        col("order_date") < add_months(as_of, horizon_months)
    )
    recency = F.min(when(is_historical, order_age_days))
    features = array(
        recency,
        log1p(recency),
        F.max(when(is_historical, order_age_days)),
        log1p(count_if(is_historical)),
        log1p(count_if(is_recent)),
    )
    snapshot_dates = array(add_months(lit(cutoff), -horizon_months), lit(cutoff))
    return (
        orders.withColumn("as_of", explode(snapshot_dates))
        .groupBy("customer_id", "as_of")
        .agg(
            bool_or(is_historical).alias("known"),
            features.alias("features"),
            bool_or(is_in_horizon).alias("bought_again"),
        )
        .filter("known")
    )
