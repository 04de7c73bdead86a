"""A model that predicts the rating a user would give a movie."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import stage

LOWEST_RATING, HIGHEST_RATING = 1, 5


def split_by_time(ratings: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split complete, in-range ratings into those before `cutoff` (epoch seconds) and the rest."""
    valid_ratings = ratings.dropna().filter(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    return valid_ratings.filter(col("rated_at") < cutoff), valid_ratings.filter(
        col("rated_at") >= cutoff
    )


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: global `mean` + user bias (`generosity`) + movie bias (`appeal`)."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` rating column. Unknown users and movies have zero bias."""
        with_biases = lookup(
            lookup(df, self.users, "user_id", "left"), self.movies, "movie_id", "left"
        )
        prediction = self.mean + zeroifnull("generosity") + zeroifnull("appeal")
        clipped_prediction = least(
            greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING)
        )
        return with_biases.select(*df.columns, clipped_prediction.alias("predicted"))


def train(
    ratings: DataFrame, num_iterations: int = 2, shrinkage: float = 3.0
) -> RatingModel:
    """Fit the model by alternating ridge regression.

    Each bias update is one join and one aggregation, so the ratings of a popular movie or
    highly active user are never collected in one partition. `shrinkage` acts like that many
    extra average ratings, regularizing users and movies with few ratings towards the mean.
    """
    global_mean = (
        ratings.agg(avg("rating")).first()[0] or (LOWEST_RATING + HIGHEST_RATING) / 2
    )

    def fit_bias(
        df: DataFrame, key: str, bias_col: str, fixed_bias_col: str
    ) -> DataFrame:
        residual_sum = F.sum(col("rating") - global_mean - col(fixed_bias_col))
        return df.groupBy(key).agg(
            (residual_sum / (count("*") + shrinkage)).alias(bias_col)
        )

    with_user_bias = ratings.withColumn("generosity", lit(0.0))
    for _ in range(num_iterations):
        movie_biases = stage(
            fit_bias(with_user_bias, "movie_id", "appeal", fixed_bias_col="generosity"),
            "appeal",
        )
        user_biases = fit_bias(
            lookup(ratings, movie_biases, "movie_id"),
            "user_id",
            "generosity",
            fixed_bias_col="appeal",
        )
        with_user_bias = lookup(ratings, user_biases, "user_id")
    return RatingModel(global_mean, stage(user_biases, "generosity"), movie_biases)


def backtest(ratings: DataFrame, cutoff: int) -> DataFrame:
    """Train on ratings before `cutoff` and return `actual` and `predicted` for the rest."""
    train_ratings, test_ratings = split_by_time(ratings, cutoff)
    actual = test_ratings.groupBy("user_id", "movie_id").agg(
        avg("rating").alias("actual")
    )
    return train(train_ratings).predict(actual)
