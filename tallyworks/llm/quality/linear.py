"""Logistic regression on hashed n-grams: fitted on the executors, then calibrated."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from tallyworks.llm.batches import derive_columns, distribute_package, slices
from tallyworks.llm.documents import get_document_text
from tallyworks.llm.quality import ngrams
from tallyworks.llm.quality.texts import TextBatch
from tallyworks.sources.workspace import discarding_staged, stage_with_metrics

# Default limit on the number of labelled documents used for training and calibration.
MAX_TRAINING_ROWS = 8000

# One of this many folds is held out for calibration.
_NUM_FOLDS = 5

_ROWS_PER_TASK = 1500
_INVERSE_REGULARIZATION = 1500.0

# Approximate number of update steps, and maximum number of epochs, per task.
_STEPS, _MOST_EPOCHS = 15_000, 100

# Value of the constant intercept feature, roughly the norm of a text's feature vector.
_INTERCEPT_SCALING = 0.2


@dataclass(frozen=True)
class LinearScorer:
    """A linear quality model: the log odds are n-gram frequencies times `weights`, plus `bias`."""

    weights: np.ndarray
    bias: float

    def log_odds(self, texts: TextBatch) -> np.ndarray:
        """Return the log odds that each text is good."""
        return ngrams.compute_weighted_sums(texts, self.weights) + self.bias

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is good, or 0 if it has no words."""
        return sigmoid(self.log_odds(texts)) * (texts.n_words > 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later data can be scored consistently."""
        table = pa.table({"weights": [self.weights], "bias": [self.bias]})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScorer":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow()
        return cls(table["weights"][0].values.to_numpy(), table["bias"][0].as_py())


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_scorer(examples_df: DataFrame) -> LinearScorer:
    """Fit on a bounded DataFrame of `text` and `target`, the probability that the text is good.

    One model is fitted per partition in parallel, and the models are averaged. Scores are then
    calibrated with Platt scaling on a holdout set. With no examples, the model predicts 0.5;
    with examples of only one class, it always predicts that class.
    """
    spark = examples_df.sparkSession
    split_key = F.abs(xxhash64("text") % (1 << 62)).alias("lot")
    with discarding_staged(spark):
        examples_df, class_counts = stage_with_metrics(
            examples_df.select(
                split_key, col("target").cast("double"), get_document_text()
            ),
            "examples",
            good=count_if(col("target") >= 0.5),
            bad=count_if(col("target") < 0.5),
        )
        prior = math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1))
        scorer = LinearScorer(np.zeros(ngrams.NUM_FEATURES, np.float32), prior)
        if not (class_counts["good"] and class_counts["bad"]):
            return scorer
        is_holdout = col("lot") % _NUM_FOLDS == 0
        num_partitions = math.ceil(
            (class_counts["good"] + class_counts["bad"]) / _ROWS_PER_TASK
        )
        scorer = (
            _fit_and_average(examples_df.filter(~is_holdout), num_partitions, prior)
            or scorer
        )
        return _calibrate(scorer, examples_df.filter(is_holdout))


def _fit_and_average(
    train_df: DataFrame, num_partitions: int, prior: float
) -> LinearScorer | None:
    def fit(partition: pa.Table) -> pa.Table:
        model = _fit_partition(
            partition.sort_by([("lot", "ascending"), ("target", "ascending")]), prior
        )
        return pa.table(
            {
                "task": partition["task"][:1],
                "weights": [model.weights],
                "bias": [model.bias],
            }
        )

    distribute_package(train_df.sparkSession)
    keyed_df = train_df.select(
        pmod(F.hash("lot"), lit(num_partitions)).alias("task"), "*"
    )
    grouped = keyed_df.repartitionById(num_partitions, "task").groupBy("task")
    models = grouped.applyInArrow(
        fit, "task int, weights array<float>, bias double"
    ).toArrow()
    if not len(models):
        return None
    _, weights, biases = (
        column.to_numpy() for column in models.sort_by("task").columns
    )
    return LinearScorer(np.stack(weights).mean(axis=0), float(biases.mean()))


def _fit_partition(partition: pa.Table, prior: float) -> LinearScorer:
    """Fit L2-regularized logistic regression by dual coordinate ascent (no learning rate needed)."""
    batches = slices(iter(partition.select(["text"]).to_batches()))
    vectors = [
        vector
        for batch in batches
        for vector in ngrams.iter_sparse_vectors(TextBatch(batch["text"]))
    ]
    targets = partition["target"].to_numpy()
    duals = np.zeros(len(partition))
    weights = np.zeros(ngrams.NUM_FEATURES, np.float32)
    bias = prior
    rng = np.random.default_rng(0)
    epochs = min(math.ceil(_STEPS / len(partition)), _MOST_EPOCHS)
    for row in np.concatenate([rng.permutation(len(partition)) for _ in range(epochs)]):
        indices, values = vectors[row]
        active_weights = weights.take(indices)
        error = (
            targets[row] - sigmoid((active_weights * values).sum() + bias) - duals[row]
        )
        step = error / (
            1
            + _INVERSE_REGULARIZATION
            * (np.square(values).sum() + _INTERCEPT_SCALING**2)
            / 4
        )
        duals[row] += step
        weights.put(
            indices,
            active_weights + np.float32(_INVERSE_REGULARIZATION * step) * values,
        )
        bias += _INVERSE_REGULARIZATION * step * _INTERCEPT_SCALING**2
    return LinearScorer(weights, float(bias))


def _calibrate(scorer: LinearScorer, holdout_df: DataFrame) -> LinearScorer:
    """Apply Platt scaling, regularized so that a small holdout set has little effect."""
    scored_df = derive_columns(
        holdout_df,
        ["target"],
        col("text"),
        lambda batch: [scorer.log_odds(TextBatch(batch))],
        "score double",
    )
    targets, scores = np.array(sorted(scored_df.collect())).reshape(-1, 2).T
    num_positive = targets.sum()
    num_negative = (1 - targets).sum()
    if min(num_positive, num_negative) < 1:
        return scorer
    # Platt's target smoothing keeps the slope finite if the classes are separable.
    targets = targets * (num_positive + 1) / (num_positive + 2) + (1 - targets) / (
        num_negative + 2
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    identity_params = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian guarantees that updates never overshoot.
    inverse_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = identity_params
    for _ in range(2000):
        gradient = (
            design.T @ (sigmoid(design @ params) - targets) + params - identity_params
        )
        params = params - inverse_hessian @ gradient
    slope, intercept = params.tolist()
    return LinearScorer(scorer.weights * slope, scorer.bias * slope + intercept)
