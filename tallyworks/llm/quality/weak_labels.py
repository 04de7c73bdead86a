"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. Expectation-maximization (EM) estimates each
labeller's accuracy from their agreement, which turns the votes into probabilistic labels. These
train a hashed n-gram model, which also scores texts on which the labellers abstain or disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, lit, struct

from tallyworks.llm.batches import derive_columns
from tallyworks.llm.documents import doc_id, text_hash, get_document_text
from tallyworks.llm.quality.labellers import LABELLERS, Labeller
from tallyworks.llm.quality.linear import (
    MAX_TRAINING_ROWS,
    LinearScorer,
    fit_scorer,
    sigmoid,
)
from tallyworks.llm.quality.texts import TextBatch
from tallyworks.operators.rows import deduplicate_by_key
from tallyworks.sources.workspace import discarding_staged, stage

# Estimates are initialized to the prior and smoothed towards it with this document pseudo-count.
_PRIOR, _PRIOR_WEIGHT = 0.8, 10

# Assume labellers are better than chance, which makes the classes identifiable, but never perfect.
_ACCURACY_RANGE = (0.55, 0.995)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of a corpus (`good_share`) and each labeller's accuracy when it votes."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Run EM on the distinct vote patterns in `votes`, weighted by `doc_counts`."""
        model = cls(_PRIOR, np.full(votes.shape[1], _PRIOR))
        for _ in range(1000):
            posteriors = sigmoid(
                _logit(model.good_share) + votes @ _logit(model.accuracies)
            )
            expected_correct = (doc_counts * posteriors) @ (votes > 0) + (
                doc_counts * (1 - posteriors)
            ) @ (votes < 0)
            accuracies = _compute_smoothed_rate(
                expected_correct, doc_counts @ (votes != 0)
            ).clip(*_ACCURACY_RANGE)
            model = cls(
                _compute_smoothed_rate(doc_counts @ posteriors, doc_counts.sum()),
                accuracies,
            )
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        weights = _logit(self.accuracies).tolist()
        weighted_votes = (votes[i] * weight for i, weight in enumerate(weights))
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))


def apply_labellers(
    docs: DataFrame, labellers: Mapping[str, Labeller] = LABELLERS
) -> DataFrame:
    """Return each row's `text_hash` and array of `votes`, in labeller order."""

    def compute_votes(batch: pa.Array) -> list:
        texts = TextBatch(batch)
        return [
            np.column_stack(
                [labeller.votes(texts) for labeller in labellers.values()]
            ).tolist()
        ]

    return derive_columns(
        docs, [text_hash()], get_document_text(), compute_votes, "votes array<tinyint>"
    )


def train_without_labels(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_rows: int = MAX_TRAINING_ROWS,
) -> tuple[LinearScorer, LabelModel]:
    """Train a scorer on the labellers' weighted votes, and return it with the label model.

    Accuracies are estimated from all documents, aggregated into counts of at most 3^labellers
    vote patterns. The scorer is fitted on at most `training_rows` distinct texts, sampled by
    hash. If all labellers abstain on a text, such as a very short one, its target is the class
    prior of the corpus.
    """
    with discarding_staged(docs.sparkSession):
        votes_df = stage(apply_labellers(docs, labellers), "votes")
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        model = LabelModel.estimate(
            np.array([votes for votes, _ in pattern_counts]).reshape(
                -1, len(labellers)
            ),
            np.array([doc_count for _, doc_count in pattern_counts]),
        )
        targets_df = votes_df.select(
            "text_hash", model.posterior(col("votes")).alias("target")
        )
        sampled_df = (
            targets_df.distinct().orderBy("text_hash", "target").limit(training_rows)
        )
        examples_df = docs.select(text_hash(), "text").join(
            broadcast(sampled_df), "text_hash"
        )
        return (
            fit_scorer(
                deduplicate_by_key(examples_df, ["text_hash"], ["target", "text"])
            ),
            model,
        )


def classify(
    docs: DataFrame, scorer: LinearScorer, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `probability` of being good and `kept` flag.

    A text without words has probability 0.
    """
    scored_df = _score_documents(docs, doc_id(), scorer)
    return scored_df.withColumn("kept", col("probability") >= min_probability)


def filter_by_quality(
    docs: DataFrame, scorer: LinearScorer, min_probability: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `classify` keeps, in one pass without a shuffle."""
    scored_df = _score_documents(docs, struct("*").alias("row"), scorer)
    return scored_df.filter(col("probability") >= min_probability).select("row.*")


def _score_documents(
    docs: DataFrame, passthrough_column: Column, scorer: LinearScorer
) -> DataFrame:
    def score_batch(batch: pa.Array) -> list[np.ndarray]:
        return [scorer.probabilities(TextBatch(batch))]

    return derive_columns(
        docs,
        [passthrough_column],
        get_document_text(),
        score_batch,
        "probability double",
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _compute_smoothed_rate(
    successes: np.ndarray | float, trials: np.ndarray | float
) -> np.ndarray | float:
    return (successes + _PRIOR * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)
