"""Train the false-positive filter and use it to scan a corpus for secrets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, left, length, lit, sha2, xxhash64

from tallyworks.llm.credentials.candidates import find_candidates
from tallyworks.llm.credentials.features import build_features
from tallyworks.llm.credentials.forest import Forest
from tallyworks.operators.rows import add_columns_with_pushdown_barrier
from tallyworks.sources.workspace import discarding_staged, stage_with_metrics

# Default limit on the number of labelled findings used for training.
MAX_TRAINING_FINDINGS = 50_000

_FINDING_COLUMNS = ("value", "path", "before", "after")


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's `probability` of being a secret: the fraction of positive votes."""
        features_df = candidates.withColumn(
            "_features", array(*build_features(self.dictionary).values())
        )
        probability = self.forest.vote_share(col("_features"))
        scored_df = add_columns_with_pushdown_barrier(
            features_df, ["_features"]
        ).withColumn("probability", probability)
        return add_columns_with_pushdown_barrier(
            scored_df.drop("_features"), ["probability"]
        )


def train_on_findings(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    training_rows: int = MAX_TRAINING_FINDINGS,
    trees: int = 40,
    depth: int = 10,
) -> SecretModel:
    """Train a model on `find_candidates` output that has been labelled with `is_secret`.

    Unlabelled and duplicate rows are dropped, then at most `training_rows` are sampled by
    hash. The sample must contain both classes.
    """
    labelled_df = findings.select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    sample_key = xxhash64(*labelled_df.columns).alias("lot")
    sample_df = (
        labelled_df.dropna(subset="label")
        .distinct()
        .orderBy(sample_key)
        .limit(training_rows)
    )
    feature_array = array(*build_features(dictionary).values()).alias("features")
    with discarding_staged(findings.sparkSession):
        training_df, label_metrics = stage_with_metrics(
            sample_df.select(feature_array, "label"),
            "findings",
            low=F.min("label"),
            high=F.max("label"),
        )
        if label_metrics["low"] == label_metrics["high"]:
            raise ValueError("training needs both true and false findings")
        return SecretModel(Forest.fit(training_df, trees, depth), dictionary)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the candidates that the model classifies as secrets, in one pass without a shuffle.

    Each finding has its `doc_id`, the `start` and `length` of its span in code points, and its
    `probability`. To avoid leaking secrets, the value is reported only as a short prefix
    (`hint`) and a hash (`value_sha256`). Null and empty texts produce no findings, and
    duplicate rows produce duplicate findings.
    """
    scored_df = model.score(find_candidates(docs, path_column))
    return scored_df.filter(col("probability") >= min_probability).select(
        "doc_id",
        "start",
        length("value").alias("length"),
        "probability",
        left("value", least(lit(4), (length("value") / 5).cast("int"))).alias("hint"),
        sha2("value", 256).alias("value_sha256"),
    )
