"""Quality rules: fixed thresholds on exact counts and on a trained model's probability."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallyworks.llm.batches import derive_columns
from tallyworks.llm.documents import doc_id, get_document_text
from tallyworks.llm.quality.linear import MAX_TRAINING_ROWS, LinearScorer, fit_scorer
from tallyworks.llm.quality.texts import TextBatch
from tallyworks.operators.joins import semi_join
from tallyworks.operators.rows import deduplicate_by_key

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def train_on_labels(
    docs: DataFrame, labels: DataFrame, training_rows: int = MAX_TRAINING_ROWS
) -> LinearScorer:
    """Train a calibrated model on `labels`, which assign a `quality` of 0 or 1 to some `doc_id`s.

    Uses at most `training_rows` documents, sampled by a hash of their ids. Null labels and
    labels for unknown documents are ignored, multiple labels for an id are averaged, and an id
    with multiple texts is deduplicated to the first in byte order.
    """
    targets_df = labels.groupBy(doc_id()).agg(
        avg(col("quality").cast("double")).alias("target")
    )
    valid_df = semi_join(targets_df.dropna(), docs.select(doc_id()), "doc_id")
    sampled_df = valid_df.orderBy(xxhash64("doc_id")).limit(training_rows)
    examples_df = docs.select(doc_id(), "text").join(broadcast(sampled_df), "doc_id")
    return fit_scorer(deduplicate_by_key(examples_df, ["doc_id"], ["text"]))


def apply_rules(
    docs: DataFrame,
    scorer: LinearScorer,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, counts and `kept` flag, in one pass without a shuffle.

    The counts come from `TextBatch`. `base_failed` is true if a text is too short (including
    null and empty texts) or too many of its words are in repeated n-grams. Any other text is
    kept if its `probability` of being good is at least `min_probability`.
    """

    def evaluate_batch(batch: pa.Array) -> list:
        texts = TextBatch(batch)
        is_repetitive = 100 * texts.n_repeat_words > max_repeat_percent * texts.n_words
        base_failed = (texts.n_words < min_words) | is_repetitive
        probability = scorer.probabilities(texts)
        passes_rules = ~base_failed & (probability >= min_probability)
        return [
            *(getattr(texts, column) for column in _COUNT_COLUMNS),
            base_failed,
            passes_rules,
            probability,
        ]

    count_fields = ", ".join(f"{column} bigint" for column in _COUNT_COLUMNS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, probability double"
    return derive_columns(docs, [doc_id()], get_document_text(), evaluate_batch, schema)
