"""Text statistics match a reference, and both quality models are accurate on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.documents import read_corpus_table
from tallyworks.llm.quality import ngrams, rules, weak_labels
from tallyworks.llm.quality.linear import LinearScorer, fit_scorer
from tallyworks.llm.quality.texts import TextBatch
from tallyworks.llm.quality.weak_labels import LabelModel
from tests.llm.corpus import (
    make_edge_case_texts,
    documents,
    junk,
    make_edge_case_rows,
    prose,
)
from tests.support import to_multiset, data_dir, make_df, to_tuples

LABELS = "doc_id bigint, quality int"
ACCEPT_ALL_SCORER = LinearScorer(np.zeros(ngrams.NUM_FEATURES, np.float32), 1.0)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_and_thresholds_on_edge_case_rows(spark):
    passage, filler = prose(1, 15), prose(2, 70)
    texts = [
        *map(junk, range(4)),
        *["a " * n for n in (7, 8, 8, 9, 1)],
        *[prose(3, n) for n in (19, 20)],
        f"{passage} {filler} {passage}",
        f"{passage} {filler.split(maxsplit=1)[1]} {passage}",
        "x\nx\r\nx\n \n \n\n\n#<>\nx",
    ]
    rows = make_edge_case_rows() + [(i, text, None) for i, text in enumerate(texts)]
    result = to_tuples(rules.apply_rules(documents(spark, rows), ACCEPT_ALL_SCORER))
    assert [row[:7] for row in result] == [
        (row[0], *reference_counts(row[1] or "")) for row in rows
    ]
    assert all(kept != failed for *_, failed, kept, _ in result)
    assert [row[6] for row in result[-5:-1]] == [True, False, False, True]


def test_batch_scores_match_per_document_training_vectors():
    texts = ["", *make_edge_case_texts(50), junk(3), prose(1), ""]
    weights = (
        np.random.default_rng(0).normal(size=ngrams.NUM_FEATURES).astype(np.float32)
    )
    vectors = [
        next(ngrams.iter_sparse_vectors(TextBatch(pa.array([text])))) for text in texts
    ]
    expected = [weights[features] @ values for features, values in vectors]
    assert ngrams.compute_weighted_sums(
        TextBatch(pa.array(texts)), weights
    ) == pytest.approx(expected, abs=1e-5)


@pytest.fixture(scope="module")
def corpus(spark):
    return [
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    ]


def compute_retention_rates(predictions, labels):
    """Return the fractions of low-quality and high-quality documents that are retained."""
    return (
        predictions.join(labels, "doc_id")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
        .tolist()
    )


def test_rules_on_held_out_labels(corpus):
    docs, labels = corpus
    scorer = rules.train_on_labels(
        docs, labels.where("doc_id % 2 = 0"), training_rows=1500
    )
    predictions = rules.apply_rules(docs, scorer, min_words=0, max_repeat_percent=100)
    false_positive_rate, recall = compute_retention_rates(
        predictions, labels.where("doc_id % 2 = 1")
    )
    assert false_positive_rate < 0.03 and recall > 0.995


def test_weak_supervision_on_held_out_labels(corpus):
    docs, labels = corpus
    scorer, model = weak_labels.train_without_labels(docs, training_rows=1500)
    false_positive_rate, recall = compute_retention_rates(
        weak_labels.classify(docs, scorer), labels
    )
    assert false_positive_rate < 0.03 and recall > 0.995
    assert model.good_share == pytest.approx(
        labels.toPandas()["quality"].mean(), abs=0.02
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = np.random.default_rng(1)
    examples = [(prose(i), float(rng.random() < 0.8)) for i in range(700)]
    examples += [(junk(i), float(rng.random() < 0.3)) for i in range(700)]
    scorer = fit_scorer(make_df(spark, "text string, target double", examples))
    for make_text, rate in ((prose, 0.8), (junk, 0.3)):
        probabilities = scorer.probabilities(
            TextBatch(pa.array(map(make_text, range(5000, 5300))))
        )
        assert probabilities.mean() == pytest.approx(rate, abs=0.12)


def test_em_recovers_the_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.015
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], True),
        ([(None, 0), (1, None), (999, 0)], True),
        ([(1, 1), (1, 1), (2, 1)], True),
        ([(1, 0), (2, 0)], False),
    ],
)
def test_rules_with_missing_or_single_class_labels(spark, labels, kept):
    docs = documents(spark, [(i % 3, prose(i), None) for i in range(5)])
    scorer = rules.train_on_labels(docs, make_df(spark, LABELS, labels))
    assert {row.kept for row in rules.apply_rules(docs, scorer).collect()} == {kept}


def test_filter_preserves_clean_rows_regardless_of_partitioning(spark):
    clean_rows = [(None if i < 2 else i, prose(i, 4 + i), "a") for i in range(150)]
    bad_rows = [
        *((i, junk(i), "a") for i in range(40)),
        (7, None, None),
        (8, " ", None),
    ]
    docs = documents(spark, clean_rows + bad_rows + clean_rows[:3])
    scorer, _ = weak_labels.train_without_labels(docs)
    assert to_multiset(weak_labels.filter_by_quality(docs, scorer)) == to_multiset(
        documents(spark, clean_rows + clean_rows[:3])
    )
    retrained, _ = weak_labels.train_without_labels(docs.repartition(7))
    assert (
        np.array_equal(retrained.weights, scorer.weights)
        and retrained.bias == scorer.bias
    )


def test_filter_retains_all_rows_of_clean_corpus(spark):
    docs = documents(spark, [(i, prose(i, 1 + i), "a") for i in range(100)])
    scorer, _ = weak_labels.train_without_labels(docs)
    assert weak_labels.filter_by_quality(docs, scorer).count() == 100


def test_filter_retains_short_texts_when_only_junk_has_weak_labels(spark):
    short_rows = [(i, prose(i, 4), "a") for i in range(6)]
    docs = documents(spark, [*short_rows, (9, "again " * 5000, "a")])
    scorer, _ = weak_labels.train_without_labels(docs)
    assert {
        row.doc_id for row in weak_labels.filter_by_quality(docs, scorer).collect()
    } >= {*range(6)}


def test_model_save_load_round_trip(spark, tmp_path):
    scorer = LinearScorer(np.arange(ngrams.NUM_FEATURES, dtype=np.float32), -0.5)
    scorer.save(spark, str(tmp_path / "model"))
    loaded = LinearScorer.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.weights, scorer.weights) and loaded.bias == scorer.bias
