"""Tests for secret detection and false-positive filtering. All keys and passwords are fake."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, when

from tallyworks.llm.credentials import features, scan
from tallyworks.llm.credentials.candidates import find_candidates
from tallyworks.llm.credentials.forest import Forest
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import to_multiset, executed_plan, make_df, to_tuples

KEY = "q7Zk2Lw9Xv4Rb8Tn3Hc6"
PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{KEY}\n{KEY}==\n-----END RSA PRIVATE KEY-----"


def test_finds_candidates_with_offsets_and_context(spark):
    expected = {
        f"😀é {KEY}, then {KEY}==.": [KEY, f"{KEY}=="],
        'Password = "hun!ter2" and pwd: abc': ["hun!ter2"],
        f"A_VERY_LONG_SECRET_KEY={KEY}": ["A_VERY_LONG_SECRET_KEY", KEY],
        "db://admin:s3cr3t@host and http://host:8080/x": ["s3cr3t"],
        f"key: {PEM} after": [PEM],
        f"{KEY}.{KEY}.{KEY}. Next": [f"{KEY}.{KEY}.{KEY}"],
        "Incomprehensibilities are internationalization": [],
        " ".join(f"{i:016}" for i in range(3000)): [f"{i:016}" for i in range(3000)],
    }
    rows = [(i, text, None) for i, text in enumerate(expected)]
    candidates = find_candidates(documents(spark, rows)).collect()
    for i, (text, values) in enumerate(expected.items()):
        doc_candidates = [row for row in candidates if row.doc_id == i]
        assert [row.value for row in doc_candidates] == values
        assert all(
            text.startswith(row.value + row.after, row.start) for row in doc_candidates
        )
        assert all(text.endswith(row.before, 0, row.start) for row in doc_candidates)


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    expected = {"Sunflowerpot": 1.0, "xxflowerxx": 0.6, "q7Zk": 0.0, "": 0.0, None: 0.0}
    df = make_df(
        spark, "value string, path string, before string, after string", zip(expected)
    )
    coverage = features.build_features(["sunflower", "flower", "werpot", "it's"])[
        "dictionary_coverage"
    ]
    assert dict(to_tuples(df.select("value", coverage))) == expected


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    rows = [
        (1, "tent tent, rope. Tent is lamp tent9", None),
        (2, "rope tent", None),
        (3, None, None),
    ]
    assert features.build_dictionary(documents(spark, rows), 2) == ["tent", "rope"]


def test_vote_share_matches_spark_ml_tree_predictions(spark):
    rng = random.Random(1)
    points = [[rng.uniform(-1e-5, 1e-5), rng.random()] for _ in range(100)]
    rows = [
        (point, float((point[0] > 0) != (point[1] > rng.random()))) for point in points
    ]
    examples = make_df(spark, "features array<double>, label double", rows)
    vectors = examples.withColumn("features", array_to_vector("features"))
    trees = RandomForestClassifier(numTrees=3, maxDepth=4, seed=0).fit(vectors).trees
    expected = [
        (sum(tree.predict(Vectors.dense(x)) for tree in trees) / 3,) for x in points
    ]
    forest = Forest.fit(examples, trees=3, depth=4)
    assert to_tuples(examples.select(forest.vote_share(col("features")))) == expected


def make_synthetic_lines(seed, count):
    """Yield document rows with one candidate each. Rows with even IDs contain a secret."""
    rng = random.Random(seed)
    for doc_id in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        name = rng.choice(["token", "api_key", "secret"])
        path = "app/config.py"
        if doc_id % 8 == 1:
            name = rng.choice(["commit", "checksum"])
        elif doc_id % 8 == 3:
            value = "_".join(rng.sample(features.CODE_WORDS, 4))
        elif doc_id % 8 == 5:
            path = "tests/fixtures.py"
        elif doc_id % 8 == 7:
            value = "x" * len(value)
        yield doc_id, f'{prose(doc_id, 9)} {name} = "{value}" {prose(doc_id, 4)}', path


@pytest.fixture(scope="module")
def model(spark):
    candidates = find_candidates(documents(spark, list(make_synthetic_lines(1, 600))))
    labels = when(col("doc_id") > 10, col("doc_id") % 2 == 0)
    return scan.train_on_findings(
        candidates.withColumn("is_secret", labels), trees=15, depth=6
    )


def test_classifies_held_out_candidates_by_value_path_and_context(spark, model):
    findings = scan.find_secrets(
        documents(spark, list(make_synthetic_lines(2, 400))), model
    )
    assert not re.search("Python|Pandas|MapInArrow|Exchange", executed_plan(findings))
    assert len({row.doc_id for row in findings.collect()} ^ set(range(0, 400, 2))) <= 4


def test_edge_case_rows_are_not_flagged_and_findings_are_redacted(spark, model):
    text = f'{prose(1, 30_000)} token = "{KEY}{KEY[:9]}"'
    secret_rows = [(None, text, "app/config.py")] * 2
    findings = scan.find_secrets(
        documents(
            spark, [*make_edge_case_rows(), *secret_rows, (1, "x9" * 50_000, None)]
        ),
        model,
    )
    spans = findings.select("doc_id", "start", "length", "hint")
    assert to_multiset(spans) == {(None, text.index(KEY), 29, KEY[:4]): 2}


def test_training_requires_both_classes(spark):
    candidates = find_candidates(documents(spark, [(1, KEY, None)]))
    with pytest.raises(ValueError, match="both"):
        scan.train_on_findings(candidates.withColumn("is_secret", lit(True)))
