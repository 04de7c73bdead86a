"""Tests that apportionment matches sequential allocation and every shard meets its mix targets."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.llm import mixing
from tallyworks.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallyworks.llm.mixing import MixtureConfig
from tests.llm.corpus import documents
from tests.support import to_multiset, settings, to_tuples

RECIPE = MixtureConfig(
    {"a": 1, "b": 9, None: 2, "blank": 3}, scale=1.2, block_words=8, shard_blocks=100
)


def rows():
    """Build rows where source `a` is largest, `b` cannot fill its share and `c` has no weight."""
    rng = random.Random(1)
    sources = ["a"] * 150 + ["b"] * 20 + [None] * 80 + ["c"] * 20
    base_rows = [
        (i, "w " * rng.randint(0, 60), source) for i, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "x y z", "b"),
        (900, None, "blank"),
        (901, "w " * 3000, "a"),
        (0, "again", "b"),
    ]
    return base_rows + edge_cases + [base_rows[151]] * 2


def reference_apportionment(votes, seats, max_seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        eligible = [i for i in range(len(votes)) if allocated[i] < max_seats[i]]
        allocated[
            max(eligible, key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1))
        ] += 1
    return allocated


@pytest.mark.parametrize("seed", range(30))
def test_sainte_lague_matches_reference_with_ties_and_caps(seed):
    rng = random.Random(seed)
    votes = [1, *rng.choices([0, 1, 3, 5, 7, 9, 15, 21, 1000], k=6)]
    max_seats = [rng.randint(1, 25) * (vote > 0) for vote in votes]
    for seats in range(sum(max_seats) + 1):
        result = allocate_sainte_lague(
            np.array(votes, float), seats, np.array(max_seats)
        )
        assert result.tolist() == reference_apportionment(votes, seats, max_seats)


def test_sainte_lague_scales_to_large_seat_counts():
    seats = allocate_sainte_lague(
        np.array([5.0, 2.0, 1.0]), 8 * 10**12 + 1, np.full(3, 10**13)
    )
    assert seats.tolist() == [5 * 10**12 + 1, 2 * 10**12, 10**12]


def test_excess_over_cap_is_redistributed():
    weights = [Fraction(weight) for weight in (5, 2, 1, 0)]
    assert allocate_capped_shares(Fraction(80), weights, [20, 30, 99, 99]) == [
        20,
        30,
        30,
        0,
    ]
    assert allocate_capped_shares(Fraction(80), weights, [99, 99, 99, 99]) == [
        50,
        20,
        10,
        0,
    ]
    assert allocate_capped_shares(Fraction(80), weights, [1, 0, 2, 99]) == [1, 0, 2, 0]


@pytest.fixture(scope="module")
def mixture(spark):
    return mixing.plan_mixture(documents(spark, rows()), RECIPE)


@pytest.fixture(scope="module")
def taken(mixture):
    return mixture.per_document().collect()


def test_source_totals_are_within_one_block_of_targets(taken):
    assert to_multiset((row.doc_id, row.size) for row in taken) == to_multiset(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows()
    )
    sizes = {row.source: row.source_size for row in taken}
    remaining_words = (
        1.2 * sum(row.size for row in taken) - 2 * sizes["b"] - 2 * sizes[None]
    )
    targets = {
        "a": remaining_words,
        "b": 2 * sizes["b"],
        None: 2 * sizes[None],
        "c": 0,
        "blank": 0,
    }
    assert {row.source: row.target for row in taken} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in taken if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) < RECIPE.block_words
        doc_epochs = [row.taken / row.size for row in source_rows] or [0]
        assert max(doc_epochs) <= min(2, min(doc_epochs) + 1)
        assert sum(epochs % 1 > 0 for epochs in doc_epochs) <= 2


def test_full_shards_have_proportional_source_quotas(mixture):
    quotas = mixture.quotas.join(mixture.sources, "source_no").toPandas()
    full_shards = quotas[quotas["shard"] < quotas["shard"].max()]
    assert set(full_shards.groupby("shard")["blocks"].sum()) == {RECIPE.shard_blocks}
    expected = (
        RECIPE.shard_blocks
        * full_shards["target"]
        / full_shards.groupby("source_no")["target"].max().sum()
    )
    assert (full_shards["blocks"] - expected).abs().max() < 2


def test_placements_fill_shards_and_stay_within_document_bounds(mixture, taken):
    placements = mixture.placements().collect()
    doc_sizes = {(row.doc_id, row.text_hash): row.size for row in taken}
    words_per_shard = Counter()
    for row in placements:
        assert (
            0
            <= row.first_word
            < row.first_word + row.words
            <= doc_sizes[row.doc_id, row.text_hash]
        )
        words_per_shard[row.shard] += row.words
    assert words_per_shard.total() == sum(row.taken for row in taken)
    assert {words_per_shard[shard] for shard in range(max(words_per_shard) - 1)} == {
        800
    }


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, taken):
    docs = documents(spark, rows()[::-1]).repartition(5)
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert to_multiset(
            mixing.plan_mixture(docs, RECIPE).per_document()
        ) == to_multiset(taken)
    assert to_multiset(
        mixing.plan_mixture(docs, replace(RECIPE, seed=1)).per_document()
    ) != to_multiset(taken)


def test_splitting_skewed_duplicates_preserves_results(spark):
    docs = documents(spark, rows() + [(7, "once more", "a")] * 150).repartition(6)
    split, unsplit = (
        mixing.plan_mixture(docs, RECIPE, threshold) for threshold in (50, 10_000)
    )
    assert any("hot-ranges" in file for file in split.rings.inputFiles())
    assert to_multiset(split.rings) == to_multiset(unsplit.rings)


def test_mixed_rows_are_unchanged_and_replicated_as_planned(spark, taken):
    docs = documents(spark, rows())
    mixed = to_tuples(mixing.mix_documents(docs, RECIPE))
    assert set(mixed) <= set(to_tuples(docs))
    expected_ids = [
        [row.doc_id] * int(row.taken / row.size + 0.5) for row in taken if row.size
    ]
    assert Counter(row[0] for row in mixed) == Counter(sum(expected_ids, []))


def test_heavily_duplicated_row_is_distributed_across_partitions(spark):
    row_counts = {1: 1, 2: 16, 3: 17, 4: 512, 5: 2_500}
    docs = documents(
        spark, [(i, "once more", "a") for i in Counter(row_counts).elements()]
    )
    mixed = mixing.mix_documents(docs, replace(RECIPE, scale=2))
    assert mixed.columns == docs.columns
    assignments = to_tuples(mixed.select("doc_id", spark_partition_id()))
    assert Counter(doc_id for doc_id, _ in assignments) == {
        i: 2 * n for i, n in row_counts.items()
    }
    assert (
        max(Counter(partition for _, partition in assignments).values())
        < len(assignments) / 2
    )


def test_raises_when_source_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 4)
    with pytest.raises(ValueError, match="sources"):
        mixing.plan_mixture(documents(spark, rows()), RECIPE)
