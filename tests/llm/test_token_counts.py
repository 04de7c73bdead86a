"""Token counts from composed state maps match the tokenizers library for any chunk boundaries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tallyworks.llm.queries import COUNT_TOKENIZER, SHARD_TOKENIZER
from tallyworks.llm.tokens import counts, transducer, vocabulary
from tallyworks.llm.tokens.transducer import TransducerState, Transducer
from tallyworks.llm.tokens.vocabulary import read_tokenizer
from tests import support
from tests.llm.corpus import make_edge_case_texts, documents, make_edge_case_rows, prose
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(COUNT_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return counts.ChunkCounter(read_tokenizer(COUNT_TOKENIZER))


def compute_state_maps(counter, text, chunk_size):
    data = text.encode()
    return counter.state_maps(
        pa.array(
            [data[i : i + chunk_size] for i in range(0, len(data) + 1, chunk_size)]
        )
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 1000])
def test_counts_are_independent_of_chunk_boundaries(counter, library_count, size):
    for text in make_edge_case_texts(1200):
        assert counter.running_counts(compute_state_maps(counter, text, size))[
            -1
        ] == library_count(text), text


@settings(deadline=None, database=None, max_examples=300)
@given(text=st.text(), size=st.integers(1, 20))
def test_counts_match_library_on_arbitrary_unicode(counter, library_count, text, size):
    assert counter.running_counts(compute_state_maps(counter, text, size))[
        -1
    ] == library_count(text)


def test_composition_is_associative(counter):
    maps = compute_state_maps(counter, "".join(make_edge_case_texts(100)), 6)
    compose = counter.compose
    for a, b, c in zip(maps, maps[1:], maps[2:]):
        assert compose(compose(a, b), c) == compose(a, compose(b, c))


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_preserves_order(length):
    letters = "abcdefghi"[:length]
    assert counts.prefix_scan(letters, str.__add__) == [
        letters[: n + 1] for n in range(length)
    ]


@pytest.mark.parametrize("unit", ["a", "-", "0", "\n", "ha", "é"])
def test_state_stays_bounded_for_very_long_words(library_count, unit):
    state_machine = Transducer(read_tokenizer(COUNT_TOKENIZER))
    state, emitted = state_machine.run(TransducerState(), unit.encode() * 5001)
    assert len(state.unsettled) < 200
    assert emitted + state_machine.finish(state) == library_count(unit * 5001)


def test_cache_eviction_does_not_change_counts(library_count, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_TRANSITIONS", 7)
    monkeypatch.setattr(vocabulary, "_MOST_SEGMENTS", 7)
    small_cache_counter = counts.ChunkCounter(read_tokenizer(COUNT_TOKENIZER))
    for text in map(prose, range(5)):
        assert small_cache_counter.running_counts(
            compute_state_maps(small_cache_counter, text, 100)
        )[-1] == library_count(text)


def test_counts_match_library_on_edge_case_rows(spark, library_count):
    result = counts.count_tokens(
        documents(spark, make_edge_case_rows()), COUNT_TOKENIZER, chunk_bytes=97
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in texts
    ]
    assert to_multiset(result.drop("running_tokens")) == to_multiset(expected)


@pytest.mark.parametrize("text", ["one chunk", prose(1)], ids=["short", "long"])
def test_duplicate_rows_are_distributed_across_partitions(spark, library_count, text):
    docs = spark.range(600, numPartitions=12).withColumns(
        {"doc_id": lit(7), "text": lit(text)}
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = counts.count_tokens(docs, COUNT_TOKENIZER, chunk_bytes=97)
        result = counts_df.withColumn("task", spark_partition_id()).toPandas()
    assert list(result["n_tokens"]) == [library_count(text)] * 600
    assert result["task"].nunique() > 2


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        counts.count_tokens(documents(spark, []), SHARD_TOKENIZER)
