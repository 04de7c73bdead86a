"""Wavelet shards round-trip the tokenizers library's IDs, and lookups match a plain list."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyworks.llm.queries import COUNT_TOKENIZER, SHARD_TOKENIZER
from tallyworks.llm.tokens.encoder import TokenIdEncoder
from tallyworks.llm.tokens.shards import TokenShards, write_shards
from tallyworks.llm.tokens.vocabulary import read_tokenizer
from tallyworks.llm.tokens.wavelet import WaveletMatrix
from tests.llm.corpus import (
    make_edge_case_texts,
    documents,
    id_order,
    make_edge_case_rows,
    prose,
)
from tests.support import to_multiset, settings, to_tuples

EOS_TOKEN_ID = 2


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [0, 1, 300, 70_000])
def test_wavelet_matrix_matches_plain_array(length, largest):
    values = (
        np.random.default_rng(length)
        .zipf(1.3, length)
        .clip(max=largest)
        .astype(np.uint32)
    )
    matrix = WaveletMatrix.build(values)
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(length)), values)
    for value in (-1, 0, 1, 2, largest, largest + 1, 1 << 40):
        positions = np.flatnonzero(values.astype(np.int64) == value)
        assert np.array_equal(
            matrix.locate(value, np.arange(matrix.count(value))), positions
        )
        in_range = (positions >= length // 3) & (positions < length // 2)
        assert matrix.count(value, length // 3, length // 2) == in_range.sum()


@pytest.mark.parametrize("file", [SHARD_TOKENIZER, COUNT_TOKENIZER])
def test_token_ids_match_library_without_truncation(file):
    punctuated = [f"A{char}s{char}\u0338b{char}{char} c" for char in string.punctuation]
    latin = [f"{letter} a{letter}{letter}B" for letter in map(chr, range(0x260))]
    texts = [*make_edge_case_texts(1500), *punctuated, *latin, prose(1, 500)]
    config = json.loads(read_tokenizer(file))
    expected = Tokenizer.from_str(json.dumps(config)).encode_batch(
        texts, add_special_tokens=False
    )
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    ids = TokenIdEncoder(json.dumps(config).encode())(pa.array(texts))
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("tokens") / "shards"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            documents(spark, make_edge_case_rows()),
            str(shard_dir),
            SHARD_TOKENIZER,
            EOS_TOKEN_ID,
            700,
        )
    return shard_dir


@pytest.fixture(scope="module")
def shards(spark, folder):
    return TokenShards(spark, str(folder))


@pytest.fixture(scope="module")
def stored(shards):
    rows = to_tuples(shards.documents().orderBy("start"))
    return [(*row[:3], tuple(np.frombuffer(row[3], "<u4").tolist())) for row in rows]


@pytest.fixture(scope="module")
def stream(stored):
    token_rows = [
        (doc_id, *token) for doc_id, _, _, ids in stored for token in enumerate(ids)
    ]
    return [(position, *row) for position, row in enumerate(token_rows)]


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(stored):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(SHARD_TOKENIZER))
    doc_ids, starts, sizes, ids = zip(*stored)
    assert to_multiset(zip(doc_ids, ids)) == to_multiset(
        (
            doc_id,
            (*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID),
        )
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert list(doc_ids) == sorted(doc_ids, key=id_order)
    assert list(sizes) == list(map(len, ids))
    assert list(starts) == [0, *np.cumsum(sizes)[:-1]]


def test_each_shard_is_one_compressed_file(folder):
    shard_metadata = [pq.read_metadata(path) for path in folder.glob("part-*")]
    assert len(shard_metadata) > 4
    assert {
        (metadata.num_rows, metadata.row_group(0).column(5).compression)
        for metadata in shard_metadata
    } == {(1, "ZSTD")}


def test_tokens_at_positions(shards, stream):
    positions = [-1, *range(0, len(stream), 37), len(stream)]
    assert to_multiset(shards.tokens_at(positions)) == to_multiset(stream[::37])
    assert to_tuples(shards.tokens_at([len(stream) - 1])) == stream[-1:]
    assert shards.tokens_at([]).isEmpty()


def test_counts_and_occurrences(shards, stream):
    tokens = [row[3] for row in stream]
    query_tokens = [EOS_TOKEN_ID, tokens[5], 49_000, 1 << 20]
    assert dict(to_tuples(shards.counts(query_tokens))) == {
        token: tokens.count(token) for token in query_tokens
    }
    assert to_multiset(shards.occurrences(EOS_TOKEN_ID)) == to_multiset(
        row[:3] for row in stream if row[3] == EOS_TOKEN_ID
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, tmp_path):
    docs = spark.range(400, numPartitions=8).selectExpr("7 AS doc_id", "'a' AS text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_shards = write_shards(
            docs, str(tmp_path / "shards"), SHARD_TOKENIZER, EOS_TOKEN_ID
        )
    assert len(list(tmp_path.glob("shards/part-*"))) > 2
    assert to_multiset(token_shards.documents().select("start")) == to_multiset(
        (2 * i,) for i in range(400)
    )
