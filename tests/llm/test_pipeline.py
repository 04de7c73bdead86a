"""Tests for the corpus pipeline and named queries on typical, edge-case and empty tables."""

import inspect
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.tokens.vocabulary import read_tokenizer
from tallyworks.sources.workspace import stage
from tallyworks.statements import statement
from tests.llm.corpus import documents, junk, make_edge_case_rows, prose
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    started_together,
    to_tuples,
)

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], i % 3 % 2 if i % 7 else None) for i, row in enumerate(rows)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(
    scope="module", params=[make_edge_case_rows(), [(None, None, None)], []], ids=len
)
def tables(request, spark, tmp_path_factory):
    return request.param, write_tables(
        spark, tmp_path_factory.mktemp("corpus"), request.param
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with started_together(
        request, lambda name: QUERIES[name](spark, tables[1]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_input_without_unexpected_nulls(
    name, results, tables
):
    result = results[name].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(row[0] for row in tables[0])
    non_nullable_cols = set(result.column_names) - {
        "doc_id",
        "keep_id",
        "component_id",
        "source",
    }
    assert not any(result[column].null_count for column in non_nullable_cols)


def test_pipeline_handles_edge_case_and_empty_inputs(spark, tables):
    rows, data_dir = tables
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == ["doc_id", "ids", "starts", "ends", "decoded"]
    assert result.isEmpty() == (len(rows) < 2)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean_rows = [(i, prose(i, 60), "abc"[i % 3]) for i in range(90)]
    long_text = prose(500, 4000)
    rows = [
        *clean_rows,
        (None, prose(600), None),
        (90, long_text, "a"),
        (91, long_text + " more", "a"),
        (92, prose(5, 60) + "\n", "a"),
        clean_rows[6],
        *[(100 + i, junk(i), "b") for i in range(24)],
        (200, None, "c"),
    ]
    docs, ids_by_stage = documents(spark, rows), []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(apply_stage(spark, docs, str(tmp_path)), "kept")
        assert output_df.dtypes == docs.dtypes and set(to_tuples(output_df)) <= set(
            to_tuples(docs)
        )
        ids_by_stage.append(Counter(row[0] for row in to_tuples(output_df)))
        docs = output_df
    assert ids_by_stage[0] == Counter([*range(93), None, 6])
    assert ids_by_stage[0] - ids_by_stage[1] == Counter([5, 6])
    assert ids_by_stage[1] - ids_by_stage[2] == Counter([91])
    assert set(ids_by_stage[3].values()) == {1, 2}
    encoded = corpus_pipeline.encode_pieces(spark, docs, str(tmp_path))
    assert to_multiset(encoded.select("doc_id", "decoded")) == to_multiset(
        docs.select("doc_id", "text")
    )


def test_exact_duplicate_groups_match_reference_sql(spark, usual_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{usual_tables}/documents.parquet'"
        )
        expected = conn.sql(statement("exact_copy_groups")).to_arrow_table()
    assert_same_rows(queries.exact_copy_groups(spark, usual_tables), expected)


def test_token_digests_match_reference_tokenizers(spark, usual_tables):
    docs = sorted(
        to_tuples(
            pq.read_table(
                f"{usual_tables}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    sp_processor = SentencePieceProcessor(
        model_proto=read_tokenizer(queries.PIECE_MODEL)
    )
    shard_encodings, count_encodings = (
        Tokenizer.from_buffer(read_tokenizer(file)).encode_batch(
            [text for _, text in docs]
        )
        for file in (queries.SHARD_TOKENIZER, queries.COUNT_TOKENIZER)
    )
    round_trips, index, counts, offset = [], [], [], 0
    for (doc_id, text), shard_encoding, count_encoding in zip(
        docs, shard_encodings, count_encodings
    ):
        ids = sp_processor.encode(text, add_eos=True)
        n_bytes = len(text.encode())
        digest_inputs = (" ".join(map(str, ids)), sp_processor.decode(ids))
        digests = [sha256(value.encode()).hexdigest() for value in digest_inputs]
        round_trips.append((doc_id, len(ids), *digests, n_bytes))
        index.append(
            (
                doc_id,
                offset,
                len(shard_encoding) + 1,
                crc32(np.array([*shard_encoding.ids, 2], "<u4")),
            )
        )
        counts.append((doc_id, n_bytes, len(count_encoding), len(count_encoding) > 512))
        offset += len(shard_encoding) + 1
    assert to_multiset(queries.piece_round_trip(spark, usual_tables)) == to_multiset(
        round_trips
    )
    assert to_multiset(queries.token_shard_index(spark, usual_tables)) == to_multiset(
        index
    )
    assert to_multiset(queries.token_counts(spark, usual_tables)) == to_multiset(counts)
