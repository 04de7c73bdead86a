"""Tests for the corpus CLI, chaining each command's output into the next. Inputs are synthetic."""

import uuid

import pytest

import tallyworks.cli
from tallyworks.llm import cli
from tests.llm.corpus import documents, junk, prose
from tests.support import to_multiset, make_df, to_tuples


@pytest.fixture
def store(tmp_path):
    """Provide a function that writes a DataFrame to Parquet and returns the path."""

    def write_parquet(df):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        df.write.parquet(output_dir)
        return output_dir

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a command in the test SparkSession and reads its output."""
    monkeypatch.setattr(tallyworks.cli, "build_session", lambda *_: spark)

    def run_command(*args):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        cli.main([*map(str, args), "--save", output_dir, "--show", "0"])
        return spark.read.parquet(output_dir)

    return run_command


def test_cleaning_and_mixing_commands(spark, run, store, tmp_path):
    texts = [
        *map(prose, range(40)),
        prose(0) + " ",
        prose(1).lower(),
        *map(junk, range(16)),
    ]
    raw_dir = store(
        documents(spark, [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)])
    )
    model_path = tmp_path / "model"
    assert run("train-quality", raw_dir, model_path).filter("kept").count() == 42
    assert run("quality-rules", raw_dir, model_path).filter("kept").count() == 42
    docs = run("drop-exact-copies", store(run("drop-junk", raw_dir, model_path)))
    assert docs.count() == 41
    deduped_dir = store(run("drop-near-copies", store(docs)))
    assert to_multiset(run("mix", deduped_dir, "a=1").select("source")) == {("a",): 40}
    assert to_multiset(
        run("mix", deduped_dir, "a=1", "--shards").groupBy().sum("words")
    ) == {(3200,): 1}


def test_token_commands(spark, run, store, tmp_path):
    docs_dir = store(documents(spark, [(1, "a cat", None), (2, "a", None)]))
    shards_dir = tmp_path / "out"
    assert to_multiset(run("decode", store(run("encode", docs_dir)))) == to_multiset(
        [(1, "a cat"), (2, "a")]
    )
    assert to_multiset(run("count-tokens", docs_dir).select("n_tokens")) == to_multiset(
        [(2,), (1,)]
    )
    assert to_multiset(run("write-shards", docs_dir, shards_dir)) == to_multiset(
        [(1, 0, 3), (2, 3, 2)]
    )
    assert to_multiset(run("find-token", shards_dir, 2)) == to_multiset(
        [(2, 1, 2), (4, 2, 1)]
    )
    assert to_tuples(run("find-token", shards_dir, 2, "--count")) == [(2, 2)]


def test_list_candidates_then_scan_secrets(spark, run, store):
    lines = [f"{('token', 'commit')[i % 2]} = {7**50 * (i + 1):x}" for i in range(60)]
    docs_dir = store(
        documents(spark, [(i, line, None) for i, line in enumerate(lines)])
    )
    labelled = run("list-candidates", docs_dir).selectExpr(
        "*", "doc_id % 2 = 0 AS is_secret"
    )
    findings = run("scan-secrets", docs_dir, store(labelled.filter("doc_id < 40")))
    assert to_multiset(findings.select("doc_id")) == to_multiset(zip(range(0, 60, 2)))


def test_format_chats_command(spark, run, store):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "> Hi.\nHello.")]
    messages_dir = store(
        make_df(spark, "conv_id int, turn int, role string, text string", rows)
    )
    assert to_tuples(
        run("format-chats", messages_dir).select("n_messages", "n_linked")
    ) == [(2, 1)]
