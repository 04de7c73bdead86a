"""Tests for file I/O, catalog tables and the shared workspace. All malformed input is synthetic."""

import os
import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyworks.plans.heroes.names import read_names
from tallyworks.plans.movies.catalog import read_ratings, read_titles
from tallyworks.sources import files, workspace
from tallyworks.sources.catalog import Database, resolve_current_folder, preview
from tallyworks.sources.commits import CommitLog
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    to_multiset,
    make_df,
    settings,
    crash_at,
    to_tuples,
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        'a "b", c',
        " padded\t",
        "back\\",
        '\\"',
        "two\nlines",
        "日本 ☕",
        "#1",
        "N/A",
        None,
    ]
    rows = [(value, timestamp_at(0, index)) for index, value in enumerate(values)]
    schema = "cell string, seen timestamp"
    path = str(tmp_path / "cells")
    files.write_csv(make_df(spark, schema, rows), path, header=True)
    assert to_multiset(
        files.read_csv(spark, path, schema, header=True, multiline=True)
    ) == to_multiset(rows)


def test_file_position_key_preserves_line_order_across_splits(spark, tmp_path):
    for name, numbers in (("a.csv", range(300)), ("b.csv", range(300, 2000))):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = files.read_csv(spark, str(tmp_path), "n int")
        ordered_df = df.withColumn("place", files.file_position_key()).orderBy("place")
        assert [row.n for row in ordered_df.collect()] == list(range(2000))


def test_malformed_rating_fields_are_null(spark, tmp_path):
    (tmp_path / "ratings").write_text("1\t2\t3\t4\n1\tx\t3.5\t4\n5\t6\n")
    ratings = read_ratings(spark, str(tmp_path / "ratings"))
    assert to_tuples(ratings) == [(1, 2, 3, 4), (1, None, None, 4), (5, 6, None, None)]


def test_read_titles_preserves_accents_and_ignores_extra_fields(spark, tmp_path):
    catalog = '1|Été (1995)|x|y\n2||x\n3|"A|B"\n4| Say "hi" |x\n'
    (tmp_path / "titles").write_bytes(catalog.encode("latin-1"))
    titles = read_titles(spark, str(tmp_path / "titles"))
    assert to_tuples(titles) == [
        (1, "Été (1995)"),
        (2, None),
        (3, "A|B"),
        (4, ' Say "hi" '),
    ]


def test_read_names_tolerates_malformed_lines(spark, tmp_path):
    expected = {
        '1 "TWO  WORDS " extra': (1, "TWO  WORDS "),
        "-2 plain name": (-2, "plain"),
        'x "Zoé"': (None, "Zoé"),
        '9223372036854775808 "BIG"': (None, "BIG"),
        "3": (3, None),
        '4 ""': (4, None),
        '5  "LATE"': (5, None),
    }
    (tmp_path / "names").write_text("\n".join([*expected, "", " \t"]), encoding="utf-8")
    assert to_tuples(read_names(spark, str(tmp_path / "names"))) == list(
        expected.values()
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_table_clears_old_rows_and_orphaned_data(spark, tmp_path, table_format):
    database = Database(spark, f"replace_{table_format}", table_format, str(tmp_path))
    spark.range(100, 200).write.save(str(tmp_path / "numbers"), table_format)
    for row_count in (30, 12):
        database.create_if_missing()
        assert to_multiset(
            database.replace_table("numbers", spark.range(row_count))
        ) == to_multiset(zip(range(row_count)))
    assert preview(spark, f"{database.name}.numbers").count() == 10


def test_failed_replace_leaves_old_table_visible_to_other_sessions(spark, tmp_path):
    database = Database(spark, "all_or_nothing", location=str(tmp_path))
    database.create_if_missing()
    database.replace_table("numbers", spark.range(3))

    def read_in_new_session():
        return spark.newSession().sql("SELECT * FROM all_or_nothing.numbers")

    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('planned')) AS id"
    )
    with pytest.raises(Exception, match="planned"):
        database.replace_table("numbers", failing_df)
    with crash_at(CommitLog, "add"), pytest.raises(SimulatedCrash):
        database.replace_table("numbers", spark.range(4))
    assert to_multiset(read_in_new_session()) == to_multiset(zip(range(3)))
    database.replace_table("numbers", database.table("numbers").filter("id > 0"))
    assert read_in_new_session().count() == 2
    database.replace_table("numbers", spark.range(1).selectExpr("'new' AS word"))
    assert to_tuples(read_in_new_session().select("word")) == [("new",)]


def test_external_table_cannot_replace_managed_table(spark, tmp_path):
    Database(spark, "has_managed").create_if_missing()
    spark.range(3).write.saveAsTable("has_managed.numbers")
    database = Database(spark, "has_managed", location=str(tmp_path))
    with pytest.raises(ValueError, match="external"):
        database.replace_table("numbers", spark.range(1).toDF("other"))
    assert database.table("numbers").count() == 3


def test_relative_location_resolves_to_same_path_as_reader(spark, tmp_path):
    location = os.path.relpath(tmp_path)
    database = Database(spark, "relative", location=location)
    database.create_if_missing()
    database.replace_table("numbers", spark.range(3))
    assert (
        spark.read.parquet(resolve_current_folder(spark, f"{location}/numbers")).count()
        == 3
    )


def test_database_without_location_uses_catalog_default(spark):
    database = Database(spark, "anywhere")
    database.create_if_missing()
    stored_df = database.replace_table("numbers", spark.range(3))
    assert all("/anywhere.db/numbers/" in file for file in stored_df.inputFiles())
    assert stored_df.count() == 3


def test_staging_uses_configured_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(3), "numbers")
    assert staged_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_only_tables_staged_within_context_are_discarded(spark):
    outer_df = workspace.stage(spark.range(3), "before")
    with workspace.discarding_staged(spark):
        inner_files = workspace.stage(outer_df, "within").inputFiles()
    assert inner_files
    assert not any(Path(urlparse(file).path).exists() for file in inner_files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch, tmp_path):
    sc, checkpoint_dirs = spark.sparkContext, [None]
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))

    with monkeypatch.context() as cluster_patch, pytest.raises(
        RuntimeError, match="checkpoint.dir"
    ):
        cluster_patch.setattr(sc, "master", "yarn")
        workspace.new_temp_path(spark, "anything")
    assert workspace.new_temp_path(spark, "anything").startswith(str(tmp_path))
