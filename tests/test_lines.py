"""Tests for jobs that process log lines and adjacency lists. Malformed lines are synthetic."""

from tallyworks.plans.heroes import adjacency
from tallyworks.plans.logs import files, words
from tallyworks.plans.logs.files import FileLayout
from tests.support import to_multiset, make_df, to_tuples


def test_error_words_keep_empty_tokens(spark):
    logs = make_df(
        spark, "app_logs", enumerate(["ERRORS  straße\tx ", "error: no", " ERROR no"])
    )
    assert to_multiset(words.extract_words_for_level(logs)) == to_multiset(
        [(0, 1, "ERRORS"), (0, 2, ""), (0, 3, "STRASSE\tX"), (0, 4, "")]
    )


def test_word_lengths_count_code_points(spark):
    logs = make_df(spark, "app_logs", enumerate(["😀 e\u0301", ""]))
    assert to_multiset(words.compute_word_lengths(logs)) == to_multiset(
        [(0, 1, "😀", 1), (0, 2, "e\u0301", 2), (1, 1, "", 0)]
    )


def test_line_with_repeated_word_is_counted_once(spark):
    logs = make_df(spark, "app_logs", enumerate(["go b  Go", "go b  Go", "WARN: go"]))
    assert to_multiset(words.count_words_by_level(logs)) == to_multiset(
        [
            ("OTHER", "GO", 4, 2),
            ("OTHER", "B", 2, 2),
            ("WARN", "WARN:", 1, 1),
            ("WARN", "GO", 1, 1),
        ]
    )


def test_every_file_layout_preserves_rows(spark, tmp_path):
    rows = list(enumerate(["", "INFO: ☕ 😀", "INFO: ☕ 😀", "x" * 500] * 300))
    logs = files.write_layout(
        make_df(spark, "app_logs", rows), str(tmp_path / "in"), FileLayout(4, True)
    )
    layouts = {
        "merged": FileLayout(2, balanced=False),
        "spread": FileLayout(6, balanced=True),
    }
    files.compare_layouts(logs.limit(5), str(tmp_path), layouts)
    report = files.compare_layouts(logs, str(tmp_path), layouts)
    layout_stats = {row.layout: row for row in report.collect()}

    for name, row in layout_stats.items():
        assert to_multiset(spark.read.parquet(str(tmp_path / name))) == to_multiset(
            rows
        )
        assert (row.row_count, row.char_count) == (
            1200,
            sum(len(line) for _, line in rows),
        )
    assert layout_stats["merged"].file_count <= 2
    assert layout_stats["spread"].file_count == 6
    assert layout_stats["spread"].largest_file_rows <= 1.2 * 1200 / 6


def test_links_ignore_invalid_tokens_and_flag_one_way_edges(spark):
    lines = ["1 02  x 1 3 ", "2 1", "2 1", " 4 5", "6 -7 +8 9223372036854775808", ""]
    edges = adjacency.links(make_df(spark, "hero_lines", zip(lines)))
    assert to_multiset(edges) == to_multiset([(1, 2, True), (1, 3, False)])


def test_least_connected_counts_raw_tokens_across_lines(spark):
    names = make_df(
        spark, "hero_id bigint, name string", [(1, "A"), (2, "B"), (2, None), (3, "C")]
    )

    def find_least_connected(*lines):
        return adjacency.find_least_connected(
            make_df(spark, "hero_lines", zip(lines)), names
        )

    tied_df = find_least_connected("1 2", "1 3", "2 ", "03 1", "4 1")
    assert to_multiset(tied_df) == to_multiset([(2, "B", 1), (2, None, 1)])
    assert to_tuples(find_least_connected("1 2", "")) == []
