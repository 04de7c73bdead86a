"""End-to-end CLI tests, from input files to saved results. All inputs are synthetic."""

import json
import uuid
from datetime import date

import pytest

from tallyworks import cli
from tallyworks.queries import QUERIES
from tallyworks.sources.tables import RAW_ORDER_COLUMNS
from tests.made_exports import write_exports
from tests.support import to_multiset, to_tuples

ORDER_HEADER = ",".join(RAW_ORDER_COLUMNS)
NEW_ORDER = "R9,3,P2,2024-03-01,,1,,,5,,"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI command in the test session and reads its saved result."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        cli.main([*map(str, args), "--save", output_path])
        return spark.read.parquet(output_path)

    return run_command


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def test_retail_load_merge_and_report_commands(spark, run, tmp_path):
    database_args = ("--database", "from_commands", "--location", tmp_path / "tables")
    exports_dir = write_exports(tmp_path / "in")
    quarantine_dir = tmp_path / "rejects"
    counts = run("load", exports_dir, "--quarantine", quarantine_dir, *database_args)
    assert ("orders", 8, 2) in to_tuples(counts)
    assert spark.read.parquet(str(quarantine_dir / "rejected_rows")).count() == 11
    assert to_tuples(
        run("sql", "SELECT count(*) AS n FROM orders", *database_args[:2])
    ) == [(2,)]

    change = f"1,2025-01-01T00:00:00Z,{NEW_ORDER}"
    write(
        tmp_path / "in" / "order_updates.csv",
        f"line_no,changed_at,{ORDER_HEADER}",
        change,
    )
    report = run(
        "merge-orders",
        exports_dir,
        tmp_path / "live",
        "--delivery",
        "day-1",
        *database_args,
    )
    assert to_tuples(report.filter("refreshed")) == [
        (date(2024, 3, 1), 1, 1, 5.0, True)
    ]
    row_counts = run(
        "report",
        tmp_path / "reports",
        "--orders",
        tmp_path / "live" / "orders",
        *database_args,
    )
    assert (4, "retail_monthly_revenue", 3) in to_tuples(row_counts)


def test_retail_report_and_streaming_commands(run, tmp_path):
    database_args = ("--database", "from_streams", "--location", tmp_path / "tables")
    exports_dir = write_exports(tmp_path / "in")
    assert (
        run("load-and-report", exports_dir, tmp_path / "out", *database_args).count()
        == 9
    )

    write(tmp_path / "orders" / "1.csv", f"line_no,{ORDER_HEADER}", f"1,{NEW_ORDER}")
    assert (
        run(
            "stream-orders", tmp_path / "orders", tmp_path / "new", *database_args
        ).count()
        == 1
    )
    change = f"1,2025-01-01T00:00:00Z,{NEW_ORDER}"
    write(tmp_path / "changes" / "1.csv", f"line_no,changed_at,{ORDER_HEADER}", change)
    merged = run(
        "stream-order-changes", tmp_path / "changes", tmp_path / "live", *database_args
    )
    assert merged.count() == 3


def test_publish_reconcile_and_erase_commands(spark, run, tmp_path):
    location_args = ("--location", tmp_path / "tables")
    run("load", write_exports(tmp_path / "in"), "--database", "loader", *location_args)
    run("publish", "--database", "analysts", *location_args)
    assert spark.newSession().sql("SELECT * FROM analysts.orders").count() == 2

    report = run(
        "reconcile-spend",
        write(tmp_path / "spend", "1,R1,$900", "C1,R2,5"),
        *location_args,
    )
    assert to_multiset(report.select("known", "difference")) == to_multiset(
        [(True, 100.02), (False, 5)]
    )
    run(
        "erase-customers",
        write(tmp_path / "ids", 1),
        "--database",
        "analysts",
        *location_args,
    )
    assert spark.newSession().sql("SELECT * FROM analysts.orders").count() == 0


def test_customers_without_orders(run, tmp_path):
    result = run("customers-without-orders", write_exports(tmp_path / "in"))
    assert to_tuples(result.select("first_name")) == [("Bo",), ("Bo",)]


def test_movie_commands(run, tmp_path):
    ratings = write(tmp_path / "ratings", "1\t1\t4\t0", "1\t2\t4\t0", "1\t3\t0\t0")
    path_args = (
        ratings,
        write(tmp_path / "titles", "1|One|x", "2|Two|x"),
        tmp_path / "out",
    )
    assert run("similar-movies", *path_args).count() == 3
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["pairs"]
    for extra in ([], ["--only-movie"]):
        top_matches = run(
            "similar-movies", *path_args, "--movie", 2, "--pairs-above", 0, *extra
        )
        assert to_tuples(top_matches) == [(1, 2, "Two", 1, "One", 1.0, 1)]
    assert (
        run("add-ratings", ratings, tmp_path / "store", "--delivery", "day-1").count()
        == 3
    )
    extra = write(tmp_path / "more", "2\t1\t4\t0", "2\t2\t4\t0")
    assert (
        run("add-ratings", extra, tmp_path / "store", "--delivery", "day-2").count()
        == 1
    )
    assert (
        run("add-ratings", ratings, tmp_path / "store", "--delivery", "day-1").count()
        == 3
    )


def test_obscure_heroes(run, tmp_path):
    graph = write(tmp_path / "graph", "1 2 3", "2 1")
    names = write(tmp_path / "names", '1 "THE FIRST"', '2 "THE SECOND"')
    assert to_tuples(run("obscure-heroes", graph, names)) == [(2, "THE SECOND", 1)]


def test_spending_commands(run, tmp_path, capsys):
    run("customer-spend", write(tmp_path / "orders.csv", "7,1,2.5", "7,2,1.25"))
    assert "3.75" in capsys.readouterr().out
    text_ids_path = write(
        tmp_path / "named.csv", "C17,a,1", "017,b,2", "17,c,3", "C17,d,4"
    )
    assert to_multiset(
        run("customer-spend", text_ids_path, "--text-ids")
    ) == to_multiset([("C17", 5), ("017", 2), ("17", 3)])
    write(tmp_path / "inbox" / "1.json", json.dumps({"customer_id": 7, "amount": 2.5}))
    totals = run(
        "stream-spend", tmp_path / "inbox", tmp_path / "spend", "--files", "json"
    )
    assert to_tuples(totals) == [(7, 1, 2.5, None)]
    assert to_multiset(
        run("stream-spend", tmp_path / "inbox", tmp_path / "spend", "--compact")
    ) == to_multiset(totals)


def test_malformed_record_does_not_stop_event_stream(run, tmp_path):
    request = {
        "request_id": 1,
        "received_at": "2024-12-02T09:30:00Z",
        "path": "/event/order",
        "body": '{"message":"paid"}',
    }
    input_dir = write(
        tmp_path / "inbox" / "1.json", json.dumps(request), '{"cut off'
    ).parent
    log = run("stream-events", "log", input_dir, tmp_path / "log")
    assert to_tuples(log.select("log_line")) == [("[09:30:00] ORDER EVENT: paid",)]
    rejects = run("stream-events", "rejects", input_dir, tmp_path / "rejects")
    assert to_tuples(rejects.select("body", "reason")) == [
        ('{"cut off', "unknown_path")
    ]


def test_named_queries(run, usual_tables):
    result = run("query", "log_head_and_tail", usual_tables)
    assert to_multiset(result.select("side")) == {("head",): 10, ("tail",): 10}
    with pytest.raises(SystemExit, match="no query"):
        run("query", "unheard_of", usual_tables)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and f"{name}: " in help_text for name, query in QUERIES.items()
    )
