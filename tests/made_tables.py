"""Generate empty and edge-case input tables from the smallest test dataset."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.tables import SCHEMAS
from tests.support import data_dir

# Non-nullable columns, and tables whose first column is a unique key.
_NON_NULL_COLUMNS = {
    "line_no",
    "changed_at",
    "line",
    "person_id",
    "path",
    "received_at",
    "request_id",
}
_KEYED_TABLES = {name for name in SCHEMAS if name.startswith("raw_")} | {
    "people",
    "app_logs",
}

# Columns to skew by assigning a single value to a third of the rows.
_HOT_KEY_COLUMNS = {
    "raw_customers": ["phone"],
    "raw_orders": ["customer_id", "product_id"],
    "raw_order_updates": ["order_id"],
    "movie_ratings": ["user_id", "movie_id"],
    "people": ["email", "department", "salary"],
    "purchases": ["customer_id", "purchase_date"],
    "event_requests": ["user_id"],
}

# Synthetic malformed and edge-case values.
_EDGE_CASE_NUMBERS = [
    ".5",
    "5.",
    "-0",
    "+7",
    "1e3",
    "1e999",
    "NAN",
    "inf",
    "5d",
    "\t8",
    "1,23",
    "1.234,56",
]
_EDGE_CASE_DATES = [
    "2023-02-30",
    "13-07-2023",
    "13/07/2023",
    "2023-7-1",
    "1582-10-10",
    "2024-02-29 ",
]
_EDGE_CASE_TEXTS = [
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    " \tpadded ",
    '""',
    "#hash",
    "日本 ☕",
]
_EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(
        ["quantity", "total_amount", "discount_pct", "price", "cost"],
        _EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        ["loyalty_points", "stock_quantity", "weight_kg"], _EDGE_CASE_NUMBERS
    ),
    **dict.fromkeys(["order_date", "ship_date", "signup_date"], _EDGE_CASE_DATES),
    **dict.fromkeys(
        ["first_name", "product_name", "payment_method", "title"], _EDGE_CASE_TEXTS
    ),
}
_EDGE_CASE_LINES = {
    "hero_lines": [
        "1 1",
        " 2 3",
        "007 8  x -9",
        "9223372036854775807 9223372036854775808 1",
    ],
    "hero_names": [
        '+1 "A B" c',
        "2 plain name",
        '3 ""',
        "x y",
        " ",
        '4  "late"',
        '"5" "é "',
    ],
}


def _read_smallest_table(name: str) -> pa.Table:
    return pq.read_table(Path(data_dir("sf0.001")) / f"{name}.parquet")


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            _read_smallest_table(name).slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write every table with hot keys, malformed values, nulls and duplicate rows."""
    rng = random.Random(1)
    for name in SCHEMAS:
        table = _read_smallest_table(name)
        rows = table.to_pylist() + [
            {"line": line} for line in _EDGE_CASE_LINES.get(name, [])
        ]
        if name == "event_requests":
            # Duplicate requests must be identical, so deduplicate now and add copies after corruption.
            rows = list({row["request_id"]: row for row in rows}.values())
        for column in _HOT_KEY_COLUMNS.get(name, []):
            [(most_common, _)] = Counter(
                row[column] for row in rows if row[column]
            ).most_common(1)
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = most_common
        for row in rows:
            _corrupt_row(
                row,
                keep={"movie_id"} if name == "movie_titles" else _NON_NULL_COLUMNS,
                chance=rng,
            )
        if name not in {*_KEYED_TABLES, "movie_titles"}:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[5]] * 30
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _corrupt_row(row: dict, keep: set[str], chance: random.Random) -> None:
    for column in row:
        if column in _EDGE_CASES_BY_COLUMN and chance.random() < 0.08:
            row[column] = chance.choice(_EDGE_CASES_BY_COLUMN[column])
        elif column not in keep and chance.random() < 0.03:
            row[column] = None
    if "changed_at" in row:
        row["changed_at"] += timedelta(microseconds=chance.randrange(3))
