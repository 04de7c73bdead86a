"""Helpers for comparing results, overriding Spark config and inspecting query plans."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS

# Ties in rounded averages may round either way, so allow one unit in the last decimal place.
_ROUNDING_TOLERANCES = {
    "avg_order_value": 0.01,
    "avg_lifetime_spend": 0.01,
    "avg_discount_pct": 0.1,
}


def data_dir(name: str) -> str:
    """Return the path of the named test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(minutes: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 2024-12-02."""
    midnight = datetime(2024, 12, 2, tzinfo=timezone.utc)
    return midnight + timedelta(minutes=minutes, microseconds=microseconds)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in `input_dir`."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in order. Timestamps are timezone-aware, not naive local times."""
    return list(zip(*[column.to_pylist() for column in _to_arrow(data).columns]))


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Collect rows as a multiset for order-insensitive comparison."""
    return Counter(to_tuples(data) if isinstance(data, DataFrame) else map(tuple, data))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions; `schema` is DDL or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _kind(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual = _to_arrow(result)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    tolerances = [
        _ROUNDING_TOLERANCES.get(name, 0) + 1e-9 for name in actual.column_names
    ]
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted, tolerances)
        ), f"{got} != {wanted}"


def _is_close(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=tolerance)
    return got == wanted


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run` to a thread pool for the `name` parameter of each selected test in a module.

    Small Spark jobs spend most of their time waiting, so concurrency gives a severalfold speedup.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    names = [
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at(target: object, attribute: str) -> AbstractContextManager:
    """Patch a method or function of `target` to raise `SimulatedCrash` when called."""
    return mock.patch.object(target, attribute, side_effect=SimulatedCrash)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
