"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

What is written here survives the loss of any executor. Results are read from it lazily,
so they stay; each application works in a subfolder of its own, which can be dropped once
the application has ended. Loops and streams remove the tables that they no longer need.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyworks.sources.folders import Folder

_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")
_staged_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    application = spark.sparkContext.applicationId
    return (
        f"{_get_shared_folder(spark)}/{application}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def stage(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Compute `rows` once into a written table and return that, cutting the lineage.

    Unlike a checkpoint, a table tells the optimizer its true size, so later joins
    broadcast it only if it is small, and readers scan only the columns they need.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, purpose)
    rows.write.parquet(folder, partitionBy=partition_by)
    staged = spark.read.schema(rows.schema).parquet(folder)
    _staged_folders.get([]).append(folder)
    _staged_folder_by_df[staged] = folder
    return staged


def stage_with_metrics(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, and also evaluate aggregates over the rows while they are written."""
    observation = Observation()
    named = [measure.alias(name) for name, measure in measures.items()]
    return stage(rows.observe(observation, *named), purpose), observation.get


def drop_staged(*tables: DataFrame) -> None:
    """Remove tables that `stage` returned, once nothing will read them any more."""
    for table in tables:
        Folder(table.sparkSession, _staged_folder_by_df.pop(table)).remove()


@contextmanager
def discarding_staged(spark: SparkSession) -> Iterator[None]:
    """A block at whose end the tables that `stage` made within it are removed."""
    made: list[str] = []
    token = _staged_folders.set(made)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in made:
            Folder(spark, folder).remove()


def leaving_one_table(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame stage its result, and remove whatever else it staged."""

    @wraps(compute)
    def tidily(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with discarding_staged(rows.sparkSession):
            result = stage(compute(rows, *args, **kwargs), compute.__name__)
            _staged_folders.get().remove(_staged_folder_by_df[result])
        _staged_folders.get([]).append(_staged_folder_by_df[result])
        return result

    return tidily
