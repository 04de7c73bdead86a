"""Helpers for applying vectorized functions to a column in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyworks
from tallyworks.sources.folders import Folder
from tallyworks.sources.workspace import new_temp_path

# Approximate text size per slice. Vectorized code uses tens of bytes of memory per input byte.
SLICE_BYTES = 1 << 20

_ARCHIVE_NAME = "tallyworks-code.zip"
_distribution_lock = Lock()


def derive_columns(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    schema: str,
) -> DataFrame:
    """Return `passthrough_cols` followed by the derived columns defined in `schema`.

    `batch_fn` takes a batch of `input_col` values (strings or arrays) and returns the new columns.
    """
    input_df = df.select(*passthrough_cols, input_col.alias("_value"))
    derived_schema = StructType.fromDDL(schema)
    output_schema = StructType([*input_df.schema[:-1], *derived_schema])
    names = output_schema.names
    types = to_arrow_schema(derived_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch(
                [*passthrough, *map(pa.array, batch_fn(values), types)], names
            )

    distribute_package(df.sparkSession)
    return input_df.mapInArrow(process_batches, output_schema)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at each multiple of `SLICE_BYTES` in the last column's cumulative length."""
    for batch in filter(len, batches):
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // SLICE_BYTES
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(tallyworks.__file__).parent
    with _distribution_lock:
        # If the package is not a directory, it came from an archive that Spark already ships.
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_temp_path(spark, "code"))
        folder.write(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")
