"""Previewing large logs, and compacting or repartitioning their files."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, length, lit

from tallyworks.operators.partitions import resize_partitions
from tallyworks.operators.rows import union_all
from tallyworks.session import run_together
from tallyworks.sources.files import write_parquet


class FileLayout(NamedTuple):
    """Target file count: evenly sized files if `balanced`, otherwise at most that many of any size."""

    files: int
    balanced: bool


def get_head_and_tail(logs_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first and last `n` lines and the total line count, without a full sort."""
    sort_orders = {"head": asc("line_no"), "tail": desc("line_no")}
    head_and_tail_df = union_all(
        logs_df.orderBy(order)
        .limit(n)
        .select(lit(side).alias("side"), "line_no", "line")
        for side, order in sort_orders.items()
    )
    return head_and_tail_df.withColumn("total_lines", logs_df.agg(count("*")).scalar())


def write_layout(logs_df: DataFrame, output_dir: str, layout: FileLayout) -> DataFrame:
    """Overwrite `output_dir` with the logs in the given layout and return the written data."""
    return write_parquet(
        resize_partitions(logs_df, layout.files, balanced=layout.balanced), output_dir
    )


def compute_file_stats(stored_df: DataFrame) -> DataFrame:
    """Return one row with the non-empty file count, max rows per file, and total rows and characters."""
    per_file_df = stored_df.groupBy("_metadata.file_path").agg(
        count("*").alias("rows"), F.sum(length("line")).alias("chars")
    )
    return per_file_df.agg(
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
        F.sum("rows").alias("row_count"),
        F.sum("chars").alias("char_count"),
    ).fillna(0)


def compare_layouts(
    logs_df: DataFrame, output_dir: str, layouts: Mapping[str, FileLayout]
) -> DataFrame:
    """Write the logs to one subdirectory per named layout and return file statistics for each."""
    write_tasks = [
        partial(write_layout, logs_df, f"{output_dir}/{name}", layouts[name])
        for name in layouts
    ]
    return union_all(
        compute_file_stats(stored_df).select(lit(name).alias("layout"), "*")
        for name, stored_df in zip(
            layouts, run_together(logs_df.sparkSession, *write_tasks)
        )
    )
