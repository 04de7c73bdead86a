"""Readers and writers for CSV, text and Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

# Spark's default CSV format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_options(
    *,
    header: bool = False,
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> dict[str, str | bool]:
    """Return CSV options that escape quotes by doubling them and preserve whitespace.

    `multiline` allows line breaks in quoted fields. Spark then reads each file in a single
    task, so large multiline inputs should be split into many files.
    """
    return {
        "header": header,
        "sep": sep,
        "encoding": encoding,
        "multiLine": multiline,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    infer_types: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files, passing `options` to `csv_options`.

    A schema is applied by position: extra fields are ignored, and empty or malformed
    fields become null. Without one, all columns are strings unless `infer_types` is set,
    which costs an extra pass over the files and turns an ID such as `007` into 7.
    """
    reader = spark.read.options(**csv_options(**options))
    return reader.csv(path, schema=schema, inferSchema=infer_types)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", **options: str | bool
) -> None:
    """Write CSV files that `read_csv` can read back with the same `options`."""
    writer = df.write.mode(mode).options(**csv_options(**options))
    writer.csv(path, timestampFormat=_TIMESTAMP_FORMAT)


def file_position_key() -> Column:
    """Return a sort key that orders freshly read rows by file name, then position in the file."""
    return struct(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in a column named `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_parquet(df: DataFrame, path: str, *, replace: bool = True) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame backed by the written files.

    An existing path is overwritten if `replace` is set, and raises an error otherwise.
    """
    df.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)
