"""Atomic replacement of catalog tables and registration of table directories for SQL."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.commits import CommitLog
from tallyworks.sources.folders import Folder

# Built-in Spark formats, for which the session catalog has no atomic "create or replace".
FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Database:
    """A catalog database and the format of its tables.

    `name` may be qualified by a catalog. Parquet and ORC tables are stored in
    subdirectories of `location`, which defaults to the location chosen by the catalog.
    """

    spark: SparkSession
    name: str
    table_format: str = "parquet"
    location: str | None = None

    def create_if_missing(self) -> None:
        """Create the database if it does not already exist."""
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if self.location:
            self.spark.sql(
                f"{create_sql} LOCATION :at",
                args={"name": self.name, "at": self._folder()},
            )
        else:
            self.spark.sql(create_sql, args={"name": self.name})

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table for all sessions sharing the catalog, and read it back.

        New readers see either all old rows or all new rows, even if the write fails. Parquet and
        ORC data is written to the table's inactive copy, then the catalog is pointed to it.
        """
        if self.table_format in FILE_FORMATS:
            table_path = f"{self._folder()}/{table}"
            commit_log = CommitLog(self.spark, table_path)
            previous_commit = commit_log.latest()
            if previous_commit.number:
                # A crash right after a commit leaves the catalog pointing to the inactive copy.
                self.publish(table)
            df.write.save(
                _get_copy_path(table_path, previous_commit.number + 1),
                self.table_format,
                "overwrite",
            )
            commit_log.add(previous_commit, None, {})
            self.publish(table, df.schema)
        else:
            df.writeTo(f"{self.name}.{table}").using(
                self.table_format
            ).createOrReplace()
        return self.table(table)

    def publish(self, table: str, schema: StructType | None = None) -> None:
        """Register stored Parquet or ORC data as an external table without copying it.

        The catalog update is atomic unless the schema changes, in which case the table is
        briefly missing while it is dropped and recreated.
        """
        spark, name = self.spark, f"{self.name}.{table}"
        path = resolve_current_folder(spark, f"{self._folder()}/{table}")
        schema = schema or spark.read.load(path, self.table_format).schema
        exists = spark.catalog.tableExists(name)
        if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so its files could be lost"
            )
        if exists and spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :at",
                {"name": name, "at": path},
            )
            spark.catalog.refreshTable(name)
            return
        if exists:
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        spark.catalog.createTable(name, path, self.table_format, schema)

    def table(self, table: str) -> DataFrame:
        """Return a table in this database as a DataFrame."""
        return self.spark.table(f"{self.name}.{table}")

    def _folder(self) -> str:
        if self.location:
            # The catalog would resolve a relative path against its warehouse directory.
            return Folder(self.spark, self.location).uri()
        return self.spark.catalog.getDatabase(self.name).locationUri


def resolve_current_folder(spark: SparkSession, table_path: str) -> str:
    """Return the path of the last committed copy, or `table_path` if there are no commits."""
    commit_number = CommitLog(spark, table_path).latest().number
    return _get_copy_path(table_path, commit_number) if commit_number else table_path


def _get_copy_path(table_path: str, commit_number: int) -> str:
    return f"{table_path}/_rows/{commit_number % 2}"


def register_folders(
    spark: SparkSession, table_paths: Mapping[str, str], table_format: str = "parquet"
) -> None:
    """Register table directories as temporary views, without creating catalog tables."""
    for name, path in table_paths.items():
        spark.read.load(
            resolve_current_folder(spark, path), table_format
        ).createOrReplaceTempView(name)


def preview(spark: SparkSession, table: str, num_rows: int = 10) -> DataFrame:
    """Return up to `num_rows` rows of a table for inspection."""
    return spark.table(table).limit(num_rows)
