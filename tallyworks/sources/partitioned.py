"""Partitioned Parquet tables with crash-safe partition overwrites."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from tallyworks.sources.commits import CommitLog, PartitionVersion
from tallyworks.sources.workspace import discarding_staged, stage


class PartitionedTable:
    """A table stored under `path` in Hive-style `<partition_name>=<value>` directories.

    `partition_expr` computes a row's partition value: a date, number or simple string. Values
    are cast to strings, and nulls map to `unknown`. If omitted, the table has one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_name: str = "part",
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.folder = path
        self.schema = StructType.fromDDL(schema)
        self._partition_name = partition_name
        self._is_split = partition_expr is not None
        value = partition_expr.cast("string") if self._is_split else lit("all")
        self._partition = coalesce(value, lit("unknown")).alias(partition_name)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {value for (value,) in df.select(self._partition).distinct().collect()}

    def _scan(
        self, root: str, subdirs: Collection[str], schema: StructType
    ) -> DataFrame:
        if not subdirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(f"{root}/{subdir}" for subdir in sorted(subdirs))
        ).select(schema.names)

    def _overwrite(self, df: DataFrame, root: str, *partition_cols: str) -> set[str]:
        """Write `df` with dynamic partition overwrite and return the partition values written."""
        df = df.select("*", self._partition)
        observation = Observation()
        if self._is_split:
            # Rebalance to limit files per partition while splitting large partitions across tasks.
            df = df.hint("rebalance", self._partition_name)
        writer = df.observe(
            observation, collect_set(self._partition_name).alias("values")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            root, "overwrite", list(partition_cols)
        )
        return set(observation.get.get("values", ()))


class CopyOnWriteTable(PartitionedTable):
    """A table that can rewrite multiple partitions from their current rows in one commit.

    Each partition has an active and a standby copy, so always read the table through this class.
    """

    @cached_property
    def commits(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commits.latest().number > 0

    def has_applied(self, commit_name: str) -> bool:
        """Return whether a commit with this name has been applied."""
        return self.commits.named(commit_name) is not None

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return {
            value
            for value, version in self.commits.latest().partitions.items()
            if version.has_rows
        }

    def partitions_changed_by(self, commit_name: str) -> set[str]:
        """Return the partitions that an applied commit replaced or created."""
        commit = self.commits.named(commit_name)
        return commit.changed_after(commit.number - 1)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all. It stays valid for one more commit."""
        active_subdirs = [
            f"{self._partition_name}={value}/copy={version.copy}"
            for value, version in self.commits.latest().partitions.items()
            if version.has_rows and (partitions is None or value in partitions)
        ]
        return self._scan(f"{self.folder}/_rows", active_subdirs, self.schema)

    def replace(
        self, partitions: Collection[str], df: DataFrame, commit_name: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df` and record the commit as `commit_name`.

        A listed partition that receives no rows is emptied. Rows may also create new partitions.
        """
        self.commits.claim()
        last_commit = self.commits.latest()
        standby = {
            value: 1 - version.copy for value, version in last_commit.partitions.items()
        }
        target_copy = self._partition.isin(
            [value for value in standby if standby[value]]
        ).cast("int")
        output_df = df.select(*self.schema.names, target_copy.alias("copy"))
        written = self._overwrite(
            output_df, f"{self.folder}/_rows", self._partition_name, "copy"
        )
        versions = {
            value: PartitionVersion(
                standby.get(value, 0), last_commit.number + 1, value in written
            )
            for value in written.union(partitions)
        }
        self.commits.add(last_commit, commit_name, versions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, matching existing rows on `keys` with null-safe equality.

        A row's partition must be determined by its keys.
        """
        if not self.exists():
            self.replace((), df)
            return
        with discarding_staged(self.spark):
            df = stage(df, "upserts")
            affected_partitions = self.partitions_of(df)
            target_df = self.read(affected_partitions)
            unchanged_df = target_df.join(
                df, [target_df[key].eqNullSafe(df[key]) for key in keys], "anti"
            )
            self.replace(affected_partitions, unchanged_df.unionByName(df))
