"""Append-only partitioned Parquet tables with idempotent batch writes and compaction.

The cost of an append depends on the batch size, not the table size. Each batch writes its own
subdirectory in each partition, which a replay overwrites. A separate compaction job merges those
subdirectories. A table supports one writer at a time, so stop the stream before compacting.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, input_file_name, lit
from pyspark.sql.types import StructType

from tallyworks.session import run_together
from tallyworks.sources.folders import Folder
from tallyworks.sources.partitioned import PartitionedTable
from tallyworks.sources.workspace import discarding_staged, stage

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000

# Compacted rows are stored under this sentinel batch ID; `added_in` holds the original ID.
_COMPACTED_BATCH_ID = -1

# Table readers ignore directories whose names start with an underscore.
_COMPACTION_ROWS_PATH = "_compaction/rows"
_COMPACTION_PENDING_PATH = "_compaction/pending"


class AppendOnlyTable(PartitionedTable):
    """A table that stores each batch exactly once, even if the latest batch is replayed."""

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        entries = (name.partition("=") for name in self._files.names())
        listed = {value for name, _, value in entries if name == self._partition_name}
        return listed.union(self._pending().get("files", ()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Compaction invalidates the result."""
        return self._stored(partitions).select(self.schema.names)

    def read_numbered(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include each row's original batch ID as `added_in`."""
        added_in = coalesce("added_in", "batch_no").alias("added_in")
        return self._stored(partitions).select(*self.schema.names, added_in)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append all rows of `df` as batch `batch_id`."""
        self._finish_compaction()
        with discarding_staged(self.spark):
            if self._files.has(f"_compaction/reached-{batch_id}"):
                compacted = self.partitions_of(
                    self._stored(None).filter(col("added_in") == batch_id)
                )
                # A stream commits its state only if the whole batch is computed.
                df = stage(df, "replayed").filter(~self._partition.isin(compacted))
            batch_df = df.select(*self.schema.names, lit(batch_id).alias("batch_no"))
            self._overwrite(batch_df, self.folder, self._partition_name, "batch_no")

    def add(self, batch_id: int, df: DataFrame, key: str) -> DataFrame:
        """Append the rows whose `key` is not in an earlier batch, and return them as stored.

        `df` must be unique on `key`. Keys are looked up only in their row's partition. A semi
        join first narrows the stored keys to those in the batch, so a small batch is broadcast
        and the table is only scanned. An anti join alone would shuffle the table.
        """
        self._finish_compaction()
        partitions = None
        with discarding_staged(self.spark):
            if self.partitions():
                df = stage(df.select(self.schema.names), "batch")
                partitions = self.partitions_of(df)
                existing_df = self._stored(partitions).filter(
                    col("batch_no") < batch_id
                )
                df = df.join(existing_df.join(df, key, "semi"), key, "anti")
            self.append(batch_id, df)
        is_compacted = (col("batch_no") == _COMPACTED_BATCH_ID) & (
            col("added_in") == batch_id
        )
        added_df = self._stored(partitions).filter(
            (col("batch_no") == batch_id) | is_compacted
        )
        return added_df.select(self.schema.names)

    def file_sizes(self) -> DataFrame:
        """Return each partition's file count, row count and largest file size in rows."""
        file_col = input_file_name().alias("file")
        row_files_df = self.read().select(self._partition.alias("partition"), file_col)
        return (
            row_files_df.groupBy("partition", "file")
            .count()
            .groupBy("partition")
            .agg(
                count("*").alias("files"),
                F.sum("count").alias("rows"),
                F.max("count").alias("largest"),
            )
        )

    def compact(
        self,
        order: Sequence[str],
        rows_per_file: int = ROWS_PER_FILE,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> set[str]:
        """Rewrite partitions with too many or oversized files, sorted by `order`; return them.

        `fold` may merge rows from `read_numbered`, keeping the highest `added_in`. Compacted
        rows are staged first and serve reads until all partitions are replaced, so an
        interrupted compaction loses no data and the next writer completes it.
        """
        self._finish_compaction()
        too_many_files = col("files") > ceil(col("rows") / rows_per_file)
        to_compact_df = self.file_sizes().filter(
            too_many_files | (col("largest") > 2 * rows_per_file)
        )
        partitions = {row.partition for row in to_compact_df.collect()}
        if not partitions:
            return partitions

        df = self.read_numbered(partitions)
        staging_path = f"{self.folder}/{_COMPACTION_ROWS_PATH}"
        batch_id_col = lit(_COMPACTED_BATCH_ID).alias("batch_no")
        writer = (
            (fold(df) if fold else df).select("*", self._partition, batch_id_col).write
        )
        writer.parquet(staging_path, "overwrite", [self._partition_name, "batch_no"])
        by_partition = self._scan_numbered(staging_path, partitions).groupBy(
            self._partition
        )
        stats = by_partition.agg(count("*"), F.max("added_in")).collect()
        marker_path = f"_compaction/reached-{max(batch_id for *_, batch_id in stats)}"
        if not self._files.has(marker_path):
            self._files.write(marker_path, "")
        file_counts = {
            value: math.ceil(num_rows / rows_per_file) for value, num_rows, _ in stats
        }
        self._files.write(
            _COMPACTION_PENDING_PATH,
            json.dumps({"order": list(order), "files": file_counts}),
        )
        self._finish_compaction()
        Folder(self.spark, staging_path).remove()
        return partitions

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _pending(self) -> dict:
        return (
            json.loads(self._files.read(_COMPACTION_PENDING_PATH))
            if self._files.has(_COMPACTION_PENDING_PATH)
            else {}
        )

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        selected = {
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        }
        staged = selected.intersection(self._pending().get("files", ()))
        df = self._scan_numbered(self.folder, selected - staged)
        if staged:
            df = df.union(
                self._scan_numbered(f"{self.folder}/{_COMPACTION_ROWS_PATH}", staged)
            )
        return df

    def _scan_numbered(self, root: str, partitions: Collection[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("added_in", "long")
            .add("batch_no", "long")
        )
        return self._scan(
            root, [f"{self._partition_name}={value}" for value in partitions], schema
        )

    def _finish_compaction(self) -> None:
        def rewrite_partition(value: str, num_files: int, order: list[str]) -> None:
            df = self._scan_numbered(f"{self.folder}/{_COMPACTION_ROWS_PATH}", [value])
            df = df.repartitionByRange(num_files, *order).sortWithinPartitions(
                "batch_no", *order
            )
            target_path = f"{self.folder}/{self._partition_name}={value}"
            df.write.parquet(target_path, "overwrite", "batch_no")

        if pending := self._pending():
            log.info(
                "Compacting %d partitions of %s", len(pending["files"]), self.folder
            )
            jobs = [
                partial(rewrite_partition, *plan, pending["order"])
                for plan in pending["files"].items()
            ]
            run_together(self.spark, *jobs)
            self._files.rename(
                _COMPACTION_PENDING_PATH, f"_compaction/done-{uuid.uuid4().hex}"
            )
