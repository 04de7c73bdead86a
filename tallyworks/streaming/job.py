"""Resumable streaming jobs with append and upsert sinks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.growing import ROWS_PER_FILE
from tallyworks.sources.partitioned import CopyOnWriteTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a `read` function for its output.

    Checkpoints are stored under `folder`, so a job created with the same directory resumes
    where the last one stopped. Use a new directory to start over. `compactions` has an entry
    for each table that accumulates files with every micro-batch.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    compactions: Mapping[str, Callable[[int], set[str]]] = field(default_factory=dict)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start().awaitTermination()
        return self.read()

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> dict[str, set[str]]:
        """Compact each table and return its rewritten partitions. The stream must be stopped."""
        return {
            table: compact(rows_per_file) for table, compact in self.compactions.items()
        }


def create_append_job(df: DataFrame, job_dir: str) -> StreamJob:
    """Create a job that appends each row of a stream exactly once to `<job_dir>/table`."""
    path = f"{job_dir}/table"
    reader = df.sparkSession.read.schema(df.schema)
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(writer, job_dir, lambda: reader.parquet(path))


def create_upsert_job(
    aggregates: DataFrame, keys: Sequence[str], table: CopyOnWriteTable, job_dir: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregation into `table`.

    Update mode emits the full aggregate values of each changed group, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, keys)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(writer, job_dir, table.read)
