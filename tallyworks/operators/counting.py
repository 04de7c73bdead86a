"""Row counts collected as observed metrics of another job, avoiding a second scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


class CountedRows:
    """Observed row counter. Exactly one job must fully consume `rows` before `count` is called."""

    def __init__(self, df: DataFrame):
        self._source = df
        self._observation = Observation()
        is_first_row = monotonically_increasing_id() % (1 << _ROW_BITS) == 0
        tagged_df = df.withColumn("_task", when(is_first_row, spark_partition_id()))
        metrics = [F.count("*").alias("rows"), collect_list("_task").alias("tasks")]
        self.rows = tagged_df.observe(self._observation, *metrics).drop("_task")

    def count(self) -> int:
        """Return the row count once the job has finished.

        Falls back to counting the source if Spark reran a task (e.g. after executor loss) or
        skipped the scan.
        """
        try:
            row_count, task_ids = self._observation.get.values()
        except Py4JJavaError:
            # Spark reports no metrics for plan nodes that were optimised away.
            return self._source.count()
        return (
            row_count
            if 0 < len(set(task_ids)) == len(task_ids)
            else self._source.count()
        )
