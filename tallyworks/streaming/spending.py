"""Streaming aggregation of purchase totals per customer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tallyworks.operators.rows import deduplicate_by_key
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.streaming.job import StreamJob

_SCHEMA = "customer_id bigint, purchase_count bigint, total_amount double, last_purchase_date date"


def customer_spend(purchases: DataFrame, job_dir: str) -> StreamJob:
    """Maintain each customer's purchase count, total spend and latest purchase date.

    The state holds one row per customer. Each micro-batch appends only the updated customers,
    and reads return the latest row per customer. Compaction drops superseded rows.
    """
    totals = purchases.groupBy("customer_id").agg(
        count("*").alias("purchase_count"),
        F.sum("amount").alias("total_amount"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
    table = AppendOnlyTable(purchases.sparkSession, f"{job_dir}/versions", _SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch_df)

    return StreamJob(
        totals.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
        lambda: _get_latest_per_customer(table.read_numbered()).drop("added_in"),
        {
            "versions": partial(
                table.compact, ["customer_id"], fold=_get_latest_per_customer
            )
        },
    )


def _get_latest_per_customer(versions: DataFrame) -> DataFrame:
    return deduplicate_by_key(versions, ["customer_id"], [desc("added_in")])
