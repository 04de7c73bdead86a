"""Upsert order changes into the orders table and incrementally refresh its monthly report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.joins import semi_join
from tallyworks.operators.rows import deduplicate_by_key
from tallyworks.operators.windows import add_trailing_measures
from tallyworks.plans.retail.cleaning import (
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    ORDERS,
    ParentTables,
)
from tallyworks.plans.retail.reports import revenue_by_month
from tallyworks.session import run_together
from tallyworks.sources.partitioned import CopyOnWriteTable
from tallyworks.sources.workspace import (
    drop_staged,
    discarding_staged,
    stage,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

_STORED_ORDER_SCHEMA = (
    f"{ORDER_SCHEMA}, changed_at timestamp, line_no bigint, merge_action string"
)
_REPORT_SCHEMA = (
    "order_month date, order_count bigint, units_sold bigint, monthly_revenue double"
)


def get_valid_changes(raw_changes: DataFrame, parents: ParentTables) -> DataFrame:
    """Return timestamped changes that pass order validation. An order may have several."""
    timestamped_changes = raw_changes.filter(isnotnull("changed_at"))
    return parents.keep_known(ORDERS.valid_rows(ORDERS.tidy(timestamped_changes)))


def build_order_history(initial_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each changed order, with one row per version.

    `valid_from` is null for the initial version, and `valid_to` is null for the current one.
    """
    changes = stage(changes, "changes")
    superseded_orders = stage(
        semi_join(initial_orders, changes, "order_id"), "replaced"
    )
    # Versions are sorted newest first, so `lag` returns each version's successor.
    sort_key = struct(
        isnull("changed_at"), -unix_micros("changed_at"), bitwise_not("line_no")
    )
    versions = add_trailing_measures(
        superseded_orders.unionByName(changes, allowMissingColumns=True).withColumn(
            "age", sort_key
        ),
        "order_id",
        ["age", "changed_at"],
        lookback=1,
        measures=lambda window: {"valid_to": lag("changed_at").over(window)},
    )
    return versions.select(
        *ORDER_COLUMNS, col("changed_at").alias("valid_from"), "valid_to"
    )


def get_orders_table(spark: SparkSession, folder: str) -> CopyOnWriteTable:
    """Return the orders table in `folder`, partitioned by month.

    `changed_at` and `line_no` identify the change that produced a row, if any.
    `merge_action` is relative to the initial load: `kept`, `updated` or `inserted`.
    """
    return CopyOnWriteTable(
        spark, folder, _STORED_ORDER_SCHEMA, "month", truncate_to_month("order_date")
    )


def get_or_create_orders_table(
    folder: str, initial_orders: DataFrame
) -> CopyOnWriteTable:
    """Return the orders table in `folder`, creating it from cleaned `initial_orders` if missing."""
    orders = get_orders_table(initial_orders.sparkSession, folder)
    if not orders.exists():
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp"),
            "line_no": lit(None).cast("bigint"),
            "merge_action": lit("kept"),
        }
        orders.replace((), initial_orders.withColumns(initial_metadata))
    return orders


def merge_changes(
    orders: CopyOnWriteTable,
    raw_changes: DataFrame,
    parents: ParentTables,
    delivery: str | None = None,
) -> None:
    """Upsert order changes into the table, rewriting only the affected month partitions.

    Invalid rows are ignored. Among an order's valid versions, including the stored one, the
    latest `changed_at` is kept, with ties broken by highest `line_no`. Merges are therefore
    idempotent and order-independent. A batch named by `delivery` is skipped if already merged.
    """
    if delivery and orders.has_applied(delivery):
        log.warning("Delivery %s is already merged into %s", delivery, orders.folder)
        return
    with discarding_staged(orders.spark):
        _merge_latest_changes(
            orders, _stage_latest_changes(raw_changes, parents), delivery
        )


def initialize_and_merge(
    folder: str,
    initial_orders: DataFrame,
    raw_changes: DataFrame,
    parents: ParentTables,
) -> CopyOnWriteTable:
    """Get or create the orders table while concurrently cleaning the changes, then merge them."""
    orders, latest = run_together(
        initial_orders.sparkSession,
        lambda: get_or_create_orders_table(folder, initial_orders),
        lambda: _stage_latest_changes(raw_changes, parents),
    )
    _merge_latest_changes(orders, latest, delivery=None)
    drop_staged(latest)
    return orders


def _stage_latest_changes(raw_changes: DataFrame, parents: ParentTables) -> DataFrame:
    newest_first = [desc("changed_at"), desc("line_no")]
    valid_changes = get_valid_changes(raw_changes, parents)
    return stage(
        deduplicate_by_key(valid_changes, ["order_id"], newest_first), "latest"
    )


def _merge_latest_changes(
    orders: CopyOnWriteTable, latest: DataFrame, delivery: str | None
) -> None:
    month_aggs = {
        date_col: collect_set(truncate_to_month(date_col).cast("string"))
        for date_col in ("stored_date", "order_date")
    }
    with discarding_staged(orders.spark):
        upserts, metrics = stage_with_metrics(
            _filter_newer_changes(latest, orders.read()), "winners", **month_aggs
        )
        affected_months = set().union(*metrics.values())
        unchanged_orders = orders.read(affected_months).join(
            upserts, "order_id", "anti"
        )
        orders.replace(
            affected_months,
            unchanged_orders.unionByName(upserts.drop("stored_date")),
            delivery,
        )


def _filter_newer_changes(latest: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Return new orders and newer versions, with `merge_action` and the replaced `stored_date`."""
    version = struct("changed_at", "line_no")
    # Semi-join first so a small batch can be broadcast and the table scanned without a shuffle.
    matched_orders = existing_orders.join(latest, "order_id", "semi").select(
        "order_id",
        version.alias("stored_version"),
        col("order_date").alias("stored_date"),
        col("merge_action").alias("stored_action"),
    )
    in_initial_load = col("stored_action").isin("kept", "updated")
    return (
        latest.join(matched_orders, "order_id", "left")
        .filter(isnull("stored_version.changed_at") | (version > col("stored_version")))
        .withColumn(
            "merge_action", when(in_initial_load, "updated").otherwise("inserted")
        )
        .drop("stored_version", "stored_action")
    )


def refresh_monthly_report(folder: str, orders: CopyOnWriteTable) -> CopyOnWriteTable:
    """Create or incrementally refresh the monthly revenue report in `folder`, in a single job.

    The report records the last orders commit it processed, and only months changed since then
    are recomputed. This also picks up merges made by a stream, or by a job that stopped before
    refreshing the report.
    """
    report = CopyOnWriteTable(
        orders.spark, folder, _REPORT_SCHEMA, "month", col("order_month")
    )
    processed_commit_number = int(report.commits.latest().name or 0)
    latest_commit = orders.commits.latest()
    if affected_months := latest_commit.changed_after(processed_commit_number):
        report.replace(
            affected_months,
            revenue_by_month(orders.read(affected_months)),
            str(latest_commit.number),
        )
    return report


def merge_and_refresh(
    folder: str,
    initial_orders: DataFrame,
    raw_changes: DataFrame,
    parents: ParentTables,
    delivery: str,
) -> DataFrame:
    """Apply a batch of changes to the `orders` and `monthly_revenue` tables under `folder`.

    Returns the full report, with rewritten months flagged as `refreshed`.
    """
    orders = get_or_create_orders_table(f"{folder}/orders", initial_orders)
    refresh_monthly_report(f"{folder}/monthly_revenue", orders)
    merge_changes(orders, raw_changes, parents, delivery)
    report = refresh_monthly_report(f"{folder}/monthly_revenue", orders)
    affected_months = orders.partitions_changed_by(delivery)
    return report.read().withColumn(
        "refreshed", col("order_month").cast("string").isin(affected_months)
    )
