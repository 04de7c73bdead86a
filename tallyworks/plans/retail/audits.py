"""Data quality reports for the raw exports: column profiles, duplicate keys and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallyworks.functions import dates, numbers
from tallyworks.functions.text import blank_to_null
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import union_all
from tallyworks.plans.retail.cleaning import (
    EXPORTS,
    ExportSpec,
    ParentTables,
    RetailTables,
)
from tallyworks.sources.files import write_parquet

NUMERIC_COLUMNS = (
    "loyalty_points",
    "price",
    "cost",
    "stock_quantity",
    "quantity",
    "unit_price",
    "discount_pct",
    "total_amount",
)
DATE_COLUMNS = ("signup_date", "created_date", "order_date", "ship_date")


def _unpivot_columns(raw: RetailTables, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to one row per value, across all exports that contain them."""
    unpivoted_df = union_all(
        df.unpivot(
            [],
            [name for name in columns if name in export.cells],
            "column_name",
            "cell",
        )
        for export, df in zip(EXPORTS, raw)
    )
    return unpivoted_df.withColumn("cell", blank_to_null(col("cell")))


def profile_numeric_values(raw: RetailTables) -> DataFrame:
    """Report how each distinct numeric value parses as an integer, number, money and price."""
    raw_value = col("cell")
    return (
        _unpivot_columns(raw, NUMERIC_COLUMNS)
        .dropna(subset="cell")
        .groupBy("cell")
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {
                "as_integer": numbers.parse_integer(raw_value),
                "as_number": numbers.parse_number(raw_value),
                "as_money": numbers.parse_money(raw_value),
                "as_price": numbers.parse_price(raw_value),
            }
        )
    )


def profile_date_formats(raw: RetailTables) -> DataFrame:
    """Report the value count and date range for each date column and format.

    A value is ambiguous if it was parsed month-first but gives a different valid date day-first.
    Values are counted before parsing, so each distinct string is parsed once.
    """
    raw_value = col("cell")
    date_format = when(raw_value.isNull(), "missing").otherwise(
        dates.detect_date_format(raw_value)
    )
    is_ambiguous = col("date") != dates.parse_date(raw_value, ["dd-MM-yyyy"])
    return (
        _unpivot_columns(raw, DATE_COLUMNS)
        .groupBy("column_name", "cell")
        .agg(count("*").alias("cells"))
        .withColumn("date", dates.parse_date(raw_value))
        .groupBy(
            "column_name", coalesce(date_format, lit("unreadable")).alias("layout")
        )
        .agg(
            F.sum("cells").alias("cell_count"),
            F.sum(when(is_ambiguous, col("cells")).otherwise(0)).alias(
                "ambiguous_count"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def profile_missing_values(raw: RetailTables) -> DataFrame:
    """Count nulls, placeholders and whitespace-padded values per text column in a single scan."""
    return union_all(_profile_export(export, df) for export, df in zip(EXPORTS, raw))


def _profile_export(export: ExportSpec, raw: DataFrame) -> DataFrame:
    normalized_with_raw = export.tidy(raw.withColumn("raw", struct(*export.cells)))
    profile_exprs = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count(raw.{name}) AS null_count,
            count(raw.{name}) - count({name}) AS placeholder_count,
            count_if(raw.{name} != {name}) AS padded_count
        )""" for name in export.cells)
    return normalized_with_raw.selectExpr(f"array({profile_exprs}) AS profiles").select(
        lit(f"raw_{export.name}").alias("table_name"), inline("profiles")
    )


def find_duplicate_keys(raw: RetailTables) -> DataFrame:
    """Return duplicate keys with their distinct version count, where 1 means exact duplicates."""
    return union_all(
        _find_export_duplicate_keys(export, df) for export, df in zip(EXPORTS, raw)
    )


def _find_export_duplicate_keys(export: ExportSpec, raw: DataFrame) -> DataFrame:
    """Find an export's duplicate keys, comparing only their rows since most keys are unique."""
    normalized_df = export.tidy(raw)
    duplicate_keys = (
        normalized_df.groupBy(export.key)
        .agg(count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
        .filter(col("row_count") > 1)
    )
    versions = (
        lookup(normalized_df, duplicate_keys, export.key).drop("line_no").distinct()
    )
    return (
        versions.groupBy(export.key, "row_count", "first_line_no")
        .agg(count("*").alias("version_count"))
        .select(
            lit(export.name).alias("table_name"),
            col(export.key).alias("key_text"),
            "row_count",
            "version_count",
            "first_line_no",
        )
    )


def quarantine(raw: RetailTables, parents: ParentTables, folder: str) -> DataFrame:
    """Overwrite the `rejected_rows` subfolder with the rejected rows and return them as stored."""
    return write_parquet(rejected_rows(raw, parents), f"{folder}/rejected_rows")


def rejected_rows(raw: RetailTables, parents: ParentTables) -> DataFrame:
    """Return every row dropped by cleaning, with its `reason` and raw values (`cells`).

    The reason is `duplicate` for any occurrence of a key after the first, and otherwise the first
    required column without a valid value. Foreign keys not found in `parents` are invalid.
    """
    customers, products, orders = (
        export.convert(export.first_lines(df)) for export, df in zip(EXPORTS, raw)
    )
    deduplicated_tables = (customers, products, parents.null_unknown_ids(orders))
    return union_all(map(_find_export_rejected_rows, EXPORTS, raw, deduplicated_tables))


def _find_export_rejected_rows(
    export: ExportSpec, raw: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Find an export's rejected rows. Checks need few columns, so wide raw rows are joined last."""
    validation_results = deduplicated_df.select(
        "line_no", lit(True).alias("is_first"), export.flaw().alias("flaw")
    )
    reason = (
        when(col("is_first"), col("flaw"))
        .when(blank_to_null(col(export.key)).isNull(), export.key)
        .otherwise("duplicate")
    )
    raw_values = map_from_arrays(lit(list(export.cells)), array(*export.cells))
    return (
        raw.join(validation_results, "line_no", "left")
        .withColumns(
            {"table_name": lit(export.name), "reason": reason, "cells": raw_values}
        )
        .select("table_name", "line_no", "reason", "cells")
        .dropna(subset="reason")
    )
