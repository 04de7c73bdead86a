"""Clean the string-typed retail exports into typed, validated rows.

Every export goes through the same steps: trim values and replace placeholders with null,
deduplicate by key, parse the columns, null out-of-range values, and drop rows missing a
required value. Deduplication keeps the first row per key even if it later fails validation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, initcap, isnull, upper, when

from tallyworks.functions import numbers, text
from tallyworks.functions.dates import parse_date
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import (
    add_columns_with_pushdown_barrier,
    deduplicate_by_key,
)
from tallyworks.sources.tables import (
    RAW_CUSTOMER_COLUMNS,
    RAW_ORDER_COLUMNS,
    RAW_PRODUCT_COLUMNS,
)

# Maps each canonical country name to its alternative spellings.
COUNTRY_SYNONYMS = {"USA": ("US", "U.S.A.", "United States")}

# Valid values of `order_status`.
ORDER_STATUSES = (
    "PENDING",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "RETURNED",
)

ORDER_SCHEMA = (
    "product_id string, customer_id string, order_id string, order_date date, ship_date date, "
    "quantity int, unit_price double, discount_pct float, total_amount double, "
    "payment_method string, order_status string"
)
ORDER_COLUMNS = tuple(field.split()[0] for field in ORDER_SCHEMA.split(","))


class ParentTables(NamedTuple):
    """The clean customer and product tables that order foreign keys must reference.

    Customer IDs are compared as plain decimal strings, so `01` and `1.0` match no customer.
    """

    customers: DataFrame
    products: DataFrame

    def keep_known(self, orders: DataFrame) -> DataFrame:
        """Keep orders whose customer and product exist, without fan-out on duplicate IDs."""
        for join_key, parent_ids in self._ids().items():
            orders = lookup(orders, parent_ids, join_key, "semi")
        return orders

    def null_unknown_ids(self, orders: DataFrame) -> DataFrame:
        """Return all orders, with unmatched customer and product IDs set to null."""
        for join_key, parent_ids in self._ids().items():
            lookup_df = parent_ids.distinct().withColumn("known", col(join_key))
            orders = (
                lookup(orders, lookup_df, join_key, "left")
                .drop(join_key)
                .withColumnRenamed("known", join_key)
            )
        return orders

    def _ids(self) -> dict[str, DataFrame]:
        return {
            "customer_id": self.customers.select(col("customer_id").cast("string")),
            "product_id": self.products.select("product_id"),
        }


class RetailTables(NamedTuple):
    """The three retail tables, raw or clean."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @property
    def parents(self) -> ParentTables:
        """The two parent tables that orders reference."""
        return ParentTables(self.customers, self.products)

    def register(self) -> None:
        """Register each table as a temporary view under its unqualified name."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)


class CleaningRules(NamedTuple):
    """An export's column parsers and the validation checks applied to the parsed values."""

    parsers: dict[str, Column]
    checks: dict[str, Column]


@dataclass(frozen=True)
class ExportSpec:
    """The raw string columns and validation rules for one type of export."""

    name: str
    key: str
    cells: tuple[str, ...]
    required: tuple[str, ...]
    rules: Callable[[], CleaningRules]

    def tidy(self, raw_df: DataFrame) -> DataFrame:
        """Trim all values and replace placeholders with null."""
        return raw_df.withColumns(_blanks_to_null(self.cells))

    def first_lines(self, raw_df: DataFrame) -> DataFrame:
        """Normalize and deduplicate rows, keeping the lowest `line_no` per non-null key."""
        return deduplicate_by_key(
            self.tidy(raw_df).dropna(subset=self.key), [self.key], ["line_no"]
        )

    def convert(self, normalized_df: DataFrame) -> DataFrame:
        """Parse normalized strings into typed values, nulling invalid ones. No rows are dropped."""
        parsers, checks = self.rules()
        return add_columns_with_pushdown_barrier(
            normalized_df.withColumns(parsers).withColumns(checks), self.required
        )

    def valid_rows(self, normalized_df: DataFrame) -> DataFrame:
        """Parse the rows and drop those missing a required value."""
        return self.convert(normalized_df).dropna(subset=self.required)

    def flaw(self) -> Column:
        """Return the name of a parsed row's first null required column, or null if it is valid."""
        return coalesce(*[when(isnull(name), name) for name in self.required])


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _blanks_to_null(columns: tuple[str, ...]) -> dict[str, Column]:
    return {name: text.blank_to_null(col(name)) for name in columns}


@cache
def _customer_rules() -> CleaningRules:
    return CleaningRules(
        parsers={
            "customer_id": numbers.parse_integer(col("customer_id")),
            "email": text.clean_email(col("email")),
            "phone": text.clean_phone(col("phone")),
            "signup_date": parse_date(col("signup_date")),
            "country": text.map_synonyms(col("country"), COUNTRY_SYNONYMS),
            "state": upper("state"),
            "is_active": text.parse_flag(col("is_active")),
            "loyalty_points": numbers.parse_integer(col("loyalty_points")),
        },
        checks={"loyalty_points": numbers.floor_at_zero(col("loyalty_points"))},
    )


@cache
def _product_rules() -> CleaningRules:
    return CleaningRules(
        parsers={
            "product_id": text.null_if_no_match(col("product_id"), r"P\d+"),
            "product_name": text.clean_title(col("product_name")),
            "category": initcap("category"),
            "brand": initcap("brand"),
            "price": numbers.parse_price(col("price")),
            "cost": numbers.parse_money(col("cost")),
            "stock_quantity": numbers.parse_integer(col("stock_quantity")),
            "weight_kg": numbers.parse_measure(col("weight_kg")).cast("float"),
            "created_date": parse_date(col("created_date")),
            "is_active": text.parse_flag(col("is_active")),
        },
        checks={
            "price": numbers.null_if_below(col("price"), 0),
            "cost": numbers.null_if_below(col("cost"), 0),
            "stock_quantity": numbers.floor_at_zero(col("stock_quantity")),
        },
    )


@cache
def _order_rules() -> CleaningRules:
    return CleaningRules(
        parsers={
            "order_date": parse_date(col("order_date")),
            "ship_date": parse_date(col("ship_date")),
            "quantity": numbers.parse_integer(col("quantity")),
            "unit_price": numbers.parse_money(col("unit_price")),
            "discount_pct": numbers.parse_number(col("discount_pct")),
            "total_amount": numbers.parse_money(col("total_amount")),
            "payment_method": initcap("payment_method"),
            "order_status": upper("order_status"),
        },
        checks={
            "ship_date": when(col("ship_date") >= col("order_date"), col("ship_date")),
            "quantity": numbers.null_if_below(col("quantity"), 1),
            "unit_price": numbers.null_if_below(col("unit_price"), 0),
            "discount_pct": numbers.null_if_out_of_range(
                col("discount_pct"), 0, 100
            ).cast("float"),
            "total_amount": numbers.null_if_below(col("total_amount"), 0),
            "order_status": text.null_if_not_in(col("order_status"), ORDER_STATUSES),
        },
    )


CUSTOMERS = ExportSpec(
    name="customers",
    key="customer_id",
    cells=RAW_CUSTOMER_COLUMNS,
    required=("customer_id", "first_name", "last_name", "email", "signup_date"),
    rules=_customer_rules,
)
PRODUCTS = ExportSpec(
    name="products",
    key="product_id",
    cells=RAW_PRODUCT_COLUMNS,
    required=("product_id", "product_name", "category", "price"),
    rules=_product_rules,
)
ORDERS = ExportSpec(
    name="orders",
    key="order_id",
    cells=RAW_ORDER_COLUMNS,
    required=("order_id", "customer_id", "product_id", "order_date", "quantity"),
    rules=_order_rules,
)
EXPORTS = (CUSTOMERS, PRODUCTS, ORDERS)


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return typed customers. IDs are deduplicated as strings, so `1` and `01` both remain as 1."""
    return CUSTOMERS.valid_rows(CUSTOMERS.first_lines(raw_df)).select(*CUSTOMERS.cells)


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return typed products, one row per `product_id`."""
    return PRODUCTS.valid_rows(PRODUCTS.first_lines(raw_df)).select(*PRODUCTS.cells)


def clean_orders(raw_df: DataFrame, parents: ParentTables) -> DataFrame:
    """Return typed orders that reference clean customers and products, one row per `order_id`."""
    return parents.keep_known(ORDERS.valid_rows(ORDERS.first_lines(raw_df))).select(
        *ORDER_COLUMNS
    )


def clean_parents(raw_tables: RetailTables) -> ParentTables:
    """Clean the customer and product tables."""
    return ParentTables(
        clean_customers(raw_tables.customers), clean_products(raw_tables.products)
    )


def clean_all(raw_tables: RetailTables) -> RetailTables:
    """Clean all three tables lazily, so a report parses only the columns it needs."""
    parents = clean_parents(raw_tables)
    return RetailTables(*parents, clean_orders(raw_tables.orders, parents))
