"""Schemas and readers for input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import csv_options

# String columns of the three retail exports, in file order.
RAW_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "signup_date",
    "country",
    "state",
    "postal_code",
    "is_active",
    "loyalty_points",
)
RAW_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "price",
    "cost",
    "stock_quantity",
    "weight_kg",
    "created_date",
    "is_active",
)
RAW_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_date",
    "quantity",
    "unit_price",
    "discount_pct",
    "total_amount",
    "payment_method",
    "order_status",
)


def _build_string_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "raw_customers": f"line_no bigint, {_build_string_schema(RAW_CUSTOMER_COLUMNS)}",
    "raw_products": f"line_no bigint, {_build_string_schema(RAW_PRODUCT_COLUMNS)}",
    "raw_orders": f"line_no bigint, {_build_string_schema(RAW_ORDER_COLUMNS)}",
    "raw_order_updates": f"line_no bigint, changed_at timestamp, {_build_string_schema(RAW_ORDER_COLUMNS)}",
    "movie_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movie_titles": "movie_id bigint, title string, release_date string, genres string",
    "hero_lines": "line string",
    "hero_names": "line string",
    "people": (
        "person_id bigint, name string, age bigint, city string, email string, "
        "department string, salary bigint"
    ),
    "purchases": (
        "customer_id bigint, order_id bigint, amount float, product string, purchase_date date"
    ),
    "event_requests": (
        "request_id bigint, received_at timestamp, event_time timestamp, user_id bigint, "
        "path string, body string"
    ),
    "app_logs": "line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_folder(
    spark: SparkSession,
    input_dir: str,
    name: str,
    file_format: str = "parquet",
    *,
    multiline: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from the files that arrive in `input_dir`.

    Supported formats are `parquet`, `json` lines and `csv` with a header. Each micro-batch
    reads all new files, or the oldest `files_per_batch` of them. Malformed JSON records are
    preserved in the extra column `unreadable_line`.
    """
    schema = SCHEMAS[name]
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    if file_format == "csv":
        options |= csv_options(header=True, multiline=multiline)
    if file_format == "json":
        schema += ", unreadable_line string"
        options |= {"columnNameOfCorruptRecord": "unreadable_line"}
    return spark.readStream.load(input_dir, file_format, schema, **options)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table with a bounded number of files per micro-batch."""
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return stream_folder(
        spark, f"{data_dir}/{{{name}.parquet}}", name, files_per_batch=1000
    )
