"""Staff shop queries that run on the people and purchases tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.shop import buyers, elementwise, history, people, spending
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def people_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate people, fill missing ages and names, and keep those over 30."""
    return people.clean_people(_read_people(spark, data_dir))


def top_paid_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid person in each department."""
    return people.get_top_earners(_read_people(spark, data_dir))


def top_paid_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid people in each department, including ties."""
    return people.get_top_earners(_read_people(spark, data_dir), keep_ties=True)


def email_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lists of duplicate and unique emails with their counts."""
    return people.write_email_lists(
        _read_people(spark, data_dir), new_temp_path(spark, "emails")
    )


def email_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate people by email address."""
    return people.deduplicate_by_email(_read_people(spark, data_dir)).select(
        "email", "person_id", "name"
    )


def product_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average purchase amount per product."""
    return spending.average_by_product(_read_purchases(spark, data_dir))


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest total spend."""
    return spending.rank_customers_by_spend(_read_purchases(spark, data_dir)).limit(1)


def products_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly kettle and tent sales for months with kettle sales."""
    return spending.compare_monthly_sales(
        _read_purchases(spark, data_dir), "kettle", "tent"
    )


def people_purchases_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to their buyers, dropping unmatched purchases."""
    return buyers.purchases_with_buyer(
        _read_people(spark, data_dir), _read_purchases(spark, data_dir)
    )


def people_purchases_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join people to purchases, keeping people with no purchases."""
    return buyers.people_with_purchases(
        _read_people(spark, data_dir), _read_purchases(spark, data_dir)
    )


def people_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with no purchases."""
    return buyers.find_people_without_purchases(
        _read_people(spark, data_dir), _read_purchases(spark, data_dir)
    )


def people_without_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with no purchases or with a purchase whose amount is null."""
    return buyers.find_people_without_amount(
        _read_people(spark, data_dir), _read_purchases(spark, data_dir)
    )


def named_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and total spend of each known buyer."""
    return buyers.total_spend_with_names(
        _read_people(spark, data_dir), _read_purchases(spark, data_dir)
    )


def purchase_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative spend at every purchase."""
    return history.running_total(_read_purchases(spark, data_dir))


def purchase_previous_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase amount with the same customer's previous one."""
    return history.previous_difference(_read_purchases(spark, data_dir))


def purchase_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling average amount over their last seven purchases."""
    return history.rolling_average(_read_purchases(spark, data_dir))


def purchase_seven_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling average amount over the last seven calendar days."""
    return history.seven_day_average(_read_purchases(spark, data_dir))


def number_range_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square, double and label the even numbers above 5, up to the purchase count."""
    return elementwise.transform_even_numbers(
        spark, last=_read_purchases(spark, data_dir).count()
    )


def batch_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply amounts by ten in batches across four partitions, tagging rows by partition."""
    return elementwise.scale_amounts(
        _read_purchases(spark, data_dir), factor=10, partitions=4
    )
