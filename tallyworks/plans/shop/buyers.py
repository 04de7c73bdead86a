"""Joins between people and purchases, where `customer_id` references `person_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyworks.operators.joins import lookup, skew_safe_left_join, anti_join
from tallyworks.plans.shop.spending import total_spend

_PERSON_COLUMNS = ("person_id", "name")
_PURCHASE_COLUMNS = ("customer_id", "order_id", "amount")


def _with_person_id(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("person_id", col("customer_id"))


def purchases_with_buyer(people: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join purchases to their buyers, dropping unmatched purchases."""
    return lookup(_with_person_id(purchases), people, "person_id").select(
        *_PERSON_COLUMNS, *_PURCHASE_COLUMNS
    )


def people_with_purchases(people: DataFrame, purchases: DataFrame) -> DataFrame:
    """Left join people to purchases; people with no purchases appear once with nulls."""
    return skew_safe_left_join(people, _with_person_id(purchases), "person_id").select(
        *_PERSON_COLUMNS, *_PURCHASE_COLUMNS
    )


def find_people_without_purchases(people: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return people with no purchases."""
    return anti_join(people, _with_person_id(purchases), "person_id").select(
        *_PERSON_COLUMNS
    )


def find_people_without_amount(people: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return people with no purchases, plus one buyer row per purchase with a null amount."""
    null_amount_purchases = purchases_with_buyer(
        people, purchases.filter(isnull("amount"))
    )
    return find_people_without_purchases(people, purchases).unionByName(
        null_amount_purchases.select(*_PERSON_COLUMNS)
    )


def total_spend_with_names(people: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the name and total spend of each buyer found in `people`."""
    totals = _with_person_id(total_spend(purchases))
    return people.join(totals, "person_id").select(*_PERSON_COLUMNS, "total_spend")
