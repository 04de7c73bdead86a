"""Cleaning and queries for the people table. String comparisons are always exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tallyworks.operators.rows import (
    fill_with_mean,
    deduplicate_by_key,
    get_top_n_with_ties,
)


def clean_people(people: DataFrame, older_than: int = 30) -> DataFrame:
    """Deduplicate people, fill missing ages and names, and keep ages above `older_than`.

    Rows with the same name, age and city are duplicates, and the lowest ID is kept. The
    mean age is computed after deduplication so that duplicates don't bias it.
    """
    deduplicated = people.groupBy("name", "age", "city").agg(
        F.min("person_id").alias("person_id")
    )
    return (
        fill_with_mean(deduplicated, "age")
        .fillna({"name": "Unknown"})
        .filter(col("age") > older_than)
        .select("person_id", "name", "age", "city")
    )


def get_top_earners(people: DataFrame, *, keep_ties: bool = False) -> DataFrame:
    """Return each department's top earner, breaking ties by lowest ID unless `keep_ties` is set."""
    if keep_ties:
        top_earners = get_top_n_with_ties(people, ["department"], "salary", 1)
    else:
        top_earners = deduplicate_by_key(
            people, ["department"], [desc("salary"), "person_id"]
        )
    return top_earners.select("department", "person_id", "name", "salary")


def email_counts(people: DataFrame) -> DataFrame:
    """Count the occurrences of each email and flag duplicates."""
    counts = people.groupBy("email").agg(count("*").alias("occurrences"))
    return counts.withColumn("is_duplicate", col("occurrences") > 1)


def write_email_lists(people: DataFrame, output_dir: str) -> DataFrame:
    """Write `email_counts` to `emails/list=repeated` and `emails/list=single`; return both."""
    path = f"{output_dir}/emails"
    partition_value = when(col("is_duplicate"), "repeated").otherwise("single")
    counts = email_counts(people).withColumn("list", partition_value)
    counts.write.mode("overwrite").partitionBy("list").parquet(path)
    return people.sparkSession.read.schema(counts.schema).parquet(path).drop("list")


def deduplicate_by_email(people: DataFrame) -> DataFrame:
    """Keep the person with the lowest ID for each email; null emails form one group."""
    return deduplicate_by_key(people, ["email"], ["person_id"])
