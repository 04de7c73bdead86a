"""Product co-purchase similarity and customer identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, sqrt

from tallyworks.operators import graph
from tallyworks.operators.cooccurrence import count_cooccurrences
from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import stage


def compute_product_similarity(
    orders: DataFrame, min_common_buyers: int = 3
) -> DataFrame:
    """Compute cosine similarity for product pairs that share at least `min_common_buyers` buyers.

    Avoids a full self-join of a walk-in account's products, which may span most of the catalog.
    """
    purchases = stage(orders.select("customer_id", "product_id").distinct(), "bought")
    norm_product = sqrt(col("groups1").cast("double") * col("groups2"))
    return count_cooccurrences(
        purchases, "customer_id", "product_id", min_common_buyers
    ).select(
        least("item1", "item2").alias("product1"),
        greatest("item1", "item2").alias("product2"),
        col("common").alias("common_buyers"),
        (col("common") / norm_product).alias("score"),
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email or phone number.

    Each account is linked only to the lowest account ID with the same contact. This gives the
    same components as linking every pair, and stays linear for a widely shared dummy phone number.
    Phone numbers are all digits and cannot collide with emails, so both use one column.
    """
    exploded_contacts = customers.select(
        "customer_id", explode(array("email", "phone")).alias("contact")
    )
    contacts = stage(exploded_contacts.dropna(subset="contact"), "contacts")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(col("lowest") < col("highest"))
    )
    edges = (
        lookup(contacts, shared_contacts, "contact")
        .filter(col("lowest") < col("customer_id"))
        .select(col("lowest").alias("a"), col("customer_id").alias("b"))
    )
    nodes = contacts.select(col("customer_id").alias("node")).distinct()
    components = graph.groups(nodes, stage(edges, "ties"))
    return components.toDF("customer_id", "group_id", "group_size")
