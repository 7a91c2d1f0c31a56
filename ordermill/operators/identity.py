"""Identity clusters: customer ids linked, transitively, by a shared e-mail or phone.

Customers and their normalized contacts form a bipartite graph; clusters are its connected components. A contact
shared by a large share of customers never gathers its customers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.components import connected_components
from ordermill.operators.reports import normalized_email
from ordermill.session import stored

# Phones shorter than this many digits are too generic to link customers.
MIN_PHONE_DIGITS = 8


def contact_links(customers: DataFrame) -> DataFrame:
    """(customer_id, contact) edges: ``e:`` + normalized e-mail and ``p:`` + phone digits (>= 8 digits)."""
    c = customers.where(F.col("customer_id").isNotNull())
    email = normalized_email("email")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    by_email = c.select("customer_id", F.concat(F.lit("e:"), email).alias("contact")).where(F.col("contact").isNotNull())
    by_phone = c.select("customer_id", F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits))
                        .alias("contact")).where(F.col("contact").isNotNull())
    return by_email.unionByName(by_phone).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer: ``cluster_id`` (least customer id of its component) and ``cluster_size``."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    # Customers sort before contacts, so the least node of a component is its least customer id.
    links = contact_links(customers).select(F.concat(F.lit("c:"), "customer_id"), "contact")
    members = connected_components(links).where(F.col("node").startswith("c:")).select(
        F.expr("substring(node, 3)").alias("customer_id"), F.expr("substring(component, 3)").alias("_least"))
    labels = stored(ids.join(members, "customer_id", "left")
                    .select("customer_id", F.coalesce("_least", "customer_id").alias("label")), "identity")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
