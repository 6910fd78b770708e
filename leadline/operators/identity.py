"""E-mail identity clusters: connected components of e-mails linked by shared records.

Edges join e-mails that appear on staged lead rows of one lead id, and a contract's
e-mail with the e-mails of the lead rows it names. Within a lead id the e-mails are
linked as a star to the smallest one, which connects them as well as all pairs would
while producing one edge per e-mail instead of one per pair.

Components come from :mod:`leadline.operators.components`, whose number of rounds does
not grow with the length of chains of e-mails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.components import connected_components


def email_edges(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Undirected links (a, b) between different e-mails."""
    lead_rows = leads.where(F.col("email").isNotNull() & F.col("lead_id").isNotNull()).select(
        "lead_id", "email").distinct()
    hubs = lead_rows.groupBy("lead_id").agg(F.min("email").alias("hub"))
    star = lead_rows.join(hubs, "lead_id").select(F.col("email").alias("a"), F.col("hub").alias("b"))
    linked = (contracts.where(F.col("email").isNotNull() & F.col("lead_id").isNotNull())
              .select("lead_id", F.col("email").alias("a")).distinct()
              .join(hubs, "lead_id").select("a", F.col("hub").alias("b")))
    return star.unionByName(linked).where(F.col("a") != F.col("b"))


def email_identity_clusters(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per e-mail with its cluster (smallest e-mail of it) and cluster size."""
    vertices = (leads.select(F.col("email").alias("v"))
                .unionByName(contracts.select(F.col("email").alias("v")))
                .where(F.col("v").isNotNull()).distinct())
    linked = connected_components(email_edges(leads, contracts))
    labels = vertices.join(linked, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("email"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("long").alias("cluster_size")))
