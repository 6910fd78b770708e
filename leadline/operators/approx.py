"""Approximate aggregates for dashboards over very large exports.

Distinct customers use HyperLogLog++ sketches (``approx_count_distinct``), whose
partial aggregates are small fixed-size buffers merged across tasks. Quantiles use
Greenwald-Khanna summaries (``percentile_approx``), which return values that occur in
the data with a rank error of at most ``1 / accuracy`` of the group size. Row counts
stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_customers(leads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct e-mails per (creation month, channel)."""
    rows = leads.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy(F.trunc("created_at", "month").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("email", rsd).alias("customers")))


def approx_premium_quartiles(contracts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of known premiums per status."""
    q = F.percentile_approx("premium", [0.25, 0.5, 0.75], accuracy)
    return (contracts.where(F.col("premium").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"), q.alias("q"))
            .select("status", "count", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def approx_days_to_sign_percentiles(mart: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of days to sign, by last touch."""
    q = F.percentile_approx("days_to_sign", [0.5, 0.9], accuracy)
    return (mart.where(F.col("is_last_touch") & F.col("days_to_sign").isNotNull()).groupBy("source")
            .agg(F.count(F.lit(1)).alias("contracts"), q.alias("q"))
            .select("source", "contracts", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))
