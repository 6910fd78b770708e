"""Why conversion rates differ: between months by segment, and between channels by more than chance."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators.attribution import attribution_cutoff
from leadline.operators.staging import UNKNOWN

DIMENSIONS = ["vertical", "source", "region", "domain"]
FREE = "*"
DRAWS = 4000


# Months --------------------------------------------------------------------------------
def email_domain(email: str) -> Column:
    """What follows the last ``@``, or ``unknown``."""
    return F.when(F.col(email).contains("@"), F.substring_index(email, "@", -1)).otherwise(UNKNOWN)


def segment_counts(mart: DataFrame) -> DataFrame:
    """(lead_month, fixed, the four dimensions, n, k): leads and conversions of every segment.

    A segment fixes one or more dimensions; the others show ``*``. ``fixed`` marks which, so
    that a value ``*`` in the data is no mix-up. Leads are counted by all four dimensions
    first and only these counts are summed up for the wider segments.
    """
    finest = mart.withColumn("domain", email_domain("email")).groupBy("lead_month", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_last_touch").alias("k"))
    kept = [marks for marks in product((1, 0), repeat=len(DIMENSIONS)) if any(marks)]
    wider = F.array(*[F.struct(F.lit("".join(map(str, marks))).alias("fixed"), *[
        (F.col(d) if mark else F.lit(FREE)).alias(d) for d, mark in zip(DIMENSIONS, marks)]) for marks in kept])
    return (finest.select("lead_month", "n", "k", F.explode(wider).alias("s")).select("lead_month", "n", "k", "s.*")
            .groupBy("lead_month", "fixed", *DIMENSIONS).agg(F.sum("n").alias("n"), F.sum("k").alias("k")))


def explain_rate_changes(mart: DataFrame, top: int = 5, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """The segments that moved each complete month's conversion rate most against the month before.

    A segment's effect is how much smaller the change would be without its leads in both
    months. Segments whose removal leaves a month empty have none.
    """
    cutoff = F.broadcast(attribution_cutoff(mart))
    done = mart.join(cutoff, how="cross").where(F.date_add(F.last_day("lead_month"), window_days) <= F.col("cutoff"))

    def compared(counts: DataFrame, keys: list[str]) -> DataFrame:
        """Counts of a month (1) and of the month before it (0), for every month either belongs to."""
        roles = F.array(F.struct(F.col("lead_month").alias("month"), F.lit(1).alias("now")),
                        F.struct(F.add_months("lead_month", 1).alias("month"), F.lit(0).alias("now")))
        spread = counts.select("n", "k", *keys, F.explode(roles).alias("r"))
        return spread.groupBy(F.col("r.month").alias("lead_month"), *keys).agg(*[
            F.coalesce(F.sum(F.when(F.col("r.now") == now, F.col(c))), F.lit(0)).alias(f"{c}{now}")
            for c in "nk" for now in (1, 0)])

    months = done.groupBy("lead_month").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_last_touch").alias("k"))
    totals = compared(months, []).where("n1 > 0 and n0 > 0").select(
        "lead_month", *[F.col(c).alias(f"all_{c}") for c in ("n1", "n0", "k1", "k0")])
    change = F.col("all_k1") / F.col("all_n1") - F.col("all_k0") / F.col("all_n0")
    rest = ((F.col("all_k1") - F.col("k1")) / (F.col("all_n1") - F.col("n1"))
            - (F.col("all_k0") - F.col("k0")) / (F.col("all_n0") - F.col("n0")))
    effects = (compared(segment_counts(done), ["fixed", *DIMENSIONS]).join(F.broadcast(totals), "lead_month")
               .where("all_n1 > n1 and all_n0 > n0")
               .withColumns({"effect": F.round(change - rest, 9), "rate_change": change}))
    order = Window.partitionBy("lead_month").orderBy(
        F.abs("effect").desc(), F.length(F.regexp_replace("fixed", "0", "")), *DIMENSIONS)
    return effects.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lead_month", "rank", *DIMENSIONS, "effect", "rate_change")


# Channels --------------------------------------------------------------------------------
def channel_rate_differences(mart: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Per pair of channels the difference of their conversion rates with a 95 % interval.

    Leads of one customer are not independent, so the interval comes from a bootstrap over
    customers: in each draw every customer counts a Poisson-distributed number of times.
    Customers with the same leads and conversions per channel are interchangeable, and the
    times that m of them count add up to a Poisson number with mean m. So they are counted
    first, and the draws work on the few different customers instead of all.
    """
    customer = F.coalesce(F.concat(F.lit("e"), "email"), F.concat_ws(" ", F.lit("l"), "lead_id", "conversion_id"))
    per_customer = (mart.groupBy(customer.alias("customer"), "source")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_last_touch").alias("k"))
                    .groupBy("customer").agg(F.array_sort(F.collect_list(F.struct("source", "n", "k"))).alias("leads")))
    alike = per_customer.groupBy("leads").agg(F.count(F.lit(1)).alias("customers"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for leads, customers in zip(batch["leads"], batch["customers"]):
                kind = repr([(r["source"], int(r["n"]), int(r["k"])) for r in leads]).encode()
                times = np.random.default_rng([seed, zlib.crc32(kind), len(kind)]).poisson(customers, draws)
                for r in leads:
                    sums.setdefault(r["source"], np.zeros((draws, 2), np.int64))[:] += times[:, None] * [r["n"], r["k"]]
        for source, total in sums.items():
            yield pd.DataFrame({"source": source, "draw": np.arange(draws), "n": total[:, 0], "k": total[:, 1]})

    drawn = (alike.mapInPandas(draw, "source string, draw int, n long, k long").groupBy("source", "draw")
             .agg(F.sum("n").alias("n"), F.sum("k").alias("k")).where("n > 0").select("draw", "source", (F.col("k") / F.col("n")).alias("rate")))
    rates = mart.groupBy("source").agg((F.count_if("is_last_touch") / F.count(F.lit(1))).alias("rate"))

    def pairs(table: DataFrame, keys: list[str]) -> DataFrame:
        a, b = (table.select(*keys, F.col("source").alias(f"source_{x}"), F.col("rate").alias(f"rate_{x}")) for x in "ab")
        both = a.join(b, keys) if keys else a.join(F.broadcast(b), how="cross")
        return both.where("source_a < source_b").withColumn("difference", F.col("rate_a") - F.col("rate_b"))

    bounds = pairs(drawn, ["draw"]).groupBy("source_a", "source_b").agg(
        F.percentile("difference", F.lit(0.025)).alias("low"), F.percentile("difference", F.lit(0.975)).alias("high"))
    return pairs(rates, []).join(bounds, ["source_a", "source_b"], "left").select(
        "source_a", "source_b", "rate_a", "rate_b", "difference", "low", "high")
