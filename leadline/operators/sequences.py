"""Orders in which customers ask for and sign product lines.

Frequent orders are found by prefix projection (Spark ML's PrefixSpan), which wants each
customer's events in one row. An address shared by many people would make that row as long
as the table. But no order can be frequent that is longer than the histories of all but a few
customers, and for orders up to that length most events of a long history are repetition.
``needed_events`` leaves those out, first per day and then per customer, so that no
row grows with the data and no task has to hold a customer's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.sources.checkpoints import materialize

SHARE_ONE_IN = 100
RESULT = "pattern string, events int, customers long, share double"
ORDER = ["day", "signed", "id"]


def customer_events(mart: DataFrame) -> DataFrame:
    """(email, day, signed, id, event): each lead, and each contract with its last touch's customer and line."""
    known = mart.where(F.col("email").isNotNull())
    leads = known.select("email", F.col("lead_date").alias("day"), F.lit(False).alias("signed"), F.col("lead_id").alias("id"),
                         F.concat(F.lit("lead "), "vertical").alias("event")).distinct()
    contracts = known.where("is_last_touch").select(
        "email", F.col("signed_date").alias("day"), F.lit(True).alias("signed"), F.col("conversion_id").alias("id"),
        F.concat(F.lit("contract "), "vertical").alias("event"))
    return leads.unionByName(contracts).where(F.col("day").isNotNull())


def needed_events(keys: list[str], longest: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keeps, of rows sorted by ``keys`` and time, the events that orders of up to ``longest`` events need.

    Looking for an order from the start, each of its events is taken where it comes first.
    An event that is only reached that way by orders longer than ``longest`` can go. The length of the
    shortest order that reaches it follows from the events since the last one of its kind,
    so one number per kind of event is all that is remembered.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, since = None, {}
        for batch in batches:
            kept = np.zeros(len(batch), bool)
            for i, (key, event) in enumerate(zip(zip(*[batch[k] for k in keys]), batch["event"])):
                if key != group:
                    group, since = key, {}
                length = since.get(event, 0) + 1
                since = {e: min(n, length) for e, n in since.items()} | {event: length}
                kept[i] = length <= longest
            yield batch[kept]
    return keep


def shorten_histories(events: DataFrame, longest: int) -> DataFrame:
    """``events`` without those that no order of up to ``longest`` events needs."""
    for keys in (["email", "day"], ["email"]):
        events = (events.repartition(*keys).sortWithinPartitions("email", *ORDER)
                  .mapInPandas(needed_events(keys, longest), events.schema))
    return events


def frequent_sequences(events: DataFrame, one_in: int = SHARE_ONE_IN) -> DataFrame:
    """(pattern, events, customers, share): orders of two or more events held by one customer ``one_in`` or more.

    A customer holds an order if its events follow each other in time, whatever lies between.
    """
    spark = events.sparkSession
    events = materialize(events, "customer_events")
    sizes = events.groupBy("email").agg(F.count(F.lit(1)).alias("size"))
    # Few different sizes exist: a thousand of them need half a million events.
    customers, longest = 0, 0
    histogram = sorted(((r["size"], r["count"]) for r in sizes.groupBy("size").count().collect()), reverse=True)
    total = sum(n for _, n in histogram)
    least = -(-total // one_in)
    for size, n in histogram:
        customers += n
        if customers >= least:
            longest = size
            break
    if longest < 2:
        return spark.createDataFrame([], RESULT)
    sized = events.join(sizes.withColumn("long", F.col("size") > longest).drop("size"), "email")
    short, long = sized.where("not long").drop("long"), sized.where("long").drop("long")
    steps = F.transform(F.array_sort(F.collect_list(F.struct(*ORDER, "event"))), lambda e: F.array(e["event"]))
    histories = materialize(short.unionByName(shorten_histories(long, longest)).groupBy("email").agg(steps.alias("sequence"))
                            .select("sequence"), "histories")
    # Half a customer less than the least number, so that rounding can't raise it.
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(histories)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("events"),
        F.col("freq").alias("customers"), (F.col("freq") / total).alias("share"))
